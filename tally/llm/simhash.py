"""Near-duplicate documents by SimHash fingerprints compared in tiles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow import by_group, group_bounds, map_batches, whole_groups
from tally.llm.components import components, lowest_linked, tiled
from tally.session import stored

SEED = 42
BITS = 64
# A fingerprint is cut into this many more blocks than bits may differ, and this many agree.
SPARE_BLOCKS = 2
TILE_ROWS = 4096
STRIP_ROWS = 512


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The SimHash of each text of ``docs`` (doc_id, text), as doc_id and bits (a long).

    A-Z are lower-cased; words lie between ASCII white space; shingles of
    ``shingle`` words, joined by single spaces, are hashed with XXH64, repeats
    included. A bit is set if it is set in more than half of the hashes. A
    shorter text is one shingle; one without words, or null, has no bit set.
    """
    def sketch(batches):
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(batch.column("text")):
                words = text.as_py().lower().split() if text.is_valid else []
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                starts = np.append(0, ends[:-1] + 1)
                last = max(len(words) - shingle + 1, 1)
                spans = zip(starts[:last].tolist(), ends[-last:].tolist())
                hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
                bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
                most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
                out[i] = np.packbits(most, bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(texts, sketch, "doc_id long, bits long")


def near_pairs(bits: np.ndarray, tile: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a group that differ in at most ``radius`` bits, compared exactly.

    Fingerprints are laid out by the number of bits set, in strips. Two strips
    whose bit counts lie further apart than ``radius`` hold no pair and are
    skipped. If there are two tiles, only pairs between them are looked for.
    """
    sides = [np.flatnonzero(tile == t) for t in np.unique(tile)]
    left, right = sides[0], sides[-1]
    ones = np.bitwise_count(bits).astype(np.int64)
    left, right = (x[np.argsort(ones[x], kind="stable")] for x in (left, right))
    found = [(np.zeros(0, np.int64),) * 2]
    for i in range(0, len(left), STRIP_ROWS):
        a = left[i:i + STRIP_ROWS]
        low = np.searchsorted(ones[right], ones[a[0]] - radius)
        high = np.searchsorted(ones[right], ones[a[-1]] + radius, side="right")
        for j in range(low, high, STRIP_ROWS):
            b = right[j:min(j + STRIP_ROWS, high)]
            x, y = np.nonzero(np.bitwise_count(bits[a][:, None] ^ bits[b][None, :]) <= radius)
            found.append((a[x], b[y]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a[a != b], b[a != b]


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by near-equal fingerprints.

    Fingerprints that differ in at most ``radius`` bits are linked. Returns
    doc_id, bits and component_id, the smallest doc_id that can be reached over
    links. Equal fingerprints are compared once, however many documents have
    them. Two linked fingerprints agree in whole blocks of bits, so only
    fingerprints with some agreeing blocks meet in a group of tiles; no link is
    lost. Rows without a doc_id are left out.
    """
    marked = stored(fingerprints(docs.where("doc_id IS NOT NULL"), shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    blocks = radius + SPARE_BLOCKS
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, SPARE_BLOCKS)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.col("bits").bitwiseAND(F.lit(mask)), F.lit(i)))
    rows = distinct.withColumn("key", F.explode(F.array(*keys)))

    def compare(batches):
        for table in whole_groups(batches, "group", TILE_ROWS):
            group, tile, node = (table.column(c).to_numpy() for c in ("group", "tile", "node"))
            bits = table.column("bits").to_numpy().view(np.uint64)
            bounds = group_bounds(group)
            out = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                at = slice(bounds[k], bounds[k + 1])
                a, b = near_pairs(bits[at], tile[at], radius)
                if len(a):
                    low = lowest_linked(at.stop - at.start, a, b)
                    hung = np.flatnonzero(low != np.arange(len(low)))
                    out.append((node[at][hung], node[at][low[hung]]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])

    links = map_batches(
        by_group(tiled(rows, "key", "node", TILE_ROWS), "group"), compare, "a long, b long")
    labels = components(links)
    named = distinct.join(labels, distinct.node == labels.node, "left").select(
        "bits", F.coalesce("component", distinct.node).alias("component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")
