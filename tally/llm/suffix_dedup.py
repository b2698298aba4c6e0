"""Removal of long byte strings that repeat across a corpus, by suffix arrays.

Segments with an anchor of their own cannot hold a repeated string and are
left out first. Of the others, each distinct segment is sent once to the shard
of its anchor, where a suffix array over the shard's text and the prefixes that
its neighbours share tell which strings occur more than once. Where the segments of
one anchor are too much text for a shard, their windows are grouped by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.arrow import by_group, group_bounds, map_batches, pieces, utf8, whole_groups
from tally.llm.repeats import classes_of, joined_texts, repeated_segments
from tally.llm.rolling import Spans, segments
from tally.llm.suffix_array import common_prefixes, suffix_array
from tally.session import stored

GRAM = 48
PIECE_BYTES = 1 << 19
# Text that shares one suffix array, about. Anchors with more text than this get none.
SHARD_BYTES = 1 << 20


def repeated_starts(strings: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each string, the offsets whose next ``window`` bytes occur more than once.

    ``copies`` tells how often each string stands in the corpus.
    """
    lengths = np.array([len(s) for s in strings])
    begin = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0\0", np.uint8).astype(np.uint16) + 2
    text[begin + lengths] = 1
    text[-1] = 0
    order = suffix_array(text, window)
    shared = common_prefixes(text, order, int(lengths.max()))[order] >= window
    twice = np.zeros(len(text), bool)
    twice[order[shared]] = True
    twice[order[:-1][shared[1:]]] = True
    return [np.flatnonzero(twice[b:b + n - window + 1]) if c < 2 else np.arange(n - window + 1)
            for b, n, c in zip(begin, lengths, copies)]


def shards(batches):
    """Tables of whole groups of equal anchors with about ``SHARD_BYTES`` of strings."""
    for table in whole_groups(batches, "anchor", 1000):
        bounds = group_bounds(table.column("anchor").to_numpy())
        sizes = pc.binary_length(table.column("string")).to_numpy().astype(np.int64)
        for a, b in pieces(np.append(0, np.add.reduceat(sizes, bounds[:-1]).cumsum()), SHARD_BYTES):
            yield table.slice(bounds[a], bounds[b] - bounds[a])


def repeated_parts(strings: DataFrame, window: int, step: int) -> DataFrame:
    """What ``step`` neighbouring windows of ``strings`` have in common, if it occurs twice.

    ``strings`` has anchor, digest, copies and string. Equal windows hold their
    anchor at equal offsets, so windows are taken together by that offset,
    divided by ``step``: block. Returns anchor, digest, block and place, where
    the anchor starts in the string. With a ``step`` of 1 these are the repeated
    windows themselves; ``strings`` then has a column within too, and only
    windows in those blocks of ``GRAM`` are looked at.
    """
    def cut(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("string"))
            if not len(data):
                continue
            anchor = batch.column("anchor").to_numpy()
            spans = Spans(data.astype(np.uint64) + np.uint64(1))
            grams = spans.grams(GRAM).view(np.int64)
            at = np.flatnonzero(grams == np.repeat(anchor, np.diff(offsets))[:len(grams)])
            at = at[np.searchsorted(at, offsets[:-1])]
            place = at - offsets[:-1]
            low = (place - np.diff(offsets) + window) // step
            count = place // step - low + 1
            row = np.repeat(np.arange(len(at)), count)
            block = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - low, count)
            if step == 1:
                within = batch.column("within")
                owner = np.repeat(np.arange(len(at)), within.value_lengths().to_numpy())
                use = np.isin(row * window + block // GRAM,
                              owner * window + within.flatten().to_numpy())
                row, block = row[use], block[use]
            start = at[row] - block * step
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor[row], "digest": batch.column("digest").to_numpy()[row],
                "copies": batch.column("copies").to_numpy()[row],
                "block": block.astype(np.int32), "place": place[row].astype(np.int32),
                "part": spans.hash(start, start + window - step + 1).view(np.int64)})

    parts = stored(map_batches(
        strings, cut, "anchor long, digest long, copies long, block int, place int, part long"),
        "window-parts")
    same = ["anchor", "block", "part"]
    twice = stored(parts.groupBy(*same).agg(F.sum("copies").alias("n")).where("n > 1")
                   .select(*same), "repeated-parts")
    return parts.join(twice, same, "left_semi").select(
        "anchor", "digest", "block", "place")


def hashed_runs(strings: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows in ``strings``, however many of them share an anchor.

    Returns anchor, digest, and the offsets low and high of the first and last window.
    """
    strings, key = stored(strings, "crowded-strings"), ["anchor", "digest"]
    # Equal windows lie in equal blocks; only blocks found twice are looked at window by window.
    likely = strings.join(repeated_parts(strings, window, GRAM).groupBy(*key).agg(
        F.collect_list("block").alias("within")), key)
    order = Window.partitionBy(*key).orderBy("low")
    return (repeated_parts(likely, window, 1).select(*key, (F.col("place") - F.col("block")).alias("low"))
            .withColumn("_run", F.col("low") - F.row_number().over(order))
            .groupBy(*key, "_run").agg(F.min("low").alias("first"), F.max("low").alias("high"))
            .select(*key, F.col("first").alias("low"), "high"))


def repeated_spans(docs: DataFrame, window: int = 400) -> DataFrame:
    """Find the byte spans of ``docs`` (doc_id, text) covered by repeated strings.

    A string of ``window`` bytes is repeated if it starts at any other place of
    the corpus, the same document included. Returns doc, start and bytes; spans
    of one document may overlap. Null texts and null ids have none; rows that
    share a doc_id are read as different places.
    """
    def cut(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc").to_numpy()
            for a, b in pieces(offsets, PIECE_BYTES):
                at = offsets[a:b + 1]
                spans = Spans(data[at[0]:at[-1]].astype(np.uint64) + np.uint64(1))
                found = segments(spans, at - at[0], window, GRAM)
                yield pa.RecordBatch.from_pydict({
                    "doc": ids[a:b][found["text"]], "start": found["start"].astype(np.int32),
                    "windows": found["windows"].astype(np.int32),
                    "anchor": found["anchor"], "digest": found["digest"]})

    def read_strings(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, items in zip(batch.column("packed"), batch.column("items")):
                text = unpack(packed.as_py())
                for x in items.as_py():
                    out.append(x | {"string": text[x["start"]:x["start"] + x["windows"]
                                                   + window - 1]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("anchor", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()),
                 ("string", pa.binary())]))

    def search(batches):
        for shard in shards(batches):
            found = repeated_starts(shard.column("string").to_pylist(),
                                    shard.column("copies").to_numpy(), window)
            row, low, high = [], [], []
            for i, at in enumerate(found):
                cuts = np.flatnonzero(np.diff(at) > 1)
                low += at[np.append(0, cuts + 1)].tolist() if len(at) else []
                high += at[np.append(cuts, -1)].tolist() if len(at) else []
                row += [i] * (len(low) - len(row))
            yield from pa.table({
                "anchor": shard.column("anchor").take(pa.array(row, pa.int64())),
                "digest": shard.column("digest").take(pa.array(row, pa.int64())),
                "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32()),
            }).to_batches()

    def strings_of(heads):
        return map_batches(joined_texts(heads, docs, "inner"), read_strings,
                           "anchor long, digest long, copies long, string binary")

    found = repeated_segments(docs, cut)
    heads = stored(classes_of(found).select(
        "source.doc", "source.start", "windows", "anchor", "digest", "copies"), "segment-classes")
    crowded = stored(heads.groupBy("anchor").agg(
        F.sum(F.col("windows") + window - 1).alias("size")).where(F.col("size") > SHARD_BYTES)
        .select("anchor"), "crowded-anchors")
    runs = stored(map_batches(
        by_group(strings_of(heads.join(crowded, "anchor", "left_anti")), "anchor"), search,
        "anchor long, digest long, low int, high int"), "repeated-runs")
    if not crowded.isEmpty():
        runs = runs.union(stored(hashed_runs(
            strings_of(heads.join(crowded, "anchor", "left_semi")), window), "hashed-runs"))
    return found.join(runs, ["anchor", "digest"]).select(
        "doc", (F.col("start") + F.col("low")).alias("start"),
        (F.col("high") - F.col("low") + window).alias("bytes"))


def without_repeats(docs: DataFrame, window: int = 400) -> DataFrame:
    """Drop every byte covered by a string of ``window`` bytes that occurs more than once.

    Strings are judged on the input, not on what is left, and all their places
    lose them. Returns, per row of ``docs``: doc_id, n_bytes, n_removed,
    n_spans (removed runs, as long as they go) and kept, the remaining bytes,
    which may start or end inside a character. A null text counts as empty.
    """
    def remove(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            total, removed, runs, kept = [], [], [], []
            for packed, items in zip(batch.column("packed"), batch.column("items")):
                text = unpack(packed.as_py()) if packed.is_valid else b""
                drop = np.zeros(len(text) + 1, np.int32)
                if items.is_valid:
                    start = items.values.field("start").to_numpy()
                    np.add.at(drop, start, 1)
                    np.add.at(drop, start + items.values.field("bytes").to_numpy(), -1)
                keep = np.cumsum(drop)[:len(text)] == 0
                total.append(len(text))
                removed.append(len(text) - int(keep.sum()))
                runs.append(int((np.diff(keep.astype(np.int8), prepend=1) < 0).sum()))
                kept.append(np.frombuffer(text, np.uint8)[keep].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x, pa.int64()) for x in (total, removed, runs)),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(
        joined_texts(repeated_spans(docs, window), docs, "left"), remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
