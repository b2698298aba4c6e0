"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tally.llm.arrow import map_batches, pieces, utf8

UNKNOWN = "und"
PIECE_BYTES = 1 << 18
# Parts of a language in which training documents are drawn first.
PARTS = 256
SYMBOL_SHARE = 1e-5


@dataclass
class ByteModel:
    """Frozen code lengths, in bits, of every byte after every context.

    ``symbol`` maps bytes to symbols; 0 stands for the start of a text and for
    the rare bytes. ``node`` maps the last three symbols to the longest context
    that was common enough in training, and ``bits[node, symbol]`` holds one
    number for each of ``languages``.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray


def refined(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Distributions after some contexts, from those after their shorter suffixes.

    A context that was followed by ``d`` different symbols in ``n`` places
    escapes with probability d / (n + d); the escape is shared out by the
    shorter context among the symbols not seen after the longer one.
    """
    n = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(axis=-1, keepdims=True)
    out = (counts + kinds * np.divide(unseen, left, out=np.zeros_like(unseen), where=left > 0))
    out = np.where(n > 0, out / np.maximum(n + kinds, 1), shorter)
    return out / out.sum(axis=-1, keepdims=True)


def training_rows(docs: DataFrame, usable: Column, per_language: int) -> DataFrame:
    """The ``per_language`` labelled documents of each language with the lowest id hashes."""
    ids = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part"))
    # First within parts of each language, so that no task has to sort all ids of a common one.
    for group in (["lang", "part"], ["lang"]):
        draw = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("_rank", F.row_number().over(draw)).where(
            F.col("_rank") <= per_language).drop("_rank")
    ids = ids.select("doc_id", "lang")
    # At most per_language ids for each language.
    return docs.select("doc_id", "lang", "text").join(
        F.broadcast(ids), ["doc_id", "lang"], "left_semi")


def train(docs: DataFrame, usable: Column, per_language: int = 1500,
          context_count: int = 200) -> ByteModel | None:
    """Learn one context tree per language from ``docs`` (doc_id, text, lang).

    Only rows for which ``usable`` holds are read. The sample is bounded:
    ``per_language`` whole documents each. Contexts of up to two bytes are always
    kept, those of three if they occur ``context_count`` times. Returns None if
    there is nothing to learn from.
    """
    def count(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                data, offsets = utf8(rows.column("text"))
                text = parted(data.astype(np.uint32), offsets)
                grams = text[:-3] << 24 | text[1:-2] << 16 | text[2:-1] << 8 | text[3:]
                gram, n = np.unique(grams[text[3:] > 0], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang.as_py()] * len(gram), pa.string()),
                    "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    found = (map_batches(training_rows(docs, usable, per_language), count,
                         "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(found):
        return None
    languages = sorted(found["lang"].unique())
    language = np.searchsorted(languages, found["lang"])
    gram, n = found["gram"].to_numpy(), found["n"].to_numpy().astype(np.float64)
    seen = np.bincount(gram & 255, n, 256)
    common = np.flatnonzero(seen > SYMBOL_SHARE * seen.sum())
    symbol = np.zeros(256, np.int64)
    symbol[common] = np.arange(1, len(common) + 1)
    size = len(common) + 1
    a, b, c, x = (symbol[gram >> shift & 255] for shift in (24, 16, 8, 0))

    def table(contexts: int, context: np.ndarray, rows=slice(None)) -> np.ndarray:
        cell = (language[rows] * contexts + context[rows]) * size + x[rows]
        return np.bincount(cell, n[rows], len(languages) * contexts * size).reshape(
            len(languages), contexts, size)

    none = refined(table(1, 0 * c), np.full(size, 1 / size))
    one = refined(table(size, c), none)
    two = refined(table(size * size, b * size + c), np.tile(one, (1, size, 1)))
    long = (a * size + b) * size + c
    kept = np.flatnonzero(np.bincount(long, n, size ** 3) >= context_count)
    node = np.tile(np.arange(size * size), size)
    node[kept] = size * size + np.arange(len(kept))
    number = node[long] - size * size
    three = refined(table(len(kept), number, number >= 0), two[:, kept % size ** 2])
    rare = 256 - len(common)
    bits = -np.log2(np.concatenate([two, three], axis=1))
    bits[:, :, 0] += np.log2(rare)
    return ByteModel(languages, symbol, node,
                     np.ascontiguousarray(bits.transpose(1, 2, 0), np.float32))


def parted(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Put three zeros before each text, so that no context reaches into another text."""
    return np.insert(symbols, np.repeat(offsets[:-1], 3), 0)


def code_lengths(model: ByteModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bits that each text takes under each language's model."""
    size = model.bits.shape[1]
    bits = model.bits.reshape(-1, len(model.languages))
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for a, b in pieces(offsets, PIECE_BYTES):
        at = offsets[a:b + 1] - offsets[a]
        text = parted(model.symbol[data[offsets[a]:offsets[b]]], at)
        begin = at[:-1] + 3 * np.arange(1, b - a + 1)
        end = begin + np.diff(at)
        for i in range(3, len(text), PIECE_BYTES):
            j = min(i + PIECE_BYTES, len(text))
            context = (text[i - 3:j - 3] * size + text[i - 2:j - 2]) * size + text[i - 1:j - 1]
            total = np.zeros((j - i + 1, bits.shape[1]))
            np.cumsum(bits[model.node[context] * size + text[i:j]], axis=0, dtype=np.float64,
                      out=total[1:])
            out[a:b] += total[np.clip(end - i, 0, j - i)] - total[np.clip(begin - i, 0, j - i)]
    return out


def identify(docs: DataFrame, model: ByteModel | None, carry: str = "doc_id") -> DataFrame:
    """Name the language under which each text of ``docs`` (doc_id, text) is shortest.

    Returns the column ``carry``, lang_pred, score (the chosen language's share of the
    probability that all models give to the text) and bits_per_byte. A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    there is no model. Of languages with equal code lengths the first by name wins.
    """
    # A plain namespace, as executors need not have this package.
    held = docs.sparkSession.sparkContext.broadcast(model and SimpleNamespace(**vars(model)))

    def score(batches):
        model = held.value
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            letters = pc.fill_null(pc.match_substring_regex(
                batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                letters[:] = False
                cost, names = np.zeros((len(letters), 1)), [UNKNOWN]
            else:
                cost, names = code_lengths(model, data, offsets), model.languages
            best = cost.argmin(axis=1)
            least = cost[np.arange(len(cost)), best]
            share = 1 / np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                carry: batch.column(0),
                "lang_pred": pa.array([names[k] if ok else UNKNOWN
                                       for k, ok in zip(best, letters)], pa.string()),
                "score": np.where(letters, share, 0.0),
                "bits_per_byte": least / np.maximum(np.diff(offsets), 1)})

    return map_batches(
        docs.select(carry, "text"), score, StructType(
            [docs.schema[carry], StructField("lang_pred", StringType()),
             StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a quarter of all by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
