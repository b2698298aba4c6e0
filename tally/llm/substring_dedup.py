"""Removal of long word sequences that repeat across a corpus.

The words of the corpus are read as a De Bruijn graph whose edges are its
windows of consecutive words. Runs of edges that always pass the same anchor
are segments; a segment that occurs with one surrounding only does not branch.
Joins find each segment's first place in the corpus, and neighbouring segments
that go on in the same source are compacted into one path, so that a copied
document is one row. Where segments branch, their windows are compared one by
one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.arrow import map_batches, pieces, utf8
from tally.llm.repeats import classes_of, joined_texts, repeated_segments
from tally.llm.rolling import Spans, segments, words_of
from tally.session import stored

GRAM = 4
PIECE_BYTES = 1 << 19


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[Spans, np.ndarray]:
    """Hashes over the words of some texts, and each text's first word."""
    starts, ends, first = words_of(data, offsets)
    letters = Spans(data.astype(np.uint64) + np.uint64(1))
    return Spans(letters.hash(starts, ends)), first


def repeated_paths(docs: DataFrame, window: int = 20) -> DataFrame:
    """Find the word windows of ``docs`` (doc_id, text) that also start earlier.

    Earlier means a smaller doc_id, or the same document further left. Returns
    paths: doc, start and words (the span that these windows cover), and
    source_doc and source_start, where an earlier copy of the span starts.
    Paths of one document may overlap. Null texts and null ids have no windows;
    rows that share a doc_id are read as one document.
    """
    def cut(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc").to_numpy()
            for a, b in pieces(offsets, PIECE_BYTES):
                at = offsets[a:b + 1]
                spans, first = word_spans(data[at[0]:at[-1]], at - at[0])
                found = segments(spans, first, window, GRAM)
                yield pa.RecordBatch.from_pydict({
                    "doc": ids[a:b][found["text"]], "start": found["start"].astype(np.int32),
                    "windows": found["windows"].astype(np.int32),
                    "anchor": found["anchor"], "digest": found["digest"]})

    found = repeated_segments(docs, cut)
    classes = stored(classes_of(found), "segment-classes")
    place = F.struct("doc", "start")
    copies = (found.join(classes.where("copies > 1").select("anchor", "digest", "source"),
                         ["anchor", "digest"])
              .where(place != F.col("source"))
              .select("doc", "start", "windows", "source"))
    branching = stored(classes.groupBy("anchor").count().where("count > 1").select("anchor"),
                       "branching-anchors")
    heads = classes.join(branching, "anchor", "left_semi").select(
        "source.doc", "source.start", "windows", "anchor")
    earlier = copies.unionByName(repeated_windows(heads, docs, window))
    return compacted(earlier, window)


def repeated_windows(heads: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Compare the windows of segments that share an anchor but not their surroundings.

    ``heads`` has the first place of each such segment. Returns the windows
    that start elsewhere earlier, as doc, start, windows (1) and source.
    """
    def explode(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = {"doc": [], "start": [], "anchor": [], "content": []}
            for doc, packed, items in zip(*(batch.column(c) for c in ("doc", "packed", "items"))):
                text = np.frombuffer(unpack(packed.as_py()), np.uint8)
                spans, _ = word_spans(text, np.array([0, len(text)]))
                start = items.values.field("start").to_numpy()
                count = items.values.field("windows").to_numpy()
                anchor = items.values.field("anchor").to_numpy()
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                out["doc"].append(np.full(len(at), doc.as_py(), np.int64))
                out["start"].append(at.astype(np.int32))
                out["anchor"].append(np.repeat(anchor, count))
                out["content"].append(spans.hash(at, at + window).view(np.int64))
            if out["doc"]:
                yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in out.items()})

    windows = stored(map_batches(
        joined_texts(heads, docs, "inner"), explode, "doc long, start int, anchor long, content long"), "windows")
    firsts = stored(windows.groupBy("anchor", "content").agg(
        F.min(F.struct("doc", "start")).alias("source"),
        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-windows")
    return (windows.join(firsts, ["anchor", "content"])
            .where(F.struct("doc", "start") != F.col("source"))
            .select("doc", "start", F.lit(1).alias("windows"), "source"))


def compacted(found: DataFrame, window: int) -> DataFrame:
    """Merge windows that follow each other both here and in their source into paths."""
    order = Window.partitionBy("doc").orderBy("start")
    shift = F.col("start") - F.col("source.start")
    goes_on = ((F.lag("source.doc").over(order) == F.col("source.doc"))
               & (F.lag(shift).over(order) == shift)
               & (F.lag(F.col("start") + F.col("windows")).over(order) == F.col("start")))
    return (found.withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_path", F.sum("_new").over(order))
            .groupBy("doc", "_path").agg(
                F.min("start").alias("start"),
                (F.max(F.col("start") + F.col("windows")) - F.min("start") + window - 1)
                .alias("words"),
                F.min("source.doc").alias("source_doc"),
                F.min("source.start").alias("source_start"))
            .drop("_path"))


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts earlier.

    Words are runs of anything but ASCII white space. Windows are judged on the
    input, not on what is left. Returns, per row of ``docs``: doc_id, n_words,
    n_removed and kept, the other words joined by single spaces (an empty text
    if none is left or the text is null).
    """
    def remove(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            total, removed, kept = [], [], []
            for packed, items in zip(batch.column("packed"), batch.column("items")):
                text = unpack(packed.as_py()) if packed.is_valid else b""
                words = text.split()
                drop = np.zeros(len(words) + 1, np.int64)
                if items.is_valid:
                    start = items.values.field("start").to_numpy()
                    np.add.at(drop, start, 1)
                    np.add.at(drop, start + items.values.field("words").to_numpy(), -1)
                keep = np.cumsum(drop)[:len(words)] == 0
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    paths = repeated_paths(docs, window).select("doc", "start", "words")
    return map_batches(
        joined_texts(paths, docs, "left"), remove, "doc_id long, n_words long, n_removed long, kept string")
