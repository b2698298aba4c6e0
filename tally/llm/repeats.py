"""Segments of documents whose windows may stand elsewhere too (Spark).

Shared by the two substring operators. Texts are cut into segments (see
:mod:`tally.llm.rolling`), and only segments whose anchor occurs more than once
in the whole corpus are kept: one narrow row for each, never a text.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import zstandard

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow import map_batches
from tally.session import stored

SEGMENT = "doc long, start int, windows int, anchor long, digest long"


def compressed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as (doc, packed): the id and the compressed text, for cheaper shuffles.

    A null text stays null.
    """
    def pack(batches):
        pack_one = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = (None if t is None else pack_one(t.as_buffer())
                     for t in (x if x.is_valid else None for x in
                               batch.column(1).cast(pa.large_binary())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary())], ["doc", "packed"])

    return map_batches(docs.select(F.col(doc_id).cast("long"), text), pack,
                       "doc long, packed binary")


def uncompressed(rows: DataFrame) -> DataFrame:
    """``rows`` with the texts that :func:`compressed` packed as a last column, text."""
    others = [c for c in rows.columns if c != "packed"]

    def unpack(batches):
        unpack_one = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = [unpack_one(p.as_buffer()) if p.is_valid else None
                     for p in batch.column("packed")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.binary()).cast(pa.string())],
                [*others, "text"])

    return map_batches(rows, unpack, rows.select(*others).schema.add("text", "string"))


def repeated_segments(docs: DataFrame, cut: Callable) -> DataFrame:
    """The segments whose anchor is not unique, written once to the work folder.

    ``docs`` has doc_id and text. ``cut`` turns its Arrow batches into rows of
    ``SEGMENT``. Documents without an id take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where(
        "doc IS NOT NULL AND text IS NOT NULL")
    found = map_batches(texts, cut, SEGMENT)
    # Stored before the join, so that a task need not hold all segments of a frequent anchor:
    # the planner sends few anchors to every task, and splits the largest groups of many.
    common = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"),
                    "common-anchors")
    return stored(found.join(common, "anchor", "left_semi"), "segments")


def classes_of(segments: DataFrame) -> DataFrame:
    """One row per distinct segment: its first place and how often it occurs.

    A segment is known by two hashes, 128 bits in all.
    """
    return segments.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc", "start")).alias("source"),
        F.first("windows").alias("windows"), F.count(F.lit(1)).alias("copies"))


def joined_texts(items: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    """Gather each document's ``items`` (column doc and others) beside its packed text.

    A document's items are as many as its length allows.
    """
    columns = [c for c in items.columns if c != "doc"]
    lists = items.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("items"))
    return compressed(docs).join(lists, "doc", how)
