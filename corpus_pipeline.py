"""Cleans a document table in stages and tokenizes what is left.

Every stage takes ``(spark, docs, sf_dir)`` and works on the whole output of the
stage before it. The result of each is written as Parquet and read again, so a
lost executor or a restarted job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, decontamination, language_id, line_dedup, simhash
from tally.llm.queries import BPE_PATTERN, table, vocabulary
from tally.session import stored

# Texts that no language model can shorten to this many bits a byte are not in a language.
MAX_BITS_PER_BYTE = 7.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are written in a language the labels know.

    Without any label there is nothing to judge by, and all documents stay.
    """
    model = language_id.train(docs, usable=~language_id.held_out(F.col("doc_id")))
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language_id.identify(rows, model, carry="row").where(
        (F.col("lang_pred") != language_id.UNKNOWN)
        & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share, all but their first copy."""
    return line_dedup.without_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle=4, radius=4).where(
        "component_id != doc_id").select(F.col("doc_id").alias("copy"))
    return docs.join(found, docs["doc_id"] == found["copy"], "left_anti")


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ids that do not decode to the document's own text fail the run."""
    ranks = vocabulary(spark)
    return checked(bpe.decode(bpe.encode(docs, ranks, BPE_PATTERN), ranks), docs).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "text_crc32")


def checked(decoded: DataFrame, docs: DataFrame) -> DataFrame:
    """``decoded`` with the checksum of its text, which must be that of a text in ``docs``."""
    given = docs.select(
        F.col("doc_id").alias("given_id"), F.crc32(F.coalesce("text", F.lit(""))).alias("given"),
    ).distinct()
    found = decoded.withColumn("text_crc32", F.crc32("text"))
    same = found["doc_id"].eqNullSafe(given["given_id"]) & (found["text_crc32"] == given["given"])
    return found.join(given, same, "left").where(F.when(F.col("given").isNull(), F.raise_error(
        F.concat(F.lit("tokens do not decode to the text of document "),
                 F.coalesce(F.col("doc_id").cast("string"), F.lit("without an id"))))).otherwise(True))


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_test_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, and return the last one's rows."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
