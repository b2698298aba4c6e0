"""The operators of this package, applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    bpe, decontamination, embedding_dedup, language_id, line_dedup, secret_scan, sharding,
    simhash, suffix_dedup)
from tally.llm import substring_dedup as substrings


# The split pattern that belongs to the vocabulary below.
BPE_VOCABULARY = "byte_bpe_50k.tiktoken"
BPE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
               r"""|\s+(?!\S)|\s+""")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def vocabulary(spark: SparkSession) -> dict[bytes, int]:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BPE_VOCABULARY))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left per document once 20-word sequences seen earlier are removed."""
    kept = substrings.without_repeats(table(spark, sf_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without the lines that many sites share."""
    return line_dedup.without_boilerplate(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and which."""
    return decontamination.leaks(table(spark, sf_dir, "documents"),
                                 table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    kept_back = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs, usable=~kept_back)
    found = language_id.identify(docs, model)
    return found.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left per document once 400-byte strings that repeat anywhere are removed."""
    kept = suffix_dedup.without_repeats(table(spark, sf_dir, "documents"), window=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of credentials in every document."""
    docs = table(spark, sf_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.RULES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secret_scan.RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's near-duplicate links within its label, and its group."""
    return embedding_dedup.near_duplicates(table(spark, sf_dir, "embeddings"), similarity=0.98)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests."""
    ranks = vocabulary(spark)
    encoded = bpe.encode(table(spark, sf_dir, "documents"), ranks, BPE_PATTERN)
    return bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents placed in 16 shards, and where they go when a seventeenth is added."""
    return sharding.shard_documents(table(spark, sf_dir, "documents"), shards=16)
