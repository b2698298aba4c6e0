"""Rendezvous hashing of records over weighted shards, with dense slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records of a shard are numbered bucket by bucket, so that no task numbers a whole shard.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Every shard draws ``-weight / ln(u)`` with ``u`` in (0, 1) from a hash of
    the key and the shard's number, and the highest draw wins. A shard that is
    added can only win records for itself; no record moves between old shards.
    A null key is a key like any other. Weights must be positive.
    """
    draws = []
    for shard, weight in enumerate(weights):
        top_bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        u = (top_bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.lit(float(weight)) / F.ln(u)).alias("draw"),
                              F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def with_slots(records: DataFrame, key: str, shard: str, slot: str = "slot") -> DataFrame:
    """Number the records of each shard 0, 1, 2, ... without gaps.

    Records are dealt to a fixed number of buckets by their key's hash; a
    record's slot is the count of its shard's earlier buckets plus its place
    in its own. Repeated keys get slots of their own.
    """
    dealt = records.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), key),
                                                 F.lit(SLOT_BUCKETS)))
    earlier = (Window.partitionBy(shard).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    # At most SLOT_BUCKETS rows per shard.
    starts = dealt.groupBy(shard, "_bucket").count().select(
        F.col(shard).alias("_shard"), F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key))
    return (dealt.withColumn("_place", place)
            .join(F.broadcast(starts), (F.col(shard) == F.col("_shard"))
                  & (F.col("_bucket") == F.col("_at")))
            .withColumn(slot, (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_bucket", "_shard", "_at", "_start", "_place"))


def shard_documents(docs: DataFrame, shards: int = 16,
                    weights: Sequence[float] | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in one of ``shards`` shards.

    Returns doc_id, size (bytes of the text plus one; a null text has none),
    text_crc32, law, shard, slot, and grown_shard: where the document goes when
    one more shard of mean weight is added. Only the doc_id and the shards
    decide, so repeated rows share a shard. Other columns are ignored.
    """
    weights = list(weights or [1.0] * shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, sum(weights) / len(weights)])
        .alias("grown_shard"),
    )
    return with_slots(placed, "doc_id", "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
