"""Tables kept per dump shard, so that a shard can land in parts, late or again.

Such a table is partitioned by ``dump_file``, and everything in a partition follows from
the lines of that shard alone. A merge therefore replaces the partitions of the shards
with new lines and leaves all others as they are. Merging the same lines again writes the
same rows, so a run that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.session import broadcast_if_small, read_if_written, stored

SHARD = "dump_file"


def arrivals(lines: DataFrame, ledger: str) -> DataFrame:
    """Shards with the landed files that hold their lines, less those recorded in ``ledger``.

    A file counts as new again when it was written again.
    """
    landed = lines.select(
        SHARD, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("written_at")).distinct()
    known = read_if_written(lines.sparkSession, ledger)
    if known is not None:
        landed = landed.join(known, landed.columns, "left_anti")
    return stored(landed, "arrivals")


def of_shards(rows: DataFrame, arrived: DataFrame) -> DataFrame:
    """All ``rows`` of the shards in ``arrived``."""
    return rows.join(broadcast_if_small(arrived.select(SHARD).distinct()), SHARD, "left_semi")


def replace_shards(rows: DataFrame, path: str) -> None:
    """Write ``rows`` over the partitions of their shards.

    Small shards share a task and a large one is split over several, so files have a fair size.
    """
    (rows.hint("rebalance", SHARD).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(SHARD).parquet(path))


def read_shards(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, or no rows with the columns of ``like`` before the first merge."""
    rows = read_if_written(like.sparkSession, path, like.schema)
    return like.where(F.lit(False)) if rows is None else rows.select(*like.columns)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; its shards' names are text, also where they look like numbers."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([
        StructField(f.name, StringType() if f.name == SHARD else f.dataType) for f in found
    ])).parquet(path)
