"""Keyed upserts of micro-batch results into a versioned Parquet table.

Batch ``b`` writes only the rows it carries, as version ``b``, and then records
``b`` in a small commit log. Readers take each key's rows from the newest version
that has the key. After ``MERGE_AFTER`` such batches the next one writes the whole
table, so that readers never merge more versions than that. A batch replayed after
a failure rewrites its own version, so the table never counts a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import read_if_written

# Batches between two that write the whole table.
MERGE_AFTER = 20
COMMIT = "batch_id bigint, whole boolean"


def live_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> list[int]:
    """The committed batches since the last whole table, that one first.

    With ``before`` only older batches count. The list has ``MERGE_AFTER + 1`` entries at most.
    """
    commits = read_if_written(spark, f"{table_dir}/_commits", COMMIT)
    if commits is None:
        return []
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    base = commits.where("whole").agg(F.max("batch_id")).first()[0]
    return [r.batch_id for r in commits.where(F.col("batch_id") >= F.lit(base))
            .select("batch_id").distinct().orderBy("batch_id").collect()]


def read_versions(spark: SparkSession, table_dir: str, versions: Sequence[int]) -> DataFrame:
    """The rows of ``versions`` with their version, v."""
    return spark.read.option("basePath", table_dir).parquet(
        *(f"{table_dir}/v={v}" for v in versions)).withColumn("v", F.col("v").cast("bigint"))


def newest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key's rows from the newest version (v) that has the key."""
    newest = F.max("v").over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).where("v = _newest").drop("v", "_newest")


def read_table(spark: SparkSession, table_dir: str, key: Sequence[str],
               empty: DataFrame) -> DataFrame:
    """The current rows of the table, or ``empty`` when nothing is committed."""
    versions = live_versions(spark, table_dir)
    if not versions:
        return empty
    rows = read_versions(spark, table_dir, versions)
    return newest_rows(rows, key) if len(versions) > 1 else rows.drop("v")


def upsert_batch(table_dir: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the rows of the keys in each batch."""
    key = list(key)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        older = live_versions(spark, table_dir, before=batch_id)
        whole = not older or len(older) > MERGE_AFTER
        if older and whole:
            batch = newest_rows(read_versions(spark, table_dir, older).unionByName(
                batch.withColumn("v", F.lit(batch_id).cast("bigint"))), key)
        batch.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
        spark.createDataFrame([(batch_id, whole)], COMMIT).coalesce(1).write.mode(
            "append").parquet(f"{table_dir}/_commits")

    return upsert


def run_available(stream: DataFrame, checkpoint_dir: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "update", timeout_s: float | None = None) -> None:
    """Process everything available now through ``sink`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def run_append(stream: DataFrame, checkpoint_dir: str, path: str,
               timeout_s: float | None = None) -> None:
    """Append a stateless stream to Parquet files at ``path`` (exactly once)."""
    query = (
        stream.writeStream.outputMode("append").format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
