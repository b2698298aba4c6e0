"""Gap-free row numbering in a total order, without a single-task window.

A global ``row_number()`` would send every row to one task. Instead the rows
are range-partitioned and sorted (the plan of ``orderBy``), each row records
its partition and its place inside it, and the ids are the running total of
the earlier partitions' sizes plus that place. Only one small row per
partition is aggregated on the side. The numbered rows are checkpointed, so
the counts and the rows always come from the same sorted layout even when a
task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpointed


def with_dense_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id", start: int = 1
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` should be a total order (a key); rows that tie get distinct
    ids in an unspecified order.
    """
    columns = df.columns
    placed = checkpointed(
        df.orderBy(*order_by).select(
            *columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    parts = placed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition of the sort: bounded by the partition count.
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(start))
        .cast("bigint").alias(id_col),
        *columns,
    )
