"""Bounded-memory estimates for inputs too large to count exactly.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters use a mergeable frequent-items summary: each partition keeps
  its ``k`` most frequent values with their counts lowered by the count of
  the ``k+1``-th, which undercounts any value by at most ``M_p / (k + 1)``
  for a partition of ``M_p`` rows; the summary is compacted as batches
  arrive, so a task holds ``O(k)`` counters whatever the partition's
  vocabulary. Summing the summaries over partitions
  undercounts by at most ``M / (k + 1)``, and only ``k`` rows per partition
  are shuffled, however skewed the values are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01,
                    alias: str = "n_terms_est") -> DataFrame:
    """One row: the estimated number of distinct non-null ``column`` values.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch;
    the default 1% keeps a 5% error bound five deviations away.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                     rank_error: float = 0.01) -> DataFrame:
    """Per probability ``p``, a value of ``column`` within ``rank_error * N`` ranks.

    The summary's accuracy is set tenfold tighter than ``rank_error``. Returns
    ``p, <column>``; no rows when the input is empty.
    """
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    probs = [float(p) for p in probabilities]
    est = df.agg(F.percentile_approx(column, probs, accuracy).alias("_q"))
    return est.where(F.col("_q").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                               F.col("_q").alias("v"))).alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.v").alias(column))


def _summary(k: int, column: str):
    # Both functions are closures, so they travel to the Python workers by
    # value and the workers need nothing but pandas.
    def compact(counts):
        """Keep the ``k`` largest counters, each lowered by the ``k+1``-th count.

        Every compaction removes at least ``k + 1`` times the amount it lowers
        a counter by, so however often a partition compacts, no value loses
        more than ``M_p / (k + 1)`` in total.
        """
        counts = counts.sort_values(ascending=False, kind="stable")
        floor = counts.iloc[k] if len(counts) > k else 0
        kept = counts.iloc[:k] - floor
        return kept[kept > 0]

    def per_partition(batches):
        import pandas as pd

        counts: pd.Series | None = None
        for batch in batches:
            vc = batch[column].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            # Bounded memory: at most 2k counters plus one Arrow batch.
            if len(counts) > 2 * k:
                counts = compact(counts)
        if counts is None or counts.empty:
            return
        kept = compact(counts)
        yield pd.DataFrame({column: kept.index.astype(object), "est_count": kept.values.astype("int64")})

    return per_partition


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.001,
                  epsilon: float = 0.0001) -> DataFrame:
    """Values whose count may exceed ``phi * M``, with counts within ``epsilon * M``.

    Every value with a true count above ``phi * M`` is returned, none with a
    count below ``(phi - epsilon) * M``, and ``est_count`` is at most
    ``epsilon * M`` below the true count. Returns ``<column>, est_count``.
    """
    if not 0 < epsilon <= phi <= 1:
        raise ValueError("need 0 < epsilon <= phi <= 1")
    k = int(math.ceil(1.0 / epsilon))
    values = df.select(column).where(F.col(column).isNotNull())
    field = values.schema[column].simpleString()
    sketches = values.mapInPandas(_summary(k, column), f"{field}, est_count bigint")
    merged = sketches.groupBy(column).agg(F.sum("est_count").cast("bigint").alias("est_count"))
    total = values.agg(F.count(F.lit(1))).scalar()
    return merged.where(F.col("est_count") > F.lit(phi - epsilon) * total)
