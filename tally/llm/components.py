"""Connected components of a link table, and the tiles that links are found in."""

from __future__ import annotations

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns node and component for the nodes that have a link to another. Each
    step hangs a node's neighbours on the smallest of them, first those above
    it, then those below, until only stars are left; the number of steps grows
    with the logarithm of the longest path. Every step is a grouped minimum and
    a join, so a node with very many links is split like any skewed key.
    """
    pair = (F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    edges = stored(links.where("a != b").select(*pair).distinct(), "links")
    seen = None
    while True:
        mark = F.xxhash64("v", "u").cast("decimal(38,0)")
        now = edges.agg(F.count(F.lit(1)), F.sum(mark)).first()
        if now == seen or not now[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select("u", "u").distinct())
        seen = now
        both = edges.union(edges.select("u", "v"))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        up = both.where("u > v").join(low, "v").select(
            F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        low = up.groupBy("v").agg(F.min("u").alias("low"))
        down = up.join(low, "v")
        edges = stored(
            down.select(F.col("u").alias("v"), F.col("low").alias("u")).where("v != u")
            .union(low.select("v", "low")).distinct(), "links")


def tiled(rows: DataFrame, key: str, node: str, tile_rows: int) -> DataFrame:
    """Split the rows of each ``key`` into groups in which every pair meets once.

    A key of up to ``tile_rows`` rows is one group. A larger one is dealt to
    tiles by the hash of ``node``, and each pair of tiles is a group, so that no
    task holds more than two tiles of a key. Adds group and tile; a group of two
    tiles only needs the pairs between them.
    """
    large = rows.groupBy(key).count().where(F.col("count") > tile_rows).select(
        key, F.ceil(F.col("count") / tile_rows).cast("int").alias("_tiles"))
    split = rows.join(large, key, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    return (split.withColumn("tile", F.pmod(F.xxhash64(node), F.col("_tiles")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("group", F.xxhash64(key, F.least("tile", "_other"),
                                            F.greatest("tile", "_other")))
            .drop("_tiles", "_other"))


def lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to ``size`` - 1, the smallest one each can reach over links a-b."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new
