"""Frequent-itemset mining as Spark joins and aggregations.

Baskets are ``items`` arrays of distinct values, ascending. Support is the
number of baskets containing every item of a set; a set is frequent when its
count ``c`` satisfies ``c >= 1`` and ``c / N >= s`` as a double division. That
test is turned once into the smallest passing integer count per group of
baskets (:func:`min_count_for`), and every level filters on it.

The level-wise miner (:func:`mine_itemsets`) never brings baskets together in
one task:

* level 1 is an exploded ``groupBy(item).count()`` with partial aggregation;
* baskets are then cut down to their frequent items by a join of their exploded
  items, so the cost of an item does not grow with the number of frequent ones;
* level 2 counts the pairs of each pruned basket, again with partial counts;
* level k > 2 builds candidates from level k-1 by a prefix join, keeps those
  whose every (k-1)-subset is frequent, and counts them with a containment
  join anchored on the candidate's rarest item, so a basket only meets the
  candidates whose rarest item it holds.

An optional group column mines several independent basket sets at once
(chunks for SON, features for per-item patterns), each with its own count.
Results of every level are stored, so the planner knows their size when it
chooses how to join them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.ids import with_dense_ids
from tally.session import broadcast_if_small, dealt, stored

# Companions of a feature whose itemsets are all counted at first; a basket has 2^8 of them at most.
FIRST_COMPANIONS = 8

# Most features whose companions are sent to every task.
CUT_MAX_GROUPS = 100_000


def check_support(s: float, name: str = "min_support") -> None:
    if s is None or not 0.0 <= float(s) <= 1.0:
        raise ValueError(f"{name} must lie in [0, 1], got {s!r}")


def min_count_for(n: Column, s: float) -> Column:
    """Smallest count ``c >= 1`` with ``c / n >= s`` (double division).

    ``ceil(s * n)`` can be off by one through rounding, so the neighbours are
    tested with the exact same double division the definition uses.
    """
    s_lit = F.lit(float(s))
    base = F.greatest(F.lit(1), F.ceil(n.cast("double") * s_lit).cast("bigint"))
    below = base - 1
    return (
        F.when((below >= 1) & ((below / n) >= s_lit), below)
        .when((base / n) >= s_lit, base)
        .otherwise(base + 1)
    ).cast("bigint")


def least_count(n: Column, min_support: float, min_count: int | None) -> Column:
    """The count an itemset needs among ``n`` baskets; ``min_count`` goes before the ratio."""
    if min_count is None:
        check_support(min_support)
        return min_count_for(n, min_support)
    if min_count < 1:
        raise ValueError(f"min_count must be at least 1, got {min_count!r}")
    return F.lit(int(min_count)).cast("bigint")


def basket_stats(baskets: DataFrame) -> DataFrame:
    """One row ``n_baskets, n_items, max_item``."""
    n_items = item_support(baskets).agg(F.count(F.lit(1))).scalar()
    return baskets.agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.max(F.array_max("items")).alias("max_item"),
    ).select("n_baskets", n_items.alias("n_items"), "max_item")


def item_support(baskets: DataFrame) -> DataFrame:
    """Baskets containing each item: ``item, support_count``."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item").agg(F.count(F.lit(1)).alias("support_count"))
    )


def frequent_items(baskets: DataFrame, min_support: float,
                   min_count: int | None = None) -> DataFrame:
    """Items passing the support test over all baskets: ``item, support_count``."""
    n = baskets.agg(F.count(F.lit(1))).scalar()
    return item_support(baskets).where(
        F.col("support_count") >= least_count(n, min_support, min_count))


def prune_baskets(baskets: DataFrame, min_support: float = 0.1,
                  key: Sequence[str] = ("basket_file", "line_no"),
                  min_count: int | None = None) -> DataFrame:
    """Keep each basket's frequent items, ordered by support descending, then item.

    Emptied baskets stay, so the row count is unchanged. Returns ``key`` and
    ``items``. ``min_count`` asks for a number of baskets instead of a share.
    """
    row = [*key, "_row"]
    items = baskets.withColumn("_row", F.monotonically_increasing_id()).select(
        *row, F.explode_outer("items").alias("item"))
    frequent = stored(frequent_items(baskets, min_support, min_count), "frequent-items")
    entry = F.when(F.col("support_count").isNotNull(),
                   F.struct((-F.col("support_count")).alias("s"), F.col("item").alias("i")))
    return items.join(frequent, "item", "left").groupBy(*row).agg(
        F.array_sort(F.collect_list(entry)).alias("ranked")).select(
        *key, F.col("ranked.i").alias("items"))


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets of each group that hold each pair of items; pairs are never gathered in a row."""
    firsts = baskets.select("g", "n", "items", F.posexplode("items").alias("at", "a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (firsts.select("g", "n", "a", F.explode(later).alias("b")).groupBy("g", "a", "b")
            .agg(F.sum("n").alias("support_count"))
            .select("g", F.array("a", "b").alias("itemset"), "support_count"))


def _drop_each(itemset: Column, k: int) -> Column:
    """The k subsets of a k-set that leave out one element each."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.filter(
        itemset, lambda x, j: j != i))


def _apply_limits(counts: DataFrame, limits: DataFrame) -> DataFrame:
    return counts.join(limits, "g").where(
        F.col("support_count") >= F.col("min_count")).drop("min_count")


def _candidates(previous: DataFrame, k: int) -> DataFrame:
    """Size-k candidates: prefix join of frequent (k-1)-sets, all subsets frequent."""
    prefix = F.slice("itemset", 1, k - 2)
    left = previous.select("g", prefix.alias("prefix"), "itemset",
                           F.element_at("itemset", -1).alias("last_a"))
    right = previous.select("g", prefix.alias("prefix"), F.element_at("itemset", -1).alias("last_b"))
    joined = left.join(right, ["g", "prefix"]).where(F.col("last_a") < F.col("last_b"))
    cand = joined.select("g", F.concat("itemset", F.array("last_b")).alias("itemset"))
    if k <= 2:
        return cand
    subsets = cand.select("g", "itemset", F.explode(_drop_each(F.col("itemset"), k)).alias("sub"))
    known = previous.select("g", F.col("itemset").alias("sub"))
    present = subsets.join(known, ["g", "sub"], "left_semi")
    return present.groupBy("g", "itemset").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") == k).select("g", "itemset")


def _anchored(candidates: DataFrame, supports: DataFrame) -> DataFrame:
    """Add to each candidate its anchor, the item with the smallest support.

    ``supports`` maps ``(g, item)`` to the item's support.
    """
    exploded = candidates.select("g", "itemset", F.explode("itemset").alias("item"))
    ranked = exploded.join(supports, ["g", "item"], "left").select(
        "g", "itemset", "item", F.coalesce("support_count", F.lit(0)).alias("s"))
    return stored(ranked.groupBy("g", "itemset").agg(
        F.min(F.struct("s", "item"))["item"].alias("anchor")), "candidates")


def _count_contained(baskets: DataFrame, anchored: DataFrame, k: int) -> DataFrame:
    """Support of each candidate by a containment join on its anchor.

    A basket is only probed against the candidates whose rarest item it holds.
    """
    probes = baskets.where(F.size("items") >= k).select(
        "g", "n", F.explode("items").alias("anchor"), "items")
    hits = probes.join(anchored, ["g", "anchor"]).where(
        F.size(F.array_except("itemset", "items")) == 0)
    return hits.groupBy("g", "itemset").agg(F.sum("n").alias("support_count"))


def _tightened(limits: DataFrame, levels: list[DataFrame], top_k: int) -> DataFrame:
    """Counts that larger itemsets need to rank among each group's ``top_k``.

    Of itemsets with equal counts the smaller ranks first. So once a group has
    ``top_k`` itemsets, larger ones must exceed the ``top_k``-th best count.
    """
    found = levels[0].select("g", "support_count")
    for level in levels[1:]:
        found = found.union(level.select("g", "support_count"))
    rank = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("support_count")))
    last = found.withColumn("_r", rank).where(F.col("_r") == top_k).select(
        "g", (F.col("support_count") + 1).alias("_more"))
    return stored(limits.join(last, "g", "left").select(
        "g", F.greatest("min_count", "_more").alias("min_count")), "limits")


def mine_itemsets(baskets: DataFrame, limits: DataFrame, min_size: int = 1,
                  max_size: int | None = None, top_k: int | None = None) -> DataFrame:
    """All itemsets with ``min_size <= size <= max_size`` reaching their group's count.

    ``baskets``: ``g, items`` (distinct items ascending), and ``n`` where a row
    stands for several equal baskets. ``limits``: ``g, min_count`` with one row per group. Returns ``g, itemset, support_count``.
    Each level is stored, so the plan does not grow with the depth.

    With ``top_k`` the result holds each group's ``top_k`` most frequent
    itemsets, smaller ones first among equals, and some others: after every
    level a group's count is raised to what larger itemsets need to be among
    them. Their subsets are at least as frequent, so none is lost.
    """
    if "n" not in baskets.columns:
        baskets = baskets.withColumn("n", F.lit(1))
    level = stored(_apply_limits(
        baskets.select("g", "n", F.explode("items").alias("item")).groupBy("g", "item").agg(
            F.sum("n").alias("support_count")), limits), "frequent-items")
    levels = [level.select("g", F.array("item").alias("itemset"), "support_count")]
    items, pruned, size = level, None, 1
    while (max_size is None or size < max_size) and not level.isEmpty():
        if top_k:
            limits = _tightened(limits, levels, top_k)
            level = _apply_limits(level, limits)
        size += 1
        if pruned is None:
            held = baskets.withColumn("_row", F.monotonically_increasing_id()).select(
                "g", "_row", "n", F.explode("items").alias("item"))
            pruned = stored(
                held.join(level.select("g", "item"), ["g", "item"], "left_semi")
                .groupBy("g", "_row", "n").agg(F.array_sort(F.collect_list("item")).alias("items"))
                .where(F.size("items") >= 2).select("g", "n", "items"), "pruned-baskets")
            counts = _pair_counts(pruned)
        else:
            candidates = _anchored(_candidates(level, size), items)
            if candidates.isEmpty():
                break
            counts = _count_contained(pruned, candidates, size)
        level = stored(_apply_limits(counts, limits), "frequent-itemsets")
        levels.append(level)
    return _union(levels[min_size - 1:], baskets)


def _union(levels: list[DataFrame], baskets: DataFrame) -> DataFrame:
    item_type = baskets.schema["items"].dataType
    if not levels:
        spark = baskets.sparkSession
        return spark.createDataFrame([], f"g int, itemset {item_type.simpleString()}, "
                                         "support_count bigint").select(
            F.col("g").cast(baskets.schema["g"].dataType), "itemset", "support_count")
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def _single_group(baskets: DataFrame, min_support: float,
                  min_count: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    grouped = baskets.select(F.lit(0).alias("g"), "items")
    n = grouped.count()
    limits = grouped.sparkSession.range(1).select(
        F.lit(0).alias("g"), least_count(F.lit(n), min_support, min_count).alias("min_count"))
    return grouped, limits, n


def _with_support(found: DataFrame, n: int) -> DataFrame:
    return found.select(
        "itemset", F.col("support_count").cast("bigint").alias("support_count"),
        (F.col("support_count") / F.lit(n)).alias("support"))


def apriori(baskets: DataFrame, min_support: float = 0.8, min_size: int = 1,
            max_size: int | None = None, min_count: int | None = None) -> DataFrame:
    """All frequent itemsets, level by level: ``itemset, support_count, support``.

    ``min_count`` asks for a number of baskets instead of a share.
    """
    grouped, limits, n = _single_group(baskets, min_support, min_count)
    if n == 0:
        return _with_support(_union([], grouped), 1)
    return _with_support(mine_itemsets(grouped, limits, min_size, max_size), n)


def frequent_pairs(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent pairs: ``item_a, item_b, support_count, support``."""
    pairs = apriori(baskets, min_support, min_size=2, max_size=2)
    return pairs.select(
        F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"),
        "support_count", "support")


def count_itemset_support(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Baskets containing each given itemset, zero counts included.

    ``itemsets`` has an ``itemset`` column; duplicates are counted once.
    Returns ``itemset, support_count``.
    """
    cand = itemsets.select(F.array_sort(F.array_distinct("itemset")).alias("itemset")).distinct()
    cand_g = cand.withColumn("g", F.lit(0))
    supports = item_support(baskets).withColumn("g", F.lit(0))
    grouped = baskets.select(F.lit(0).alias("g"), F.lit(1).alias("n"), "items")
    counts = _count_contained(grouped, _anchored(cand_g, supports), 1)
    return cand.join(counts.select("itemset", "support_count"), "itemset", "left").select(
        "itemset", F.coalesce("support_count", F.lit(0)).cast("bigint").alias("support_count"))


def extend_itemsets(itemsets: DataFrame, prune: bool = False) -> DataFrame:
    """Distinct unions of two k-itemsets that differ in exactly one item.

    Sets meet on each of their (k-1)-subsets. With ``prune`` a (k+1)-set is
    kept only when every k-subset is in the input, which holds exactly when
    k(k+1)/2 pairs of input sets produce it. Returns ``itemset``.
    """
    sets = itemsets.select(F.array_sort(F.array_distinct("itemset")).alias("itemset")).distinct()
    keyed = sets.select(
        "itemset", F.size("itemset").alias("k"),
        F.explode(F.transform(F.sequence(F.lit(0), F.size("itemset") - 1), lambda i: F.filter(
            F.col("itemset"), lambda x, j: j != i))).alias("sub"))
    a = keyed.select(F.col("itemset").alias("a"), "k", "sub")
    b = keyed.select(F.col("itemset").alias("b"), "k", "sub")
    unions = a.join(b, ["k", "sub"]).where(F.col("a") < F.col("b")).select(
        "k", F.array_sort(F.array_union("a", "b")).alias("itemset"))
    counted = unions.groupBy("k", "itemset").agg(F.count(F.lit(1)).alias("n"))
    if prune:
        counted = counted.where(F.col("n") == F.col("k") * (F.col("k") + 1) / 2)
    return counted.select("itemset")


def son_candidates(baskets: DataFrame, local_support: float = 0.4, parts: int = 1,
                   min_size: int = 2, order_by: Sequence[str] = ("basket_file", "line_no")
                   ) -> DataFrame:
    """SON pass 1 over ``parts`` contiguous chunks: ``itemset, n_chunks``.

    Baskets are taken in ``order_by`` order; the first ``parts - 1`` chunks
    hold ``floor(N / parts)`` baskets and the last the rest. Each chunk is
    mined with its own count threshold, all chunks in the same distributed
    jobs (the chunk is a grouping key, never a task).
    """
    found, _ = _son_local(baskets, local_support, parts, min_size, order_by)
    return found.groupBy("itemset").agg(F.count(F.lit(1)).alias("n_chunks"))


def _son_local(baskets, local_support, parts, min_size, order_by):
    check_support(local_support, "local_support")
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1:
        chunked = baskets.select(F.lit(0).alias("g"), "items")
        n = chunked.count()
    else:
        n = baskets.count()
        per_chunk = n // parts
        ranked = with_dense_ids(baskets.select(*order_by, "items"), list(order_by), "_r")
        chunk = (F.lit(parts - 1) if per_chunk == 0 else
                 F.least(F.floor((F.col("_r") - 1) / per_chunk), F.lit(parts - 1)))
        chunked = ranked.select(chunk.cast("int").alias("g"), "items")
    sizes = chunked.groupBy("g").agg(F.count(F.lit(1)).alias("m"))
    limits = sizes.select("g", min_count_for(F.col("m"), local_support).alias("min_count"))
    # One row per chunk, a number fixed by ``parts``: kept as a small local
    # table so that no level recounts the chunks.
    limits = baskets.sparkSession.createDataFrame(limits.collect(), "g int, min_count bigint")
    return mine_itemsets(chunked, limits, min_size), n


def son(baskets: DataFrame, min_support: float = 0.4, local_support: float | None = None,
        parts: int = 1, min_size: int = 2,
        order_by: Sequence[str] = ("basket_file", "line_no"),
        min_count: int | None = None) -> DataFrame:
    """Two-pass SON: local candidates, then exact global counts.

    ``local_support`` defaults to ``min_support``; a higher one could miss
    itemsets and is rejected. ``min_count`` asks for a number of baskets
    instead of a share. Returns ``itemset, support_count, support``.
    """
    if min_count is not None:
        # Beyond the number of baskets nothing is frequent, and any share will do.
        min_support = min(min_count / max(baskets.count(), 1), 1.0)
    check_support(min_support)
    local = min_support if local_support is None else local_support
    check_support(local, "local_support")
    if local > min_support:
        raise ValueError("local_support above min_support can miss frequent itemsets")
    found, n = _son_local(baskets, local, parts, min_size, order_by)
    if n == 0:
        return _with_support(found.drop("g"), 1)
    if parts == 1 and local == min_support and min_count is None:
        # One chunk holding every basket: its local counts are the global ones.
        return _with_support(found, n)
    cand = found.select("itemset").distinct()
    counted = count_itemset_support(baskets, cand)
    return _with_support(
        counted.where(F.col("support_count") >= least_count(F.lit(n), min_support, min_count)), n)


def _paired(baskets: DataFrame, n_baskets: int, common: DataFrame, min_count: int) -> DataFrame:
    """Baskets (``_row, items``) cut to the items that form a frequent pair with another one there.

    Itemsets of two items or more keep their counts, since each two of their items are such a
    pair. ``common`` has the frequent items.
    """
    common = broadcast_if_small(common.select("item"))

    def pairs(rows: DataFrame) -> DataFrame:
        firsts = rows.select("_row", "items", F.posexplode("items").alias("at", "item")).join(
            common, "item", "left_semi")
        return firsts.select("_row", F.col("item").alias("a"), F.explode(
            F.slice("items", F.col("at") + 2, F.size("items"))).alias("item")).join(
            common, "item", "left_semi").withColumnRenamed("item", "b")

    frequent = stored(pairs(baskets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count).select("a", "b"), "frequent-pairs")
    # Dealt by basket, so that its pairs are put together again without another shuffle.
    return (pairs(dealt(baskets, n_baskets, "_row")).join(broadcast_if_small(frequent), ["a", "b"], "left_semi")
            .select("_row", F.explode(F.array("a", "b")).alias("item"))
            .groupBy("_row").agg(F.collect_set("item").alias("items")).select("items"))


def fp_growth(baskets: DataFrame, min_support: float = 0.1,
              min_count: int | None = None) -> DataFrame:
    """All frequent itemsets by FP-Growth (Spark MLlib's parallel FP-Growth).

    MLlib's threshold is ``ceil(minSupport * N)``; the ratio test is converted
    to the smallest passing count ``c`` and handed over as ``(c - 0.5) / N``,
    which MLlib turns back into exactly ``c``. ``min_count`` gives ``c`` itself.
    Items are counted alone first, and MLlib gets only those that form frequent pairs, as its
    prefix trees grow with every other item.
    Returns ``itemset, support_count, support``, items ascending.
    """
    from pyspark.ml.fpm import FPGrowth

    data = stored(baskets.select("items").withColumn("_row", F.monotonically_increasing_id()), "baskets")
    n = data.count()
    item_type = baskets.schema["items"].dataType.simpleString()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], f"itemset {item_type}, support_count bigint, support double")
    c = data.sparkSession.range(1).select(least_count(F.lit(n), min_support, min_count)).first()[0]
    if c > n:
        return baskets.sparkSession.createDataFrame(
            [], f"itemset {item_type}, support_count bigint, support double")
    common = stored(item_support(data).where(F.col("support_count") >= c), "frequent-items")
    found = common.select(F.array("item").alias("itemset"), "support_count")
    paired = stored(_paired(data, n, common, c), "paired-baskets")
    n_paired = paired.count()
    if n_paired:
        # MLlib keeps each task's baskets in memory, and reads them twice.
        model = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n_paired, minConfidence=1.0).fit(
            dealt(paired, n_paired))
        found = found.union(model.freqItemsets.where(F.size("items") > 1).select(
            F.array_sort("items").alias("itemset"), F.col("freq").alias("support_count")))
    # Tasks that mine can end up with very different numbers of itemsets.
    return _with_support(dealt(found, n), n)


def _cut(baskets: DataFrame, companions: DataFrame) -> DataFrame:
    """Baskets with only the ``companions`` (g, item; few for each g) of their group.

    Equal ones become one row with their number: ``g, items, n``.
    """
    kept = stored(companions.groupBy("g").agg(F.collect_list("item").alias("kept")), "companions")
    return stored(
        baskets.join(broadcast_if_small(kept, CUT_MAX_GROUPS), "g")
        .select("g", F.sort_array(F.array_intersect("items", "kept")).alias("items"))
        .where(F.size("items") > 0).groupBy("g", "items").agg(F.count(F.lit(1)).alias("n")),
        "cut-baskets")


def _subset_counts(baskets: DataFrame) -> DataFrame:
    """Support of every itemset in baskets of few items: ``g, itemset, support_count``."""
    none = F.array(F.array().cast(baskets.schema["items"].dataType))
    subsets = F.aggregate("items", none, lambda sets, item: F.concat(
        sets, F.transform(sets, lambda one: F.concat(one, F.array(item)))))
    return (baskets.select("g", "n", F.explode(subsets).alias("itemset")).where(F.size("itemset") > 0)
            .groupBy("g", "itemset").agg(F.sum("n").alias("support_count")))


def top_patterns_per_item(baskets: DataFrame, features: Sequence | None = (17,), k: int = 50,
                          min_count: int = 1, min_item_count: int = 1) -> DataFrame:
    """For each feature item, the ``k`` most frequent itemsets containing it.

    Without ``features``, every item in at least ``min_item_count`` baskets is one. Order: support
    descending, size ascending, itemset ascending. Returns ``feature, rank, itemset, support_count``.

    Exact without mining to a count of 1. A feature's ``k - 1`` most common companions already
    make ``k - 1`` itemsets with it, and all itemsets of its ``FIRST_COMPANIONS`` best ones usually
    make as many with higher counts. Whatever is rarer than these cannot rank, so each basket is
    cut to the few companions that still can, and equal cut baskets are counted as one row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    baskets = stored(baskets.select("items"), "baskets")
    held = F.col("items")
    if features is not None:
        item_type = baskets.schema["items"].dataType.elementType
        held = F.array_intersect(held, F.array(*[F.lit(f).cast(item_type) for f in features]))
    cond = baskets.select(F.explode(held).alias("g"), "items").select(
        "g", F.array_remove("items", F.col("g")).alias("items"))
    if min_item_count > 1:
        common = stored(item_support(baskets).where(F.col("support_count") >= min_item_count), "features")
        cond = cond.join(common.select(F.col("item").alias("g")), "g", "left_semi")
    floor = F.greatest(F.lit(1), F.lit(int(min_count)))
    patterns = cond.groupBy("g").agg(F.count(F.lit(1)).alias("support_count")).where(
        F.col("support_count") >= floor).select("g", F.array("g").alias("itemset"), "support_count")
    # With k = 1 that is all: the feature alone has the highest support and the smallest size.
    if k > 1:
        companions = cond.select("g", F.explode("items").alias("item")).groupBy("g", "item").agg(
            F.count(F.lit(1)).alias("support_count")).where(F.col("support_count") >= floor)
        order = Window.partitionBy("g").orderBy(F.desc("support_count"), F.asc("item"))
        top = stored(companions.withColumn("r", F.row_number().over(order)).where(F.col("r") < k), "top")
        best = _subset_counts(_cut(cond, top.where(F.col("r") <= FIRST_COMPANIONS)))
        place = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("support_count")))
        reached = best.withColumn("r", place).where(F.col("r") == k - 1).select(
            "g", F.col("support_count").alias("reached"))
        # Among equal counts the smaller set ranks first, so larger ones must exceed the last companion.
        last = top.where(F.col("r") == k - 1).select("g", (F.col("support_count") + 1).alias("more"))
        limits = stored(top.select("g").distinct().join(reached, "g", "left").join(last, "g", "left").select(
            "g", F.greatest(floor, "reached", "more").cast("bigint").alias("min_count")), "limits")
        larger = mine_itemsets(_cut(cond, _apply_limits(top, limits)), limits, min_size=2, top_k=k - 1)
        found = top.select("g", F.array("item").alias("itemset"), "support_count").unionByName(larger)
        patterns = patterns.unionByName(found.select(
            "g", F.array_sort(F.array_union("itemset", F.array("g"))).alias("itemset"), "support_count"))
    rank = Window.partitionBy("g").orderBy(
        F.desc("support_count"), F.size("itemset"), F.asc("itemset"))
    return (
        patterns.withColumn("rank", F.row_number().over(rank).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("g").alias("feature"), "rank", "itemset",
                F.col("support_count").cast("bigint").alias("support_count"))
    )


def itemset_summary(itemsets: DataFrame) -> DataFrame:
    """Itemsets per size plus a total row (size null), present even when empty."""
    per_size = itemsets.groupBy(F.size("itemset").cast("int").alias("itemset_size")).agg(
        F.count(F.lit(1)).alias("n_itemsets"))
    total = itemsets.agg(F.count(F.lit(1)).alias("n_itemsets")).select(
        F.lit(None).cast("int").alias("itemset_size"), "n_itemsets")
    return per_size.unionByName(total)
