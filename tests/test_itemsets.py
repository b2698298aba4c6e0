import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.operators import itemsets as im
from tally.plans import itemsets as ip
from tally.sources import basket_quarantine, read_int_baskets, read_str_baskets

CASES = [
    ("read_int_baskets", lambda s, d: ip.read_int_baskets(s, d), ip.INT_BASKETS_SQL),
    ("read_str_baskets", lambda s, d: ip.read_str_baskets(s, d), ip.STR_BASKETS_SQL),
    ("basket_stats", lambda s, d: ip.basket_stats(s, d), ip.BASKET_STATS_SQL),
    ("item_support", lambda s, d: ip.item_support(s, d), ip.ITEM_SUPPORT_SQL),
    ("prune_baskets", lambda s, d: ip.prune_baskets(s, d), ip.PRUNE_BASKETS_SQL),
    ("frequent_pairs", lambda s, d: ip.frequent_pairs(s, d), ip.FREQUENT_PAIRS_SQL),
    ("apriori", lambda s, d: ip.apriori(s, d), ip.APRIORI_SQL),
    ("apriori_04", lambda s, d: ip.apriori(s, d, 0.4),
     ip.frequent_itemsets_sql(ip.INT_BASKETS_SQL, 0.4)),
    ("son", lambda s, d: ip.son(s, d), ip.SON_SQL),
    ("son_3_chunks", lambda s, d: ip.son(s, d, 0.4, 0.3, 3), ip.SON_SQL),
    ("fp_growth", lambda s, d: ip.fp_growth(s, d), ip.FP_GROWTH_SQL),
    ("itemset_summary", lambda s, d: ip.itemset_summary(s, d), ip.ITEMSET_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql(spark, sf, same_as_sql, name, plan, sql):
    same_as_sql(plan(spark, sf), sql, sf)


def _lines(spark, lines, dataset="incidents"):
    rows = [(dataset, "b1", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset string, basket_file string, line_no bigint, "
                                       "line string")


def test_basket_lines(spark):
    lines = _lines(spark, ["# comment", "", "   ", "3 1 3  017", "%x", "@y", "1 x", "5",
                           "99999999999999999999"])
    baskets = {r.line_no: r.items for r in read_int_baskets(lines).collect()}
    assert baskets == {4: [1, 3, 17], 8: [5]}
    assert {r.line_no for r in basket_quarantine(lines).collect()} == {7, 9}
    words = read_str_baskets(_lines(spark, ["milk Milk milk bread", "#c"], "pantry"), "pantry")
    assert words.first().items == ["Milk", "bread", "milk"]


def _random_baskets(seed=7, n=80, universe=9):
    rnd = random.Random(seed)
    return [sorted(set(rnd.sample(range(1, universe + 1), rnd.randint(1, 7)))) for _ in range(n)]


def _brute(baskets):
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for sub in itertools.combinations(b, k):
                counts[sub] += 1
    return counts


def _df(spark, baskets):
    return spark.createDataFrame([(i, b) for i, (b) in enumerate(baskets)],
                                 "line_no bigint, items array<bigint>").withColumn(
        "basket_file", F.lit("f"))


@pytest.mark.parametrize("s", [0.0, 0.05, 0.3, 0.5, 1.0])
def test_apriori_equals_brute_force(spark, s):
    baskets = _random_baskets()
    n = len(baskets)
    want = {k: c for k, c in _brute(baskets).items() if c >= 1 and c / n >= s}
    got = {tuple(r.itemset): r.support_count for r in im.apriori(_df(spark, baskets), s).collect()}
    assert got == want


def test_son_does_not_depend_on_chunking(spark):
    baskets = _df(spark, _random_baskets(3))
    base = {tuple(r.itemset): r.support_count for r in im.son(baskets, 0.2).collect()}
    for parts, local in [(2, 0.2), (5, 0.1), (7, 0.2)]:
        got = {tuple(r.itemset): r.support_count for r in im.son(baskets, 0.2, local, parts).collect()}
        assert got == base
    with pytest.raises(ValueError):
        im.son(baskets, 0.2, 0.3)


def test_son_candidates_are_the_frequent_itemsets_of_each_chunk(spark):
    baskets = _random_baskets(5, n=83)
    chunks = [baskets[i:i + 20] for i in (0, 20, 40)] + [baskets[60:]]
    want = Counter(s for chunk in chunks for s, c in _brute(chunk).items()
                   if len(s) > 1 and c / len(chunk) >= 0.2)
    got = im.son_candidates(_df(spark, baskets), 0.2, 4).collect()
    assert {tuple(r.itemset): r.n_chunks for r in got} == want


def test_top_patterns_equal_brute_force(spark):
    baskets = _random_baskets(11, n=60)
    counts = _brute(baskets)
    for k in (1, 5, 30):
        got = [(r.rank, tuple(r.itemset), r.support_count) for r in
               im.top_patterns_per_item(_df(spark, baskets), [3, 42], k).orderBy(
                   "feature", "rank").collect()]
        mine = sorted(((c, s) for s, c in counts.items() if 3 in s),
                      key=lambda x: (-x[0], len(x[1]), x[1]))[:k]
        assert got == [(i + 1, s, c) for i, (c, s) in enumerate(mine)]


def test_top_patterns_of_a_wide_basket_with_ties(spark):
    got = im.top_patterns_per_item(_df(spark, [list(range(1, 61))]), [60], 5).orderBy("rank")
    assert [(r.itemset, r.support_count) for r in got.collect()] == [
        ([60], 1), ([1, 60], 1), ([2, 60], 1), ([3, 60], 1), ([4, 60], 1)]


def test_counts_in_place_of_shares(spark):
    baskets = _random_baskets(13)
    df = _df(spark, baskets)
    want = {s: c for s, c in _brute(baskets).items() if c >= 15}

    def found(df):
        return {tuple(r.itemset): r.support_count for r in df.collect()}

    assert found(im.apriori(df, min_count=15)) == want == found(im.fp_growth(df, min_count=15))
    pairs = {s: c for s, c in want.items() if len(s) > 1}
    assert found(im.son(df, min_count=15)) == pairs == found(im.son(df, parts=3, min_count=15))
    assert found(im.son(df, min_count=len(baskets) + 1)) == {}
    kept = {r.line_no: r.items for r in im.prune_baskets(df, min_count=15).collect()}
    assert kept == {i: sorted((x for x in b if (x,) in want), key=lambda x: (-want[x,], x))
                    for i, b in enumerate(baskets)}


def test_fp_growth_threshold_is_the_ratio_test(spark):
    words = [["a", "b"], ["a"], ["a", "c"], ["b"], ["a", "b", "c"]] * 2
    df = spark.createDataFrame([(w,) for w in words], "items array<string>")
    got = {tuple(r.itemset): r.support_count for r in im.fp_growth(df, 0.4).collect()}
    assert got == {("a",): 8, ("b",): 6, ("c",): 4, ("a", "b"): 4, ("a", "c"): 4}


def test_min_count_matches_double_division(spark):
    for n in (1, 3, 7, 10, 49999, 50003):
        for s in (0.0, 0.01, 0.1, 0.3, 0.4, 0.7, 0.8, 1.0):
            c = spark.range(1).select(im.min_count_for(F.lit(n), s)).first()[0]
            want = next((x for x in range(1, n + 2) if x / n >= s), n + 1)
            assert c == want, (n, s)


def test_count_itemset_support_keeps_zero_counts(spark):
    baskets = _df(spark, [[1, 2], [2, 3], [1, 2, 3]])
    cand = spark.createDataFrame([([1, 2],), ([1, 4],), ([2, 3],), ([2, 3],)],
                                 "itemset array<bigint>")
    got = {tuple(r.itemset): r.support_count for r in im.count_itemset_support(baskets, cand).collect()}
    assert got == {(1, 2): 2, (1, 4): 0, (2, 3): 2}


def test_extend_itemsets(spark):
    pairs = spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 3],), ([3, 4],)],
                                  "itemset array<bigint>")
    loose = {tuple(r.itemset) for r in im.extend_itemsets(pairs).collect()}
    strict = {tuple(r.itemset) for r in im.extend_itemsets(pairs, prune=True).collect()}
    assert loose == {(1, 2, 3), (1, 3, 4), (2, 3, 4)} and strict == {(1, 2, 3)}


def test_summary_has_a_total_even_when_empty(spark):
    empty = spark.createDataFrame([], "itemset array<bigint>")
    assert [(r.itemset_size, r.n_itemsets) for r in im.itemset_summary(empty).collect()] == [(None, 0)]


def test_support_outside_unit_interval_is_rejected(spark):
    with pytest.raises(ValueError):
        im.apriori(_df(spark, [[1]]), 1.5)


def test_patterns_of_all_items_equal_those_of_each(spark):
    baskets = _df(spark, _random_baskets(5))
    every = im.top_patterns_per_item(baskets, None, k=7).collect()
    each = im.top_patterns_per_item(baskets, range(1, 10), k=7).collect()
    assert sorted(every) == sorted(each) and len({r.feature for r in every}) == 9
    counts = {r.item: r.support_count for r in im.item_support(baskets).collect()}
    least = sorted(counts.values())[4]
    common = im.top_patterns_per_item(baskets, None, k=7, min_item_count=least).collect()
    assert sorted(common) == sorted(r for r in every if counts[r.feature] >= least)


def test_a_row_can_stand_for_equal_baskets(spark):
    rows = [("x", [1, 2, 3], 5), ("x", [1, 2], 1), ("x", [3], 9), ("y", [1, 2, 3], 1)]
    baskets = spark.createDataFrame(rows, "g string, items array<bigint>, n bigint")
    limits = spark.createDataFrame([("x", 6), ("y", 2)], "g string, min_count bigint")
    found = {(r.g, tuple(r.itemset)): r.support_count for r in im.mine_itemsets(baskets, limits).collect()}
    assert found == {("x", (1,)): 6, ("x", (2,)): 6, ("x", (3,)): 14, ("x", (1, 2)): 6}


def test_fp_growth_bounds_the_baskets_of_a_task(spark, monkeypatch):
    from tally import session

    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    baskets = spark.createDataFrame([(["a", "b"],)] * 70 + [(["b"],)] * 10, "items array<string>").coalesce(1)
    found = im.fp_growth(baskets, 0.5)
    assert found.rdd.getNumPartitions() == 40
    assert {(*r.itemset, r.support_count) for r in found.collect()} == {("a", 70), ("b", 80), ("a", "b", 70)}


def test_fp_growth_mines_only_items_of_frequent_pairs(spark, monkeypatch):
    from pyspark.ml.fpm import FPGrowth
    from tally import session

    given, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, data: given.append(data) or fit(self, data))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)

    def found(*baskets):
        df = spark.createDataFrame([(None if b is None else b.split(),) for b in baskets], "items array<string>")
        return {(*r.itemset, r.support_count, r.support) for r in im.fp_growth(df, min_count=2).collect()}

    # Baskets without items and missing ones count among all baskets.
    assert found(*["a b x", "a b y", "b a"] * 10, "z x", "", None, "c") == {
        ("a", 30, 30 / 34), ("b", 30, 30 / 34), ("x", 11, 11 / 34), ("y", 10, 10 / 34),
        ("a", "b", 30, 30 / 34), ("a", "x", 10, 10 / 34), ("b", "x", 10, 10 / 34), ("a", "y", 10, 10 / 34),
        ("b", "y", 10, 10 / 34), ("a", "b", "x", 10, 10 / 34), ("a", "b", "y", 10, 10 / 34)}
    assert {x for r in given[0].collect() for x in r["items"]} == {"a", "b", "x", "y"}
    assert given[0].count() == 30 and max(map(len, given[0].rdd.glom().collect())) <= 3
    assert found("a b", "a", "c", "b c") == {("a", 2, 0.5), ("b", 2, 0.5), ("c", 2, 0.5)} and len(given) == 1


def test_a_task_holds_200_000_baskets_at_most(spark):
    from tally.session import dealt

    baskets = spark.createDataFrame([(["a", "b"],)], "items array<string>")
    assert 40_000_000 / dealt(baskets, 40_000_000).rdd.getNumPartitions() <= 200_000
