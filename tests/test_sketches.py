from pyspark.sql import functions as F

from tally.operators import pageviews as pvo
from tally.operators import sketches as sk
from tally.plans import corpus as cp
from tally.plans import pageviews as pp
from tally.sources.pageviews import LINE_KEY


def test_distinct_estimates_within_five_percent(spark, sf):
    exact = pp.distinct_title_term_count(spark, sf).first().n_terms
    est = pp.approx_distinct_title_terms(spark, sf).first().n_terms_est
    assert abs(est - exact) <= 0.05 * exact
    exact_v = cp.vocabulary_size(spark, sf).first().n_terms
    est_v = cp.approx_vocabulary_size(spark, sf).first().n_terms_est
    assert abs(est_v - exact_v) <= 0.05 * exact_v


def test_heavy_hitters_bounds(spark, sf):
    phi, eps = 0.001, 0.0001
    terms = pvo.title_terms(pp.records(spark, sf), LINE_KEY)
    m = terms.count()
    true = {r.term: r.term_count for r in pvo.title_term_counts(pp.records(spark, sf), LINE_KEY)
            .collect()}
    got = {r.term: r.est_count for r in pp.approx_top_title_terms(spark, sf, phi, eps).collect()}
    assert {t for t, c in true.items() if c > phi * m} <= set(got)
    assert all(true[t] >= (phi - eps) * m for t in got)
    assert all(abs(true[t] - c) <= eps * m for t, c in got.items())


def test_heavy_hitters_on_a_skewed_column(spark):
    # One value is a third of the rows, spread over every partition.
    df = spark.range(0, 30000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        .alias("v"))
    got = {r.v: r.est_count for r in sk.heavy_hitters(df, "v", 0.01, 0.001).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 10000) <= 30


def test_heavy_hitters_bounds_hold_when_the_summary_compacts(spark):
    # One partition of mostly unique values with k = 500: the summary passes
    # 2k counters after the first Arrow batch and compacts many times.
    n = 60000
    v = (F.when(F.col("id") % 3 == 0, F.lit("a"))
         .when(F.col("id") % 10 == 1, F.lit("b"))
         .when(F.col("id") % 50 == 2, F.lit("c"))
         .otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))))
    df = spark.range(0, n, 1, 1).select(v.alias("v"))
    phi, eps = 0.01, 0.002
    true = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    got = {r.v: r.est_count for r in sk.heavy_hitters(df, "v", phi, eps).collect()}
    assert {t for t, c in true.items() if c > phi * n} <= set(got)
    assert all(true[t] >= (phi - eps) * n for t in got)
    assert all(0 <= true[t] - c <= eps * n for t, c in got.items())


def test_quantiles_within_rank_error(spark, sf):
    sizes = sorted(r.size_bytes for r in pp.pageview_parse(spark, sf).select("size_bytes").collect())
    n = len(sizes)
    got = {r.p: r.size_bytes for r in pp.approx_page_size_quantiles(spark, sf).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, v in got.items():
        below = sum(1 for s in sizes if s < v)
        at_most = sum(1 for s in sizes if s <= v)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "term string, size_bytes bigint")
    assert sk.approx_distinct(empty, "term").first().n_terms_est == 0
    assert sk.approx_quantiles(empty, "size_bytes").count() == 0
