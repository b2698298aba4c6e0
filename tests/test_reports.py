"""The reporting jobs against SQL and against direct computation on invented rows."""

from datetime import date, datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from tally.functions import percent_decoded
from tally.operators import pageviews as pv
from tally.operators import rules, search
from tally.operators.search import documents_with_all_terms, phrase_mentions
from tally.plans import pageviews as pp
from tally.plans import reports
from tally.session import fresh_dir

from table_checks import rows_of

CASES = [
    (reports.title_search_job, reports.TITLE_SEARCH_SQL),
    (reports.title_mentions_job, reports.TITLE_MENTIONS_SQL),
    (reports.document_keywords_job, reports.DOCUMENT_KEYWORDS_SQL),
    (reports.trending_pages_job, reports.TRENDING_PAGES_SQL),
    (reports.traffic_alerts_job, reports.TRAFFIC_ALERTS_SQL),
    (reports.association_rules_job, reports.ASSOCIATION_RULES_SQL),
    (reports.basket_suggestions_job, reports.BASKET_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tiny, same_as_sql, job, sql):
    same_as_sql(job(spark, tiny), sql, tiny)


def test_search_intersects_from_the_rarest_term(spark):
    docs = {"d1": "a a b c", "d2": "a b b b", "d3": "a c", "d10": "a a a b"}
    postings = [(t, d, w.split().count(t)) for d, w in docs.items() for t in set(w.split())]
    phrases = ["b a", "a b a", "a", "a the", "the", "", "zz a", "c b a", "b zz"]
    found = documents_with_all_terms(
        spark.createDataFrame([(p, p.split()) for p in phrases], "phrase string, terms array<string>"),
        spark.createDataFrame(postings, "term string, doc_id string, tf long"),
        spark.createDataFrame([("the",), ("the",)], "term string"), k=3).collect()
    want = []
    for phrase in phrases:
        terms = set(phrase.split()) - {"the"}
        hits = sorted((-sum(words.split().count(t) for t in terms), d) for d, words in docs.items()
                      if terms and terms <= set(words.split()))
        want += [(phrase, i + 1, d, -n) for i, (n, d) in enumerate(hits[:3])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_search_ranks_only_the_best_documents_of_each_block(spark, monkeypatch):
    # 300 documents that hold all words; few of each block may be shuffled to be ranked.
    ranked, first_ranks = [], search.first_ranks

    def seen(rows, *args):
        ranked.append(rows)
        return first_ranks(rows, *args)

    monkeypatch.setattr(search, "first_ranks", seen)
    phrases = spark.createDataFrame([("a b", ["a", "b"]), ("b", ["b"]), ("c b a", ["c", "b", "a"])],
                                    "phrase string, terms array<string>")
    postings = spark.range(300).select(F.concat(F.lit("d"), F.col("id").cast("string")).alias("doc_id"), "id").select(
        F.explode(F.array(*map(F.lit, "abc"))).alias("term"), "doc_id", (F.col("id") % 7 + 1).alias("tf"))
    none = spark.createDataFrame([], "term string")
    want = [(p, i + 1, d, 7 * n) for p, n in (("a b", 2), ("b", 1), ("c b a", 3))
            for i, d in enumerate(sorted(f"d{j}" for j in range(6, 300, 7))[:2])]
    assert rows_of(documents_with_all_terms(phrases, postings, none, k=2)) == want
    blocks = spark.sparkContext.defaultParallelism
    assert sum(rows.count() for rows in ranked) <= 3 * 2 * blocks
    # Small cells and few candidates at a time give the same.
    for limit, n in (("CELL_POSTINGS", 90), ("CELL_SEARCHES", 2), ("CANDIDATES", 5)):
        monkeypatch.setattr(search, limit, n)
    assert rows_of(documents_with_all_terms(phrases, postings, none, k=2)) == want


def test_search_drops_phrases_that_cannot_match_first(spark, monkeypatch):
    kept, stored = {}, search.stored

    def seen(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    monkeypatch.setattr(search, "stored", seen)
    given = [("b a", ["b", "a"]), ("b a", ["b", "a"]), (None, ["the", "b", "the"]), ("the", ["the"]), ("e", []),
             ("n", None), ("a ?", ["a", None]), ("zz a", ["zz", "a"]), ("0 b", ["0", "b"]), ("a am b", ["a", "am", "b"])]
    found = documents_with_all_terms(
        spark.createDataFrame(given, "phrase string, terms array<string>"),
        spark.createDataFrame([("a", "d", 1), ("b", "d", 2), ("b", "e", 1)], "term string, doc_id string, tf long"),
        spark.createDataFrame([("the",), (None,)], "term string"))
    assert rows_of(found) == sorted([("b a", 1, "d", 3)] * 2 + [(None, 1, "d", 2), (None, 2, "e", 1)], key=repr)
    assert rows_of(kept["phrases"].select("phrase").distinct()) == [("a am b",), ("b a",), ("the",), (None,)]


def test_mentions_overlap_and_stay_within_runs(spark):
    texts = {("d", 1): "The a A a b.", ("d", 2): " a b\tA  a", ("e", 1): "b. a b, a", ("f", 1): ""}
    corpus = spark.createDataFrame([(d, d, n, t) for (d, n), t in texts.items()],
                                   "doc_id string, file_path string, line_no long, text string")
    phrases = ["A a", "a a", "a b", "the a a a", "b", "a a a a", "zz a", "a b a a"]
    rows = spark.createDataFrame([(p, p.lower().split()) for p in phrases],
                                 "phrase string, words array<string>")
    want = []
    for phrase in phrases:
        words = phrase.lower().split()
        for doc in "def":
            n = sum(line[i:i + len(words)] == words for (d, _), text in texts.items() if d == doc
                    for line in [text.lower().split()] for i in range(len(line)))
            want += [(phrase, doc, n)] * bool(n)
    assert sorted(map(tuple, phrase_mentions(corpus, rows).collect())) == sorted(want)


def test_mentions_of_repeated_and_missing_rows(spark):
    # Lines and phrases that come twice, and texts and words that are missing.
    lines = [("d", "d", 1, "a b c"), ("d", "d", 1, "a b c"), ("d", "d", 2, None), ("e", "e", 1, "b c. a b"),
             ("e", None, 2, "a b"), (None, "f", 1, "x a b")]
    corpus = spark.createDataFrame(lines, "doc_id string, file_path string, line_no long, text string")
    given = [("a b", ["a", "b"]), ("a b", ["a", "b"]), (None, ["a", "b", "c"]), ("n", None), ("e", []),
             ("a ?", ["a", None]), ("? b", [None, "b"]), ("c", ["c"]), ("c. a", ["c.", "a"])]
    phrases = spark.createDataFrame(given, "phrase string, words array<string>")
    want = [("a b", None, 1), ("a b", "d", 4), ("a b", "e", 1)] * 2 + [(None, "d", 4), ("c", "d", 4)]
    assert rows_of(phrase_mentions(corpus, phrases)) == sorted(want, key=repr)
    for some, more in ((corpus.limit(0), phrases), (corpus, phrases.limit(0))):
        assert phrase_mentions(some, more).isEmpty()


def test_mentions_read_their_inputs_once(spark, monkeypatch):
    kept, stored = {}, search.stored

    def seen(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    monkeypatch.setattr(search, "stored", seen)
    corpus = spark.createDataFrame([("d", "d", 1, "a b c")],
                                   "doc_id string, file_path string, line_no long, text string")
    phrases = spark.createDataFrame([(p, p.split()) for p in ("a b", "a zz", "zz b c", "b c", "yy zz xx")],
                                    "phrase string, words array<string>")
    found = phrase_mentions(corpus, phrases)
    assert rows_of(found) == [("a b", "d", 1), ("b c", "d", 1)]
    # What is left to do reads stored rows only, and phrases with a word at an end that no line has are gone.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan
    assert rows_of(kept["phrase-parts"].select("words").distinct()) == [(("a", "b"),), (("b", "c"),)]


def made_up_log(spark, rows):
    start = datetime(2026, 3, 1)
    return spark.createDataFrame([("f", i, start + timedelta(hours=h), *r, 1)
                                  for i, (h, *r) in enumerate(rows)],
                                 "dump_file string, line_no long, dump_hour timestamp, "
                                 "project string, title string, views long, size_bytes long")


def test_growth_over_a_missing_day_and_in_any_time_zone(spark):
    log = made_up_log(spark, [(1, "en", "A", 5), (23, "en", "A", 2), (24, "en", "A", 9),
                              (24, "en", "B", 2), (72, "en", "A", 3), (73, "en", "B", 3)])
    want = [(date(2026, 3, 2), "en", 1, "A", 9, 7, 2), (date(2026, 3, 2), "en", 2, "B", 2, 0, 2),
            (date(2026, 3, 4), "en", 1, "A", 3, 0, 3), (date(2026, 3, 4), "en", 2, "B", 3, 0, 3)]
    for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted(map(tuple, pv.trending_pages(log).collect())) == want
        assert pv.trending_pages(log, k=1).count() == 2


def test_alerts_for_outages_and_even_numbers_of_days(spark):
    views = {0: 100, 24: 30, 48: 90, 72: 0, 96: 400}
    log = made_up_log(spark, [(h, "en", "A", v) for h, v in views.items() if v] + [(5, "en", "B", 9)])
    start = datetime(2026, 3, 1)
    hours = spark.createDataFrame([(start + timedelta(hours=h),) for h in [*views, 5]],
                                  "dump_hour timestamp")
    want = set()
    for h, v in views.items():
        usual = median(n for other, n in views.items() if other != h)
        if v >= 3 * usual or 3 * v <= usual:
            want.add((start + timedelta(hours=h), "en", v, usual))
    assert want and set(map(tuple, pv.traffic_alerts(log, hours).collect())) == want


def test_escaped_titles_are_decoded_once(spark):
    titles = {"a%20b+c": "a b+c", "caf%C3%a9": "café", "%2541": "%41", "50%": "50%", "%C3x": "%C3x",
              "%EF%BF%BD%": "�%", "�%FF": "�%FF", "%F0%9F%98": "%F0%9F%98", "é%41": "éA"}
    rows = spark.createDataFrame([(t,) for t in titles], "t string")
    assert {r.t: r.d for r in rows.select("t", percent_decoded(F.col("t")).alias("d")).collect()} == titles


def test_daily_pages_add_up_and_are_replaced(spark, tiny):
    out = fresh_dir(spark, "daily")
    before = rows_of(reports.pageview_daily_merge_job(spark, tiny, out))
    first = reports.pageview_daily_merge_job(spark, tiny, out)
    assert rows_of(first) == before
    assert first.where("views != aggregate(hours.views, 0L, (a, v) -> a + v)").isEmpty()
    per_project = first.groupBy("project").agg(F.sum("views").alias("views"))
    assert rows_of(per_project) == rows_of(pp.views_per_project(spark, tiny))
    log = made_up_log(spark, [(1, "en", "caf%C3%A9", 5), (3, "en", "café", 2), (3, "en", "café", 1)])
    assert rows_of(pv.daily_pages(log)) == [
        (date(2026, 3, 1), "en", "café", 8, 2, ((1, 5), (3, 3)))]


def test_chunked_itemsets(spark, tiny):
    from tally.plans import itemsets as ip

    found = reports.son_job_chunked(spark, tiny)
    assert rows_of(found.drop("n_chunks")) == rows_of(ip.son(spark, tiny))
    assert found.where("n_chunks < 1 OR n_chunks > 8").isEmpty()
    blank = reports.son_job_chunked(spark, tiny, keep_blank=True)
    assert blank.first().support < found.where(F.col("itemset") == F.lit(blank.first().itemset)).first().support


def test_suggestions_need_no_rule_that_a_shorter_one_implies(spark):
    given = [(["a"], "y", 0.8), (["a", "b"], "y", 0.7), (["a", "c"], "y", 0.9), (["a", "b"], "z", 0.6)]
    found = spark.createDataFrame(given, "antecedent array<string>, consequent string, confidence double")
    kept = {(*r.antecedent, r.consequent) for r in rules.telling_rules(found).collect()}
    assert kept == {("a", "y"), ("a", "c", "y"), ("a", "b", "z")}
    baskets = spark.createDataFrame([("f", 1, ["a", "b"]), ("f", 2, ["a", "b", "c"])],
                                    "basket_file string, line_no bigint, items array<string>")
    got = sorted(tuple(r) for r in rules.basket_suggestions(baskets, found).collect())
    assert got == [("f", 1, 1, "y", 0.8), ("f", 1, 2, "z", 0.6), ("f", 2, 1, "y", 0.9), ("f", 2, 2, "z", 0.6)]
