import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.operators import pageviews as pvo
from tally.plans import pageviews as pp
from tally.sources import malformed_pageview_lines, parse_pageviews

CASES = [
    ("pageview_parse", pp.pageview_parse, pp.PARSED_LOG_SQL),
    ("pageview_malformed_lines", pp.pageview_malformed_lines, pp.MALFORMED_LINES_SQL),
    ("first_records", pp.first_records, pp.FIRST_RECORDS_SQL),
    ("distinct_record_count", pp.distinct_record_count, pp.DISTINCT_RECORD_COUNT_SQL),
    ("page_size_stats", pp.page_size_stats, pp.PAGE_SIZE_STATS_SQL),
    ("largest_pages", pp.largest_pages, pp.LARGEST_PAGES_SQL),
    ("most_popular_largest_page", pp.most_popular_largest_page, pp.MOST_POPULAR_LARGEST_PAGE_SQL),
    ("longest_title_pages", pp.longest_title_pages, pp.LONGEST_TITLE_PAGES_SQL),
    ("pages_at_least_mean_size", pp.pages_at_least_mean_size, pp.PAGES_AT_LEAST_MEAN_SIZE_SQL),
    ("views_per_project", pp.views_per_project, pp.VIEWS_PER_PROJECT_SQL),
    ("top_projects", pp.top_projects, pp.TOP_PROJECTS_SQL),
    ("leading_word_title_count", pp.leading_word_title_count, pp.LEADING_WORD_TITLE_COUNT_SQL),
    ("leading_word_title_count_excluding", pp.leading_word_title_count_excluding,
     pp.LEADING_WORD_TITLE_COUNT_EXCLUDING_SQL),
    ("single_view_percent", pp.single_view_percent, pp.SINGLE_VIEW_PERCENT_SQL),
    ("title_terms", pp.title_terms, pp.TITLE_TERMS_SQL),
    ("distinct_title_term_count", pp.distinct_title_term_count, pp.DISTINCT_TITLE_TERM_COUNT_SQL),
    ("top_title_terms", pp.top_title_terms, pp.TOP_TITLE_TERMS_SQL),
    ("title_term_counts", pp.title_term_counts, pp.TITLE_TERM_COUNTS_SQL),
    ("top_pages_per_project", pp.top_pages_per_project, pp.TOP_PAGES_PER_PROJECT_SQL),
    ("views_per_project_hour", pp.views_per_project_hour, pp.VIEWS_PER_PROJECT_HOUR_SQL),
    ("duplicate_page_records", pp.duplicate_page_records, pp.DUPLICATE_PAGE_RECORDS_SQL),
    ("pageview_summary", pp.pageview_summary, pp.PAGEVIEW_REPORT_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql(spark, sf, same_as_sql, name, plan, sql):
    same_as_sql(plan(spark, sf), sql, sf)


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql_on_odd_rows(spark, data_root, same_as_sql, name, plan, sql):
    odd = f"{data_root}/odd"
    same_as_sql(plan(spark, odd), sql, odd)


HOUR = dt.datetime(2026, 3, 1, 0, 0)


def _dump(spark, lines, name="d1"):
    rows = [(name, i + 1, line, HOUR, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "dump_file string, line_no bigint, line string, dump_hour timestamp, "
              "loaded_at timestamp")


def test_malformed_lines_get_the_first_reason(spark):
    dump = _dump(spark, [
        "en Main_Page 10 2000", "en Main_Page 10", "en  Main 1 2", " x 1 2",
        "en A 1x 2", "en A 99999999999999999999 2", "en A 1 -", "en A +3 -4", "en A 1\t 2",
    ])
    reasons = {r.line_no: r.reason for r in malformed_pageview_lines(dump).collect()}
    assert reasons == {2: "field_count", 3: "field_count", 4: "empty_field", 5: "bad_views",
                       6: "bad_views", 7: "bad_size", 9: "bad_views"}
    parsed = {r.line_no: (r.views, r.size_bytes) for r in parse_pageviews(dump).collect()}
    assert parsed == {1: (10, 2000), 8: (3, -4)}


def test_copies_of_a_line_count_once(spark):
    dump = _dump(spark, ["en A 1 10", "en B 2 20"]).unionByName(_dump(spark, ["en A 1 10"]))
    records = parse_pageviews(dump, dedupe=False)
    assert pvo.views_per_project(records, ["dump_file", "line_no"]).first().views == 3
    assert pvo.page_size_stats(records, ["dump_file", "line_no"]).first().mean_size == 15


@pytest.mark.parametrize("title,match", [
    ("The", True), ("The_Cat", True), ("The2", True), ("The(", True), ("Theory", False),
    ("the_end", False), ("TheÅ", True), ("XThe", False),
])
def test_leading_word(spark, title, match):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(pvo.leading_word(F.col("title"), "The")).first()[0] is match


def test_title_length_counts_utf16_units(spark):
    dump = _dump(spark, ["en a\U0001F600 1 1", "en abc 1 1"])
    got = pvo.longest_title_pages(parse_pageviews(dump)).collect()
    assert len(got) == 2 and {r.title_length for r in got} == {3}


def test_empty_log_reports(spark):
    empty = parse_pageviews(_dump(spark, ["bad"]))
    stats = pvo.page_size_stats(empty).first()
    assert stats.min_size is None and stats.mean_size is None
    assert pvo.single_view_percent(empty).first().percent is None
    summary = pvo.pageview_summary(empty).first()
    assert summary.distinct_records == 0 and summary.n_projects == 0
