"""Page-view log plans over the hourly dump lines.

The dump table may hold a line twice (a shard that landed twice). Every plan
parses without de-duplicating and lets the operator remove copies after its
own filters and projections (``line_key``), or not at all where copies
cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import pageviews as pv
from tally.operators import sketches as sk
from tally.sources import malformed_pageview_lines, parse_pageviews, read_table
from tally.sources.pageviews import LINE_KEY
from tally.sources.tables import PAGECOUNT_LINES


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGECOUNT_LINES)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records, copies of a line still present (pass ``LINE_KEY`` on)."""
    return parse_pageviews(dump_lines(spark, tables_dir), dedupe=False)


def pageview_parse(spark: SparkSession, tables_dir: str, mode: str = "PERMISSIVE") -> DataFrame:
    """The parsed log: one typed record per well-formed dump line.

    Malformed lines are left out, or fail the query with ``mode='FAILFAST'``.
    """
    return parse_pageviews(dump_lines(spark, tables_dir), mode)


def pageview_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of malformed dump lines with the reason."""
    return malformed_pageview_lines(dump_lines(spark, tables_dir))


def first_records(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return pv.first_records(records(spark, tables_dir), k, LINE_KEY)


def distinct_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.distinct_record_count(records(spark, tables_dir))


def page_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.page_size_stats(records(spark, tables_dir), LINE_KEY)


def largest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.largest_pages(records(spark, tables_dir), LINE_KEY)


def most_popular_largest_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.most_popular_largest_page(records(spark, tables_dir), LINE_KEY)


def longest_title_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.longest_title_pages(records(spark, tables_dir), LINE_KEY)


def pages_at_least_mean_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.pages_at_least_mean_size(records(spark, tables_dir), LINE_KEY)


def views_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.views_per_project(records(spark, tables_dir), LINE_KEY)


def top_projects(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return pv.top_projects(records(spark, tables_dir), k, LINE_KEY)


def leading_word_title_count(spark: SparkSession, tables_dir: str, word: str = "The") -> DataFrame:
    return pv.leading_word_title_count(records(spark, tables_dir), word, LINE_KEY)


def leading_word_title_count_excluding(spark: SparkSession, tables_dir: str, word: str = "The",
                                       project_prefix: str = "en") -> DataFrame:
    return pv.leading_word_title_count_excluding(
        records(spark, tables_dir), word, project_prefix, LINE_KEY)


def single_view_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.single_view_percent(records(spark, tables_dir), LINE_KEY)


def title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.title_terms(records(spark, tables_dir), LINE_KEY)


def distinct_title_term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.distinct_title_term_count(records(spark, tables_dir))


def title_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.title_term_counts(records(spark, tables_dir), LINE_KEY)


def top_title_terms(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return pv.top_title_terms(records(spark, tables_dir), k, LINE_KEY)


def top_pages_per_project(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return pv.top_pages_per_project(records(spark, tables_dir), k, LINE_KEY)


def views_per_project_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.views_per_project_hour(records(spark, tables_dir), LINE_KEY)


def duplicate_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.duplicate_page_records(records(spark, tables_dir), LINE_KEY)


def pageview_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the log (distinct records, sizes, projects, titles)."""
    return pv.pageview_summary(records(spark, tables_dir), LINE_KEY)


def approx_distinct_title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct title terms (HyperLogLog++, within 5%)."""
    return sk.approx_distinct(pv.title_terms(records(spark, tables_dir)), "term")


def approx_top_title_terms(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                           epsilon: float = 0.0001) -> DataFrame:
    """Heavy-hitter title terms with counts within ``epsilon`` of all terms."""
    terms = pv.title_terms(records(spark, tables_dir), LINE_KEY)
    return sk.heavy_hitters(terms, "term", phi, epsilon)


def approx_page_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile page size within 1% of rank."""
    sizes = pv.one_per_line(records(spark, tables_dir), LINE_KEY, ["size_bytes"])
    return sk.approx_quantiles(sizes, "size_bytes", (0.5, 0.9, 0.99), 0.01)


# DuckDB statements over the landing tables, stating what the plans return.

_INT = r"'[+-]?[0-9]+'"

PARSED_LOG_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (dump_file, line_no) dump_file, line_no, dump_hour, line
               FROM pagecount_lines),
f AS (SELECT *, string_split(line, ' ') AS p FROM lines)
SELECT dump_file, line_no, dump_hour, p[1] AS project, p[2] AS title,
       CAST(p[3] AS BIGINT) AS views, CAST(p[4] AS BIGINT) AS size_bytes
FROM f
WHERE len(p) = 4 AND p[1] <> '' AND p[2] <> ''
  AND regexp_full_match(p[3], """ + _INT + r""") AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[4], """ + _INT + r""") AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
"""

MALFORMED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (dump_file, line_no) dump_file, line_no, line FROM pagecount_lines),
f AS (SELECT *, string_split(line, ' ') AS p FROM lines),
r AS (SELECT dump_file, line_no, line,
        CASE WHEN len(p) <> 4 THEN 'field_count'
             WHEN p[1] = '' OR p[2] = '' THEN 'empty_field'
             WHEN NOT (regexp_full_match(p[3], """ + _INT + r""") AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL) THEN 'bad_views'
             WHEN NOT (regexp_full_match(p[4], """ + _INT + r""") AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL) THEN 'bad_size'
        END AS reason FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _over_log(body: str) -> str:
    return "WITH log AS (" + PARSED_LOG_SQL + ") " + body


FIRST_RECORDS_SQL = _over_log(
    "SELECT dump_file, line_no, project, title, views, size_bytes FROM log "
    "ORDER BY dump_file, line_no LIMIT 10")

DISTINCT_RECORD_COUNT_SQL = _over_log(
    "SELECT count(*) AS n_records FROM (SELECT DISTINCT project, title, views, size_bytes FROM log)")

PAGE_SIZE_STATS_SQL = _over_log(
    "SELECT min(size_bytes) AS min_size, max(size_bytes) AS max_size, "
    "CAST(CASE WHEN count(*) > 0 THEN trunc(sum(CAST(size_bytes AS HUGEINT)) / count(*)) END AS BIGINT) "
    "AS mean_size FROM log")

LARGEST_PAGES_SQL = _over_log(
    "SELECT dump_file, line_no, project, title, views, size_bytes FROM log "
    "WHERE size_bytes = (SELECT max(size_bytes) FROM log)")

MOST_POPULAR_LARGEST_PAGE_SQL = _over_log(
    "SELECT dump_file, line_no, project, title, views, size_bytes FROM log "
    "WHERE size_bytes = (SELECT max(size_bytes) FROM log) "
    "ORDER BY views DESC, project, title, dump_file, line_no LIMIT 1")

_UTF16_LENGTH = r"CAST(length(title) + len(regexp_extract_all(title, '[\x{10000}-\x{10FFFF}]')) AS INTEGER)"

LONGEST_TITLE_PAGES_SQL = _over_log(
    "SELECT dump_file, line_no, project, title, views, size_bytes, title_length FROM "
    "(SELECT *, " + _UTF16_LENGTH + " AS title_length FROM log) "
    "WHERE title_length = (SELECT max(" + _UTF16_LENGTH + ") FROM log)")

PAGES_AT_LEAST_MEAN_SIZE_SQL = _over_log(
    "SELECT dump_file, line_no, project, title, views, size_bytes FROM log "
    "WHERE size_bytes >= (SELECT trunc(sum(CAST(size_bytes AS HUGEINT)) / count(*)) FROM log)")

VIEWS_PER_PROJECT_SQL = _over_log(
    "SELECT project, CAST(sum(views) AS BIGINT) AS views FROM log GROUP BY project")

TOP_PROJECTS_SQL = _over_log(
    "SELECT CAST(row_number() OVER (ORDER BY views DESC, project) AS INTEGER) AS rank, project, views "
    "FROM (SELECT project, CAST(sum(views) AS BIGINT) AS views FROM log GROUP BY project) "
    "ORDER BY views DESC, project LIMIT 10")

_THE = "(title = 'The' OR (starts_with(title, 'The') AND length(title) > 3 " \
       "AND NOT regexp_full_match(substr(title, 4, 1), '[A-Za-z]')))"

LEADING_WORD_TITLE_COUNT_SQL = _over_log(
    "SELECT count(*) AS n_titles FROM log WHERE " + _THE)

LEADING_WORD_TITLE_COUNT_EXCLUDING_SQL = _over_log(
    "SELECT count(*) AS n_titles FROM log WHERE " + _THE + " AND NOT starts_with(project, 'en')")

SINGLE_VIEW_PERCENT_SQL = _over_log(
    "SELECT CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(views = 1) / count(*) END "
    "AS percent FROM log")

TITLE_TERMS_SQL = _over_log(
    "SELECT dump_file, line_no, CAST(i AS INTEGER) AS pos, kept[i] AS term FROM "
    "(SELECT dump_file, line_no, list_filter(string_split(lower(title), '_'), "
    "lambda p: regexp_full_match(p, '[A-Za-z0-9]+')) AS kept FROM log), "
    "range(1, len(kept) + 1) AS r(i)")

DISTINCT_TITLE_TERM_COUNT_SQL = (
    "WITH t AS (" + TITLE_TERMS_SQL + ") SELECT count(DISTINCT term) AS n_terms FROM t")

TITLE_TERM_COUNTS_SQL = (
    "WITH t AS (" + TITLE_TERMS_SQL + ") SELECT term, count(*) AS term_count FROM t GROUP BY term")

TOP_TITLE_TERMS_SQL = (
    "WITH c AS (" + TITLE_TERM_COUNTS_SQL + ") SELECT CAST(row_number() OVER "
    "(ORDER BY term_count DESC, term) AS INTEGER) AS rank, term, term_count FROM c "
    "ORDER BY term_count DESC, term LIMIT 1")

TOP_PAGES_PER_PROJECT_SQL = _over_log(
    "SELECT project, CAST(rank AS INTEGER) AS rank, title, views FROM ("
    "SELECT project, title, views, row_number() OVER (PARTITION BY project ORDER BY views DESC, title) "
    "AS rank FROM (SELECT project, title, CAST(sum(views) AS BIGINT) AS views FROM log "
    "GROUP BY project, title)) WHERE rank <= 3")

VIEWS_PER_PROJECT_HOUR_SQL = _over_log(
    "SELECT dump_hour, project, CAST(sum(views) AS BIGINT) AS views, count(*) AS n_lines "
    "FROM log GROUP BY dump_hour, project")

DUPLICATE_PAGE_RECORDS_SQL = _over_log(
    "SELECT project, title, views, size_bytes, count(*) AS n_lines FROM log "
    "GROUP BY project, title, views, size_bytes HAVING count(*) >= 2")

PAGEVIEW_REPORT_SQL = _over_log(
    "SELECT (SELECT count(*) FROM (SELECT DISTINCT project, title, views, size_bytes FROM log)) "
    "AS distinct_records, min(size_bytes) AS min_size, max(size_bytes) AS max_size, "
    "CAST(CASE WHEN count(*) > 0 THEN trunc(sum(CAST(size_bytes AS HUGEINT)) / count(*)) END AS BIGINT) "
    "AS mean_size, count(DISTINCT project) AS n_projects, count_if(" + _THE + ") AS the_titles, "
    "count_if(" + _THE + " AND NOT starts_with(project, 'en')) AS the_titles_non_en, "
    "CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(views = 1) / count(*) END "
    "AS single_view_percent, (SELECT count(DISTINCT term) FROM (" + TITLE_TERMS_SQL + ")) "
    "AS distinct_title_terms FROM log")

HOURLY_VIEWS_LATE_MERGE_SQL = (
    "WITH log AS (SELECT l.*, p.loaded_at FROM (" + PARSED_LOG_SQL + ") l JOIN "
    "(SELECT DISTINCT dump_file, line_no, loaded_at FROM pagecount_lines) p USING (dump_file, line_no)) "
    "SELECT dump_hour, project, CAST(sum(views) AS BIGINT) AS views, count(*) AS n_lines, "
    "max(loaded_at) AS last_loaded_at FROM log GROUP BY dump_hour, project")

STREAM_HOURLY_VIEWS_WATERMARK_SQL = (
    "WITH log AS (SELECT l.*, p.loaded_at FROM (" + PARSED_LOG_SQL + ") l JOIN "
    "(SELECT DISTINCT dump_file, line_no, loaded_at FROM pagecount_lines) p USING (dump_file, line_no)) "
    "SELECT dump_hour, project, CAST(sum(views) AS BIGINT) AS views, count(*) AS n_lines FROM log "
    "WHERE loaded_at IS NULL OR loaded_at <= dump_hour + INTERVAL 7 HOUR GROUP BY dump_hour, project")

HOURLY_VIEWS_CORRECTIONS_SQL = (
    "WITH pagecount_lines AS (SELECT DISTINCT ON (dump_file, line_no) dump_file, line_no, dump_hour, "
    "line FROM pagecount_landings ORDER BY dump_file, line_no, landed_at DESC NULLS LAST, "
    "landing_id DESC) " + VIEWS_PER_PROJECT_HOUR_SQL.replace("WITH log", ", log", 1))
