"""Jobs that answer questions over several landing tables, each stored as one table.

Every job writes its result under ``out_dir`` and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import sinks
from tally.functions import UNDERSCORE, alnum_pieces
from tally.operators import itemsets as im
from tally.operators import pageviews as pv
from tally.operators import rules, search
from tally.plans import corpus as cp
from tally.plans import itemsets as ip
from tally.plans import pageviews as pp
from tally.session import fresh_dir
from tally.sources import basket_quarantine, read_int_baskets
from tally.sources.pageviews import LINE_KEY


def _written(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = f"{out_dir or fresh_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def title_search_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     k: int = 10) -> DataFrame:
    """For every page title, the ``k`` corpus documents with all its words, best first.

    Returns ``title, rank, doc_id, score``, where the score counts the words in the document.
    """
    out_dir = out_dir or fresh_dir(spark, "title_search_job")
    titles = _written(pp.records(spark, tables_dir).select("title").distinct(), out_dir, "titles").select(
        F.col("title").alias("phrase"),
        alnum_pieces(F.lower("title"), UNDERSCORE).alias("terms"))
    postings = _written(cp.term_doc_counts(spark, tables_dir), out_dir, "term_docs")
    found = search.documents_with_all_terms(titles, postings, cp.stopword_list(spark, tables_dir), k)
    return _written(found.withColumnRenamed("phrase", "title"), out_dir, "matches")


def title_mentions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       min_words: int = 2) -> DataFrame:
    """Where the corpus mentions the pages people view, word for word.

    Titles of at least ``min_words`` plain words are looked for. Returns ``title, doc_id,
    n_mentions``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    pieces = F.size(F.split("title", UNDERSCORE, -1))
    titles = pp.records(spark, tables_dir).select("title").distinct().select(
        F.col("title").alias("phrase"), alnum_pieces(F.lower("title"), UNDERSCORE).alias("words"),
    ).where((pieces >= min_words) & (F.size("words") == pieces))
    found = search.phrase_mentions(cp.corpus(spark, tables_dir), titles)
    return _written(found.withColumnRenamed("phrase", "title"), out_dir, "mentions")


def document_keywords_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          k: int = 10) -> DataFrame:
    """The ``k`` terms that set each corpus document apart from the others."""
    out_dir = out_dir or fresh_dir(spark, "document_keywords_job")
    postings = _written(cp.term_doc_counts(spark, tables_dir), out_dir, "term_docs")
    return _written(search.document_keywords(postings, k), out_dir, "keywords")


def association_rules_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          min_support: float = 0.01, min_confidence: float = 0.5,
                          min_count: int | None = None) -> DataFrame:
    """Which pantry goods are bought together, as rules with confidence and lift.

    Stores the frequent ``itemsets`` and the ``rules``.
    """
    out_dir = out_dir or fresh_dir(spark, "association_rules_job")
    itemsets = _written(im.fp_growth(ip.pantry(spark, tables_dir), min_support, min_count),
                        out_dir, "itemsets")
    return _written(rules.association_rules(itemsets, min_confidence), out_dir, "rules")


def basket_suggestions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           min_support: float = 0.01, min_confidence: float = 0.5, k: int = 5,
                           min_count: int | None = None) -> DataFrame:
    """For every pantry basket, the ``k`` goods it lacks that most often go with what it holds."""
    out_dir = out_dir or fresh_dir(spark, "basket_suggestions_job")
    found = association_rules_job(spark, tables_dir, out_dir, min_support, min_confidence, min_count)
    return _written(rules.basket_suggestions(ip.pantry(spark, tables_dir), found, k), out_dir,
                    "suggestions")


def trending_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       k: int = 10) -> DataFrame:
    """For each day and project, the ``k`` pages whose views grew most over the day before."""
    return _written(pv.trending_pages(pp.records(spark, tables_dir), k, LINE_KEY), out_dir,
                    "trending_pages")


def traffic_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       factor: float = 3.0, min_usual: float = 10.0) -> DataFrame:
    """The hours in which a project's views broke from what is usual at that time of day."""
    hours = pp.dump_lines(spark, tables_dir).select("dump_hour").distinct()
    return _written(pv.traffic_alerts(pp.records(spark, tables_dir), hours, factor, min_usual,
                                      LINE_KEY), out_dir, "traffic_alerts")


def pageview_daily_merge_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """One row per day, project and page with its views hour by hour, stored by ``day``.

    Running the job again, over the whole log or some days of it, replaces these days.
    """
    path = f"{out_dir or fresh_dir(spark, 'pageview_daily_merge_job')}/daily_pages"
    rows = pv.daily_pages(pp.records(spark, tables_dir), LINE_KEY)
    (rows.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def son_job_chunked(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    min_support: float = 0.4, chunks: int = 8, local_support: float = 0.3,
                    keep_blank: bool = False) -> DataFrame:
    """SON itemsets with the number of chunks that found each one frequent in the first pass.

    Outputs: ``quarantine``, ``candidates`` (itemset, n_chunks), ``itemsets`` and
    ``itemset_lines``. With ``keep_blank`` blank lines count as baskets without items.
    """
    im.check_support(min_support)
    if local_support > min_support:
        raise ValueError("local_support above min_support can miss frequent itemsets")
    out_dir = out_dir or fresh_dir(spark, "son_job_chunked")
    lines = ip.basket_lines(spark, tables_dir)
    basket_quarantine(lines).write.parquet(f"{out_dir}/quarantine")
    baskets = read_int_baskets(lines, keep_blank=keep_blank)
    candidates = _written(im.son_candidates(baskets, local_support, chunks), out_dir, "candidates")
    n = F.lit(baskets.count())
    counted = im.count_itemset_support(baskets, candidates).where(
        F.col("support_count") >= im.min_count_for(n, min_support))
    rows = _written(counted.join(candidates, "itemset").select(
        "itemset", "support_count", (F.col("support_count") / n).alias("support"), "n_chunks"),
        out_dir, "itemsets")
    sinks.write_lines(rows, f"{out_dir}/itemset_lines", line=sinks.son_itemset_line(rows))
    return rows


# DuckDB statements over the landing tables, stating what the jobs return.

_KEPT = "list_filter(string_split(lower(title), '_'), lambda p: regexp_full_match(p, '[a-z0-9]+'))"

TITLE_SEARCH_SQL = (
    "WITH t AS (SELECT DISTINCT title FROM (" + pp.PARSED_LOG_SQL + ")), "
    "w AS (SELECT DISTINCT title, unnest(" + _KEPT + ") AS term FROM t), "
    "q AS (SELECT title, term FROM w WHERE term NOT IN (SELECT term FROM (" + cp.STOPWORDS_SQL + "))), "
    "n AS (SELECT title, count(*) AS n FROM q GROUP BY title), "
    "m AS (SELECT title, doc_id, sum(tf) AS score, count(*) AS hits FROM q JOIN ("
    + cp.TERM_DOC_COUNTS_SQL + ") USING (term) GROUP BY title, doc_id), "
    "r AS (SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY score DESC, doc_id) "
    "AS INTEGER) AS rank, doc_id, CAST(score AS BIGINT) AS score FROM m JOIN n USING (title) "
    "WHERE hits = n) SELECT * FROM r WHERE rank <= 10")

# Every line as " w1 w2 | w3 ", in which a piece that is no token stands as a bar. Mentions that
# overlap share words, so each place in the line is compared.
TITLE_MENTIONS_SQL = (
    "WITH t AS (SELECT DISTINCT title FROM (" + pp.PARSED_LOG_SQL + ")), "
    "q AS (SELECT title, " + _KEPT + " AS words FROM t WHERE len(string_split(title, '_')) >= 2 "
    "AND len(" + _KEPT + ") = len(string_split(title, '_'))), "
    "l AS (SELECT doc_id, list_transform(list_filter(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]+'), "
    "lambda p: p <> ''), lambda p: CASE WHEN regexp_full_match(p, '[A-Za-z0-9]+') THEN lower(p) "
    "ELSE '|' END) AS line FROM (" + cp.CORPUS_SQL + ")), "
    "s AS (SELECT doc_id, line, i FROM l, range(1, len(line)) AS r(i)) "
    "SELECT title, doc_id, count(*) AS n_mentions FROM s JOIN q ON line[i] = words[1] "
    "AND line[i + 1] = words[2] AND line[i:i + len(words) - 1] = words GROUP BY title, doc_id")

DOCUMENT_KEYWORDS_SQL = (
    "WITH p AS (" + cp.TERM_DOC_COUNTS_SQL + "), f AS (SELECT term, count(*) AS df FROM p GROUP BY term), "
    "s AS (SELECT doc_id, term, tf, df, round(tf * ln((SELECT count(DISTINCT doc_id) FROM p)::DOUBLE "
    "/ df), 6) AS score FROM p JOIN f USING (term)), "
    "r AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term) "
    "AS INTEGER) AS rank, term, tf, df, score FROM s) SELECT * FROM r WHERE rank <= 10")

TRENDING_PAGES_SQL = (
    "WITH d AS (SELECT CAST(dump_hour AS DATE) AS day, project, title, CAST(sum(views) AS BIGINT) AS views "
    "FROM (" + pp.PARSED_LOG_SQL + ") GROUP BY 1, 2, 3), "
    "g AS (SELECT d.day, d.project, d.title, d.views, coalesce(p.views, 0) AS prev_views FROM d LEFT JOIN d p "
    "ON p.project = d.project AND p.title = d.title AND p.day = d.day - 1 "
    "WHERE d.day > (SELECT min(day) FROM d)), "
    "r AS (SELECT day, project, CAST(row_number() OVER (PARTITION BY day, project "
    "ORDER BY views - prev_views DESC, title) AS INTEGER) AS rank, title, views, prev_views, "
    "views - prev_views AS growth FROM g WHERE views > prev_views) SELECT * FROM r WHERE rank <= 10")

TRAFFIC_ALERTS_SQL = (
    "WITH v AS (" + pp.VIEWS_PER_PROJECT_HOUR_SQL + "), h AS (SELECT DISTINCT dump_hour FROM pagecount_lines), "
    "a AS (SELECT h.dump_hour, hour(h.dump_hour) AS t, p.project, coalesce(v.views, 0) AS views "
    "FROM h CROSS JOIN (SELECT DISTINCT project FROM v) p LEFT JOIN v "
    "ON v.project = p.project AND v.dump_hour = h.dump_hour), "
    "u AS (SELECT x.dump_hour, x.project, x.views, CAST(median(y.views) AS DOUBLE) AS usual FROM a x JOIN a y "
    "ON y.project = x.project AND y.t = x.t AND y.dump_hour <> x.dump_hour GROUP BY ALL) "
    "SELECT * FROM u WHERE usual >= 10 AND (views >= 3 * usual OR 3 * views <= usual)")

ASSOCIATION_RULES_SQL = (
    "WITH b AS (" + ip.STR_BASKETS_SQL + "), s AS ("
    + ip.frequent_itemsets_sql(ip.STR_BASKETS_SQL, 0.01) + "), "
    "r AS (SELECT list_filter(itemset, lambda i: i <> y) AS antecedent, y AS consequent, support_count "
    "FROM s, unnest(itemset) AS u(y) WHERE len(itemset) > 1) "
    "SELECT antecedent, consequent, r.support_count, r.support_count::DOUBLE / x.support_count AS confidence, "
    "r.support_count::DOUBLE / x.support_count / o.support AS lift "
    "FROM r JOIN s x ON x.itemset = r.antecedent JOIN s o ON o.itemset = [r.consequent] "
    "WHERE r.support_count::DOUBLE / x.support_count >= 0.5")

BASKET_SUGGESTIONS_SQL = (
    "WITH rules AS (" + ASSOCIATION_RULES_SQL + "), baskets AS (" + ip.STR_BASKETS_SQL + "), "
    "o AS (SELECT basket_file, line_no, consequent AS item, max(confidence) AS confidence FROM baskets "
    "JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY ALL), "
    "k AS (SELECT basket_file, line_no, CAST(row_number() OVER (PARTITION BY basket_file, line_no "
    "ORDER BY confidence DESC, item) AS INTEGER) AS rank, item, confidence FROM o) "
    "SELECT * FROM k WHERE rank <= 5")
