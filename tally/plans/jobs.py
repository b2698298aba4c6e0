"""End-to-end jobs: compute a result, store it, and write its text outputs.

Every job takes the landing-table folder and an output folder. The result
rows are first stored as Parquet under the output folder and read back, so
each text output is written from stored rows (no recomputation, lineage cut)
and a lost executor only repeats work from that table. The jobs return the
stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import sinks
from tally.operators import index as ix
from tally.operators import itemsets as im
from tally.operators import pageviews as pvo
from tally.operators import text as tx
from tally.plans import corpus as cp
from tally.plans import itemsets as ip
from tally.plans import pageviews as pp
from tally.plans import shards
from tally.sources import (
    basket_quarantine,
    malformed_pageview_lines,
    parse_pageviews,
    read_lines,
    read_stopwords,
)
from tally.session import fresh_dir
from tally.sources.pageviews import LINE_KEY


def _by_count() -> list:
    """Highest count first, ties by term."""
    return [F.desc("term_count"), F.asc("term")]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stopword_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 min_count: int = 4000) -> DataFrame:
    """Discover stop words and write them twice.

    Outputs under ``out_dir``: ``stopwords`` (Parquet rows ``term,
    term_count``), ``term_counts`` ('term_count TAB term' lines) and
    ``stopwords_csv`` (headerless 'term,term_count' lines, the list the index
    jobs read), both highest count first, ties by term.
    """
    out_dir = out_dir or fresh_dir(spark, "stopword_job")
    rows = _stored(cp.discover_stopwords(spark, tables_dir, min_count), f"{out_dir}/stopwords")
    sinks.write_lines(rows, f"{out_dir}/term_counts", _by_count(), sinks.term_count_line(rows))
    sinks.write_lines(rows, f"{out_dir}/stopwords_csv", _by_count(), sinks.stopword_csv_line(rows))
    return rows


def stopwords_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a 'term,count' stop-word folder (as written by :func:`stopword_job`)."""
    return read_stopwords(read_lines(spark, path))


def _indexed_tokens(spark: SparkSession, tables_dir: str, stopwords_path: str | None) -> DataFrame:
    words = tx.tokenize(cp.corpus(spark, tables_dir), positions=False)
    stop = (cp.stopword_list(spark, tables_dir) if stopwords_path is None
            else stopwords_from_csv(spark, stopwords_path))
    return tx.remove_stopwords(words, stop)


def _write_totals(spark: SparkSession, term_docs: DataFrame, out_dir: str) -> DataFrame:
    totals = _stored(ix.totals_from_term_docs(term_docs), f"{out_dir}/totals")
    v = F.col("n_terms").cast("string")
    u = F.col("n_single_doc").cast("string")
    sinks.write_single_line(spark, F.concat(F.lit("Total\t"), v), f"{out_dir}/count", totals)
    sinks.write_single_line(spark, F.concat(F.lit("Total\t"), u), f"{out_dir}/uniqfiles", totals)
    sinks.write_single_line(spark, F.concat(F.lit("Total Uniq:  "), u), f"{out_dir}/uniq_total",
                            totals)
    return totals


def _term_docs(spark: SparkSession, tables_dir: str, stopwords_path: str | None,
               out_dir: str) -> DataFrame:
    """The one pass over the corpus: per (term, document) counts, stored."""
    words = _indexed_tokens(spark, tables_dir, stopwords_path)
    return _stored(ix.term_doc_counts(words), f"{out_dir}/term_docs")


def inverted_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       stopwords_path: str | None = None) -> DataFrame:
    """Numbered inverted index after stop-word removal.

    Stop words come from the ``stopword_lines`` table, or from a CSV folder
    written by :func:`stopword_job` when ``stopwords_path`` is given. The
    corpus is tokenized once into stored per-document counts
    (``term_docs``); the index, its ids and the totals all derive from them.
    Outputs: ``index`` (Parquet ``term_id, term, doc_ids``), ``index_lines``
    ('id TAB term TAB d1, d2' by id), and the totals ``count``,
    ``uniqfiles`` and ``uniq_total``.
    """
    out_dir = out_dir or fresh_dir(spark, "inverted_index_job")
    term_docs = _term_docs(spark, tables_dir, stopwords_path, out_dir)
    index = ix.number_index(ix.doc_lists(term_docs), ix.assign_term_ids(term_docs))
    rows = _stored(index.select("term_id", "term", "doc_ids"), f"{out_dir}/index")
    sinks.write_lines(rows, f"{out_dir}/index_lines", ["term_id"], sinks.inverted_index_line(rows))
    _write_totals(spark, term_docs, out_dir)
    return rows


def counted_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      stopwords_path: str | None = None) -> DataFrame:
    """Numbered index with per-document counts; outputs as :func:`inverted_index_job`
    with 'id TAB term TAB d1 #2, d2 #1' lines."""
    out_dir = out_dir or fresh_dir(spark, "counted_index_job")
    term_docs = _term_docs(spark, tables_dir, stopwords_path, out_dir)
    index = ix.number_index(ix.counted_index(term_docs), ix.assign_term_ids(term_docs))
    rows = _stored(index.select("term_id", "term", "postings"), f"{out_dir}/index")
    sinks.write_lines(rows, f"{out_dir}/index_lines", ["term_id"], sinks.counted_index_line(rows))
    _write_totals(spark, term_docs, out_dir)
    return rows


def index_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three one-line totals of an index job: ``output, line``."""
    parts = [
        sinks.read_back(spark, f"{out_dir}/{name}", ordered=False).select(
            F.lit(name).alias("output"), "line")
        for name in ("count", "uniqfiles", "uniq_total")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pageview_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load dump lines into a typed table, one row per line, re-runnable.

    Outputs: ``pageviews`` (Parquet, partitioned by ``dump_file``), ``quarantine``
    (malformed lines with the reason, also by ``dump_file``) and ``landed`` (the files
    loaded). A run loads the shards that have lines in files not loaded yet and
    replaces their partitions, so that a shard may land in parts, and one that was
    written before a stop is replaced instead of added again.
    """
    out_dir = out_dir or fresh_dir(spark, "pageview_load_job")
    lines = pp.dump_lines(spark, tables_dir)
    arrived = shards.arrivals(lines, f"{out_dir}/landed")
    pending = shards.of_shards(lines, arrived)
    records = parse_pageviews(pending)
    if not arrived.isEmpty():
        for table, rows in (("pageviews", records), ("quarantine", malformed_pageview_lines(pending))):
            shards.replace_shards(rows, f"{out_dir}/{table}")
        arrived.write.mode("append").parquet(f"{out_dir}/landed")
    return shards.read_shards(records, f"{out_dir}/pageviews")


def pageview_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-row log summary, stored as ``report`` under ``out_dir``."""
    out_dir = out_dir or fresh_dir(spark, "pageview_report_job")
    return _stored(pvo.pageview_summary(pp.records(spark, tables_dir), LINE_KEY),
                   f"{out_dir}/report")


def _incident_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    basket_quarantine(ip.basket_lines(spark, tables_dir), "incidents").write.parquet(
        f"{out_dir}/quarantine")


def son_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: float = 0.4,
            parts: int = 1) -> DataFrame:
    """SON itemsets of two or more items; outputs ``quarantine``, ``itemsets``
    (Parquet) and ``itemset_lines`` ('[1, 2] TAB count')."""
    out_dir = out_dir or fresh_dir(spark, "son_job")
    im.check_support(min_support)
    _incident_quarantine(spark, tables_dir, out_dir)
    rows = _stored(ip.son(spark, tables_dir, min_support, parts=parts), f"{out_dir}/itemsets")
    sinks.write_lines(rows, f"{out_dir}/itemset_lines", line=sinks.son_itemset_line(rows))
    return rows


def apriori_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                min_support: float = 0.8) -> DataFrame:
    """Apriori itemsets; outputs ``quarantine``, ``itemsets``, ``itemset_lines``
    ('[1, 2]  (support count)') and ``summary`` (itemsets per size and total)."""
    out_dir = out_dir or fresh_dir(spark, "apriori_job")
    im.check_support(min_support)
    _incident_quarantine(spark, tables_dir, out_dir)
    rows = _stored(ip.apriori(spark, tables_dir, min_support), f"{out_dir}/itemsets")
    sinks.write_lines(rows, f"{out_dir}/itemset_lines", line=sinks.apriori_itemset_line(rows))
    im.itemset_summary(rows).write.parquet(f"{out_dir}/summary")
    return rows


def fp_growth_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  min_support: float = 0.1) -> DataFrame:
    """FP-Growth over word baskets; outputs ``itemsets``, ``itemset_lines``
    ('a b:count') and ``count`` ('Total TAB n')."""
    out_dir = out_dir or fresh_dir(spark, "fp_growth_job")
    im.check_support(min_support)
    rows = _stored(ip.fp_growth(spark, tables_dir, min_support), f"{out_dir}/itemsets")
    sinks.write_lines(rows, f"{out_dir}/itemset_lines", line=sinks.fp_growth_itemset_line(rows))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    sinks.write_single_line(spark, F.concat(F.lit("Total\t"), F.col("n").cast("string")),
                            f"{out_dir}/count", total)
    return rows


def top_patterns_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     features: Sequence = (17,), k: int = 50, min_count: int = 1) -> DataFrame:
    """Top-k itemsets per feature item, stored as the table ``patterns``."""
    out_dir = out_dir or fresh_dir(spark, "top_patterns_job")
    return _stored(ip.top_patterns_per_item(spark, tables_dir, features, k, min_count),
                   f"{out_dir}/patterns")


# Writers: each writes its lines to a new folder and returns them read back.

def write_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      min_count: int = 4000) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_term_counts")
    rows = cp.discover_stopwords(spark, tables_dir, min_count)
    sinks.write_lines(rows, out_dir, _by_count(), sinks.term_count_line(rows))
    return sinks.read_back(spark, out_dir)


def write_stopwords(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    min_count: int = 4000) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_stopwords")
    rows = cp.discover_stopwords(spark, tables_dir, min_count)
    sinks.write_lines(rows, out_dir, _by_count(), sinks.stopword_csv_line(rows))
    return sinks.read_back(spark, out_dir)


def write_inverted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_inverted_index")
    inverted_index_job(spark, tables_dir, out_dir)
    return sinks.read_back(spark, f"{out_dir}/index_lines")


def write_counted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_counted_index")
    counted_index_job(spark, tables_dir, out_dir)
    return sinks.read_back(spark, f"{out_dir}/index_lines")


def write_index_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_index_summary")
    _write_totals(spark, _term_docs(spark, tables_dir, None, out_dir), out_dir)
    return index_summary(spark, out_dir)


def write_son_itemsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       min_support: float = 0.4) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_son_itemsets")
    son_job(spark, tables_dir, out_dir, min_support)
    return sinks.read_back(spark, f"{out_dir}/itemset_lines", ordered=False)


def write_apriori_itemsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           min_support: float = 0.8) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_apriori_itemsets")
    apriori_job(spark, tables_dir, out_dir, min_support)
    return sinks.read_back(spark, f"{out_dir}/itemset_lines", ordered=False)


def write_fp_growth_itemsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             min_support: float = 0.1) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "write_fp_growth_itemsets")
    fp_growth_job(spark, tables_dir, out_dir, min_support)
    return sinks.read_back(spark, f"{out_dir}/itemset_lines", ordered=False)
