"""Corpus plans: tokens, term counts, stop words, inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import index as ix
from tally.operators import sketches as sk
from tally.operators import text as tx
from tally.sources import read_corpus as parse_corpus
from tally.sources import read_stopwords as parse_stopwords
from tally.sources import read_table
from tally.sources.tables import CORPUS_LINES, STOPWORD_LINES


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_corpus(read_table(spark, tables_dir, CORPUS_LINES))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokenize(corpus(spark, tables_dir))


def stopword_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stopwords(read_table(spark, tables_dir, STOPWORD_LINES))


def indexed_tokens(spark: SparkSession, tables_dir: str, positions: bool = True) -> DataFrame:
    words = tx.tokenize(corpus(spark, tables_dir), positions)
    return tx.remove_stopwords(words, stopword_list(spark, tables_dir))


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines tagged with their document (the file's base name)."""
    return corpus(spark, tables_dir)


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept stop-word list parsed exactly as written."""
    return stopword_list(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept token of the corpus with document, file, line and position."""
    return tokens(spark, tables_dir)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide occurrences of each term."""
    return tx.term_counts(tx.tokenize(corpus(spark, tables_dir), positions=False))


def discover_stopwords(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Terms whose corpus-wide count reaches ``min_count``."""
    return tx.discover_stopwords(term_counts(spark, tables_dir), min_count)


def discover_stopwords_by_share(spark: SparkSession, tables_dir: str,
                                share: float = 0.005) -> DataFrame:
    """Terms whose count reaches ``ceil(share * tokens)``."""
    return tx.discover_stopwords_by_share(term_counts(spark, tables_dir), share)


def terms_by_frequency(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words grouped by their count, highest count first."""
    return tx.terms_by_frequency(discover_stopwords(spark, tables_dir, min_count))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent corpus terms."""
    return tx.top_terms(term_counts(spark, tables_dir), k)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus tokens without the stop words of the hand-kept list."""
    return indexed_tokens(spark, tables_dir)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed terms with their sorted distinct documents."""
    return ix.inverted_index(indexed_tokens(spark, tables_dir, False))


def term_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each indexed term per document."""
    return ix.term_doc_counts(indexed_tokens(spark, tables_dir, False))


def counted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed terms with ``(doc_id, tf)`` postings."""
    return ix.counted_index(term_doc_counts(spark, tables_dir))


def assign_term_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed terms numbered 1..V in code-point order."""
    return ix.assign_term_ids(indexed_tokens(spark, tables_dir, False))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct indexed terms."""
    return ix.vocabulary_size(indexed_tokens(spark, tables_dir, False))


def hapax_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of indexed terms occurring once in the whole corpus."""
    return ix.hapax_count(indexed_tokens(spark, tables_dir, False))


def single_doc_term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of indexed terms found in exactly one document."""
    return ix.single_doc_term_count(indexed_tokens(spark, tables_dir, False))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, tokens and distinct terms per document."""
    lines = corpus(spark, tables_dir)
    return ix.document_stats(lines, tx.tokenize(lines, positions=False))


def numbered_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term_id, term, doc_ids`` for the indexed corpus."""
    return ix.numbered(ix.inverted_index(indexed_tokens(spark, tables_dir, False))).select(
        "term_id", "term", "doc_ids")


def numbered_counted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term_id, term, postings`` for the indexed corpus."""
    counted = ix.counted_index(ix.term_doc_counts(indexed_tokens(spark, tables_dir, False)))
    return ix.numbered(counted).select("term_id", "term", "postings")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct indexed terms (HyperLogLog++, within 5%)."""
    return sk.approx_distinct(indexed_tokens(spark, tables_dir, False), "term")


# DuckDB statements over the landing tables, registered as views under their
# names, stating what the plans above return.

CORPUS_SQL = r"""
SELECT regexp_extract(file_path, '[^/]*$') AS doc_id, file_path, line_no,
       CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
            ELSE line END AS text
FROM corpus_lines
"""

TOKENS_SQL = r"""
WITH c AS (""" + CORPUS_SQL + r"""),
pieces AS (
  SELECT doc_id, file_path, line_no,
         list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]+'),
                     lambda p: regexp_full_match(p, '[A-Za-z0-9]+')) AS kept
  FROM c)
SELECT doc_id, file_path, line_no, CAST(i AS INTEGER) AS pos, lower(kept[i]) AS term
FROM pieces, range(1, len(kept) + 1) AS r(i)
"""

STOPWORDS_SQL = r"""
SELECT line_no,
       CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS term,
       CASE WHEN strpos(line, ',') > 0
             AND regexp_full_match(substr(line, strpos(line, ',') + 1), '[+-]?[0-9]+')
            THEN TRY_CAST(substr(line, strpos(line, ',') + 1) AS BIGINT) END AS term_count
FROM stopword_lines
WHERE (CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END) <> ''
"""

TERM_COUNTS_SQL = (
    "WITH t AS (" + TOKENS_SQL + ") SELECT term, count(*) AS term_count FROM t GROUP BY term")

INDEXED_TOKENS_SQL = (
    "WITH t AS (" + TOKENS_SQL + "), s AS (" + STOPWORDS_SQL + ") "
    "SELECT * FROM t WHERE term NOT IN (SELECT term FROM s)")

TOP_TERMS_SQL = (
    "WITH c AS (" + TERM_COUNTS_SQL + ") SELECT CAST(row_number() OVER "
    "(ORDER BY term_count DESC, term) AS INTEGER) AS rank, term, term_count FROM c "
    "ORDER BY term_count DESC, term LIMIT 10")

DISCOVER_STOPWORDS_SQL = (
    "WITH c AS (" + TERM_COUNTS_SQL + ") SELECT term, term_count FROM c WHERE term_count >= 4000")

DISCOVER_STOPWORDS_BY_SHARE_SQL = (
    "WITH c AS (" + TERM_COUNTS_SQL + "), m AS (SELECT CAST(ceil(CAST(0.005 AS DECIMAL(38,10)) * "
    "sum(term_count)) AS BIGINT) AS min_count FROM c) "
    "SELECT term, term_count, min_count FROM c, m WHERE term_count >= min_count")

TERMS_BY_FREQUENCY_SQL = (
    "WITH s AS (" + DISCOVER_STOPWORDS_SQL + ") SELECT term_count, list_sort(list(term)) AS terms "
    "FROM s GROUP BY term_count ORDER BY term_count DESC")

INVERTED_INDEX_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids "
    "FROM t GROUP BY term")

TERM_DOC_COUNTS_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT term, doc_id, count(*) AS tf FROM t "
    "GROUP BY term, doc_id")

COUNTED_INDEX_SQL = (
    "WITH d AS (" + TERM_DOC_COUNTS_SQL + ") SELECT term, "
    "list_sort(list({'doc_id': doc_id, 'tf': tf})) AS postings FROM d GROUP BY term")

ASSIGN_TERM_IDS_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT row_number() OVER (ORDER BY term) AS term_id, "
    "term FROM (SELECT DISTINCT term FROM t)")

VOCABULARY_SIZE_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT count(DISTINCT term) AS n_terms FROM t")

HAPAX_COUNT_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT count(*) AS n_terms FROM "
    "(SELECT term FROM t GROUP BY term HAVING count(*) = 1)")

SINGLE_DOC_TERM_COUNT_SQL = (
    "WITH t AS (" + INDEXED_TOKENS_SQL + ") SELECT count(*) AS n_terms FROM "
    "(SELECT term FROM t GROUP BY term HAVING count(DISTINCT doc_id) = 1)")

DOCUMENT_STATS_SQL = (
    "WITH c AS (" + CORPUS_SQL + "), t AS (" + TOKENS_SQL + "), "
    "l AS (SELECT doc_id, count(DISTINCT file_path) AS n_files, count(*) AS n_lines FROM c GROUP BY doc_id), "
    "k AS (SELECT doc_id, count(*) AS n_tokens, count(DISTINCT term) AS n_terms FROM t GROUP BY doc_id) "
    "SELECT l.doc_id, n_files, n_lines, coalesce(n_tokens, 0) AS n_tokens, "
    "coalesce(n_terms, 0) AS n_terms FROM l LEFT JOIN k USING (doc_id)")

NUMBERED_INVERTED_INDEX_SQL = (
    "WITH i AS (" + INVERTED_INDEX_SQL + ") SELECT row_number() OVER (ORDER BY term) AS term_id, "
    "term, doc_ids FROM i")

NUMBERED_COUNTED_INDEX_SQL = (
    "WITH i AS (" + COUNTED_INDEX_SQL + ") SELECT row_number() OVER (ORDER BY term) AS term_id, "
    "term, postings FROM i")
