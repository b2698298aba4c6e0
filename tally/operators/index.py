"""Inverted indexes and vocabulary statistics over indexed tokens.

Indexed tokens are ``doc_id, term`` rows (stop words already removed). Every
grouping here first pre-aggregates on ``(term, doc_id)`` so that a very
common term is combined by many tasks before its own group is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.ids import with_dense_ids


def term_doc_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: ``term, doc_id, tf``."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(tokens: DataFrame) -> DataFrame:
    """Each term with its distinct documents ascending: ``term, doc_ids``.

    Documents sort by code point, so ``d10`` precedes ``d2``. The flat
    :func:`term_doc_counts` is the form to keep for very large corpora; this
    array form puts a term's whole posting list in one row.
    """
    pairs = tokens.select("term", "doc_id").distinct()
    return doc_lists(pairs)


def doc_lists(pairs: DataFrame) -> DataFrame:
    """``term, doc_ids`` from distinct ``(term, doc_id)`` pairs."""
    return pairs.groupBy("term").agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))


def counted_index(term_docs: DataFrame) -> DataFrame:
    """Each term with its ``(doc_id, tf)`` postings ascending by document.

    Input: :func:`term_doc_counts` rows. Returns ``term, postings``.
    """
    posting = F.struct(F.col("doc_id"), F.col("tf").cast("bigint").alias("tf"))
    return term_docs.groupBy("term").agg(F.array_sort(F.collect_list(posting)).alias("postings"))


def assign_term_ids(terms: DataFrame) -> DataFrame:
    """Number the distinct terms 1..V in ascending code-point order.

    Input: any DataFrame with a ``term`` column. The ids do not depend on
    partitioning; no single task sees the whole vocabulary. Returns
    ``term_id, term``.
    """
    distinct_terms = terms.select("term").distinct()
    return with_dense_ids(distinct_terms, [F.col("term")], "term_id").select("term_id", "term")


def numbered(index: DataFrame) -> DataFrame:
    """Number the rows of an index keyed by term 1..V in term order (``term_id`` first).

    The index is numbered in place, so no separate vocabulary or join is needed.
    """
    return with_dense_ids(index, [F.col("term")], "term_id")


def totals_from_term_docs(term_docs: DataFrame) -> DataFrame:
    """``n_terms, n_single_doc, n_hapax`` from :func:`term_doc_counts` rows."""
    per_term = term_docs.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("tf").alias("n_tokens"))
    return per_term.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count_if(F.col("n_docs") == 1).cast("bigint").alias("n_single_doc"),
        F.count_if(F.col("n_tokens") == 1).cast("bigint").alias("n_hapax"),
    )


def number_index(index: DataFrame, term_ids: DataFrame) -> DataFrame:
    """Attach ``term_id`` to an index keyed by term (both have one row per term)."""
    return term_ids.join(index, "term")


def vocabulary_size(tokens: DataFrame) -> DataFrame:
    """One row ``n_terms``: the number of distinct indexed terms (0 when empty)."""
    return tokens.select("term").distinct().agg(F.count(F.lit(1)).alias("n_terms"))


def term_spread(tokens: DataFrame) -> DataFrame:
    """Per term: its token count and its first and last document.

    A term lies in one document exactly when both documents are equal, so one
    aggregation answers both the once-only and the single-document question.
    """
    return tokens.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )


def hapax_count(tokens: DataFrame) -> DataFrame:
    """One row ``n_terms``: terms with exactly one token in the whole corpus."""
    return term_spread(tokens).agg(
        F.count_if(F.col("n_tokens") == 1).cast("bigint").alias("n_terms"))


def single_doc_term_count(tokens: DataFrame) -> DataFrame:
    """One row ``n_terms``: terms whose tokens all lie in one document."""
    return term_spread(tokens).agg(
        F.count_if(F.col("first_doc") == F.col("last_doc")).cast("bigint").alias("n_terms"))


def document_stats(corpus: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per document: files, lines, tokens and distinct terms.

    ``corpus`` holds ``doc_id, file_path`` per line and ``tokens`` ``doc_id,
    term`` per token. Both sides are pre-aggregated below the document level
    (per file, per term) before the per-document totals. Documents without a
    token keep a row with zero token counts. Returns ``doc_id, n_files,
    n_lines, n_tokens, n_terms``.
    """
    per_file = corpus.groupBy("doc_id", "file_path").agg(F.count(F.lit(1)).alias("n"))
    lines = per_file.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_lines"))
    per_term = tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    terms = per_term.groupBy("doc_id").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"))
    return lines.join(terms, "doc_id", "left").select(
        "doc_id", "n_files", "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
    )
