"""Corpus term statistics: tokens, counts, stop words."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import WHITESPACE, alnum_pieces
from tally.session import broadcast_if_small


def tokenize(corpus: DataFrame, positions: bool = True) -> DataFrame:
    """Split corpus lines into lower-cased ASCII letter-and-digit tokens.

    Input ``doc_id, file_path, line_no, text`` (see
    :func:`tally.sources.read_corpus`). Lines split at runs of whitespace;
    a piece is kept only if it is entirely ASCII letters and digits (``end.``
    and ``it's`` are dropped, not cleaned) and then lower-cased. ``pos`` is the
    1-based ordinal among the line's kept tokens. Everything happens inside the
    row: no shuffle. With ``positions=False`` the ``pos`` column is left out,
    for plans that only count.

    Returns ``doc_id, file_path, line_no, pos int, term``.
    """
    pieces = alnum_pieces(F.col("text"), WHITESPACE)
    if not positions:
        return corpus.select(
            "doc_id", "file_path", "line_no", F.explode(pieces).alias("_piece")
        ).select("doc_id", "file_path", "line_no", F.lower("_piece").alias("term"))
    return corpus.select(
        "doc_id", "file_path", "line_no", F.posexplode(pieces).alias("_i", "_piece"),
    ).select(
        "doc_id", "file_path", "line_no",
        (F.col("_i") + 1).cast("int").alias("pos"),
        F.lower("_piece").alias("term"),
    )


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term across the corpus: ``term, term_count``.

    A partial count per task is combined after the shuffle, so a term that
    makes up a third of the corpus is still counted by many tasks.
    """
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))


def discover_stopwords(counts: DataFrame, min_count: int = 4000) -> DataFrame:
    """Terms whose corpus-wide total reaches ``min_count``: ``term, term_count``.

    The threshold applies to final totals only, never to partial counts.
    """
    return counts.where(F.col("term_count") >= F.lit(min_count)).select("term", "term_count")


def share_threshold(total_tokens, share: float) -> F.Column:
    """``ceil(share * total_tokens)`` in exact decimal arithmetic."""
    exact_share = F.lit(Decimal(repr(share)))
    return F.ceil(exact_share * total_tokens).cast("bigint")


def discover_stopwords_by_share(counts: DataFrame, share: float = 0.005) -> DataFrame:
    """Stop words at a threshold that scales with the corpus.

    ``min_count = ceil(share * T)`` where T is the number of tokens, computed
    in decimal so that e.g. 0.005 is exact. Returns ``term, term_count,
    min_count``.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie in [0, 1]")
    total = counts.agg(F.sum("term_count").cast("bigint")).scalar()
    min_count = share_threshold(total, share)
    return counts.select("term", "term_count", min_count.alias("min_count")).where(
        F.col("term_count") >= F.col("min_count"))


def terms_by_frequency(stopwords: DataFrame) -> DataFrame:
    """One row per distinct count with its terms ascending: ``term_count, terms``.

    Apply it to a thresholded list (stop words); over a whole vocabulary the
    rows for low counts would hold most terms.
    """
    return (
        stopwords.groupBy("term_count")
        .agg(F.array_sort(F.collect_list("term")).alias("terms"))
        .orderBy(F.desc("term_count"))
    )


def top_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms, ties by term: ``rank, term, term_count``.

    Planned as a per-task top-k merged on one task (``TakeOrderedAndProject``);
    only ``k`` rows per task move.
    """
    return rank_top(counts, [F.desc("term_count"), F.asc("term")], k).select(
        "rank", "term", "term_count")


def rank_top(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with ``rank`` 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens whose term is exactly a stop-word term (no trimming or case folding).

    ``stopwords`` needs a ``term`` column. The list is counted and broadcast
    when small, so the token table is never shuffled for this.
    """
    terms = stopwords.select("term").where(F.col("term").isNotNull()).distinct()
    return tokens.join(broadcast_if_small(terms), "term", "left_anti").select(*tokens.columns)
