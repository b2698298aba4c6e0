"""Corpus and stop-word readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import base_name, int64_or_null, strip_bom


def read_corpus(corpus_lines: DataFrame) -> DataFrame:
    """Tag every corpus line with its document.

    Input columns ``file_path, line_no, line``. A document is the file's base
    name, kept exactly (no percent-decoding), so files with the same name in
    different folders form one document. A byte-order mark opening line 1 is
    removed; every other character, blank lines included, is kept.

    Returns ``doc_id, file_path, line_no, text``.
    """
    return corpus_lines.select(
        base_name(F.col("file_path")).alias("doc_id"),
        F.col("file_path"),
        F.col("line_no"),
        strip_bom(F.col("line"), F.col("line_no")).alias("text"),
    )


def read_stopwords(stopword_lines: DataFrame) -> DataFrame:
    """Parse ``term,count`` lines of a hand-kept stop-word list, exactly as written.

    The term is the text before the first comma (the whole line without one),
    not trimmed, unquoted or lower-cased. The count is the rest read as a
    signed 64-bit integer, null when absent or not a number. Lines with an
    empty term give no row.

    Returns ``line_no, term, term_count``.
    """
    line = F.col("line")
    has_comma = F.instr(line, ",") > 0
    term = F.when(has_comma, F.substring_index(line, ",", 1)).otherwise(line)
    rest = F.when(has_comma, F.expr("substr(line, instr(line, ',') + 1)"))
    return (
        stopword_lines.select(
            F.col("line_no"),
            term.alias("term"),
            int64_or_null(rest).alias("term_count"),
        )
        .where(F.col("term") != "")
    )
