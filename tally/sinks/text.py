"""Text-line outputs.

Every output is a folder of UTF-8 part files without header, written by
Spark's text writer with one line per row. An ordered output is sorted
first: the sort range-partitions the rows, so part ``i`` holds a contiguous
slice of the order and reading the parts by number gives the whole order
(:func:`tally.sources.lines.read_output_lines`). No single task ever holds
the whole output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import shortest_decimal
from tally.sources.lines import read_output_lines


def write_lines(lines: DataFrame, path: str, order_by: Sequence[Column | str] | None = None,
                line: Column | str = "line") -> str:
    """Write the ``line`` column of ``lines`` to the folder ``path``.

    With ``order_by`` the lines are written in that order across the part
    files. Fails when ``path`` exists, so an output is never half-replaced.
    """
    out = lines.orderBy(*order_by) if order_by else lines
    out.select(F.col(line) if isinstance(line, str) else line).write.text(path)
    return path


def write_single_line(spark: SparkSession, text: Column, path: str, source: DataFrame) -> str:
    """Write a one-line output whose text is computed from the one-row ``source``."""
    source.select(text.alias("line")).coalesce(1).write.text(path)
    return path


def read_back(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """The written lines: ``ord, line`` in output order, or ``line`` alone."""
    lines = read_output_lines(spark, path)
    return lines if ordered else lines.select("line")


def term_count_line(counts: DataFrame) -> Column:
    """``term_count TAB term``."""
    return F.concat(counts["term_count"].cast("string"), F.lit("\t"), counts["term"])


def stopword_csv_line(counts: DataFrame) -> Column:
    """``term,term_count`` with no quoting, the form the stop-word reader parses."""
    return F.concat(counts["term"], F.lit(","), counts["term_count"].cast("string"))


def inverted_index_line(index: DataFrame) -> Column:
    """``term_id TAB term TAB d1, d2``."""
    return F.concat_ws("\t", index["term_id"].cast("string"), index["term"],
                       F.array_join(index["doc_ids"], ", "))


def counted_index_line(index: DataFrame) -> Column:
    """``term_id TAB term TAB d1 #2, d2 #1``."""
    postings = F.transform(index["postings"], lambda p: F.concat(
        p["doc_id"], F.lit(" #"), p["tf"].cast("string")))
    return F.concat_ws("\t", index["term_id"].cast("string"), index["term"],
                       F.array_join(postings, ", "))


def _bracketed(itemset: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(itemset.cast("array<string>"), ", "), F.lit("]"))


def son_itemset_line(itemsets: DataFrame) -> Column:
    """``[1, 2] TAB support_count``."""
    return F.concat(_bracketed(itemsets["itemset"]), F.lit("\t"),
                    itemsets["support_count"].cast("string"))


def apriori_itemset_line(itemsets: DataFrame) -> Column:
    """``[1, 2]  (support support_count)`` with support as its shortest decimal."""
    return F.concat(_bracketed(itemsets["itemset"]), F.lit("  ("),
                    shortest_decimal(itemsets["support"]), F.lit(" "),
                    itemsets["support_count"].cast("string"), F.lit(")"))


def fp_growth_itemset_line(itemsets: DataFrame) -> Column:
    """``a b:support_count`` with the items in code-point order."""
    return F.concat(F.array_join(itemsets["itemset"], " "), F.lit(":"),
                    itemsets["support_count"].cast("string"))
