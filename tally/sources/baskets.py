"""Basket-file readers: one basket per line, items separated by spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import UNSIGNED_DIGITS

# A line starting with one of these characters is a comment, not a basket.
COMMENT_MARKS = "#%@"


def is_basket_line(line: Column, comments: str = COMMENT_MARKS) -> Column:
    """False for empty lines, lines of spaces only, and comment lines."""
    blank = F.ltrim(line, F.lit(" ")) == ""
    comment = F.substring(line, 1, 1).isin(list(comments)) if comments else F.lit(False)
    return ~blank & ~comment


def _pieces(line: Column) -> Column:
    return F.filter(F.split(line, " ", -1), lambda p: p != "")


def _int_items_ok(pieces: Column) -> Column:
    """Every piece is ASCII digits fitting 64 bits.

    A line of digits and spaces with no run of 19 or more digits passes on a
    single regex test; only other lines pay for the per-piece check.
    """
    line = F.col("line")
    plain = line.rlike(r"\A[0-9 ]+\z") & ~line.rlike("[0-9]{19}")
    each = F.forall(
        pieces, lambda p: p.rlike(UNSIGNED_DIGITS) & p.try_cast("bigint").isNotNull())
    return F.when(plain, F.lit(True)).otherwise(each)


def _lines(basket_lines: DataFrame, dataset: str | None, comments: str,
           keep_blank: bool = False) -> DataFrame:
    lines = basket_lines
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    wanted = is_basket_line(F.col("line"), comments)
    if keep_blank:
        wanted = wanted | (F.ltrim("line", F.lit(" ")) == "")
    return lines.where(wanted)


def read_int_baskets(
    basket_lines: DataFrame, dataset: str | None = "incidents", comments: str = COMMENT_MARKS,
    keep_blank: bool = False
) -> DataFrame:
    """Parse integer baskets.

    Comment and blank lines are not baskets. A line whose every non-empty
    piece is a run of ASCII digits fitting 64 bits is a basket; its items are
    the distinct values ascending, so ``017`` and ``17`` are one item. Lines
    with any other piece are left for :func:`basket_quarantine`. With ``keep_blank``, blank
    lines are baskets without items, which count wherever a share of all baskets is asked for.

    Returns ``basket_file, line_no, items array<bigint>``.
    """
    pieces = _pieces(F.col("line"))
    return (
        _lines(basket_lines, dataset, comments, keep_blank)
        .where(_int_items_ok(pieces))
        .select(
            "basket_file",
            "line_no",
            F.array_sort(F.array_distinct(pieces.try_cast("array<bigint>"))).alias("items"),
        )
    )


def basket_quarantine(
    basket_lines: DataFrame, dataset: str | None = "incidents", comments: str = COMMENT_MARKS
) -> DataFrame:
    """Basket lines with a piece that is not a 64-bit non-negative integer.

    Returns ``basket_file, line_no, line, reason``.
    """
    pieces = _pieces(F.col("line"))
    return (
        _lines(basket_lines, dataset, comments)
        .where(~_int_items_ok(pieces))
        .select("basket_file", "line_no", "line", F.lit("non_integer_item").alias("reason"))
    )


def read_str_baskets(
    basket_lines: DataFrame, dataset: str | None = "pantry", comments: str = COMMENT_MARKS
) -> DataFrame:
    """Parse word baskets: items exactly as written, repeats collapsed, ascending.

    Returns ``basket_file, line_no, items array<string>``.
    """
    pieces = _pieces(F.col("line"))
    return _lines(basket_lines, dataset, comments).select(
        "basket_file", "line_no", F.array_sort(F.array_distinct(pieces)).alias("items"))
