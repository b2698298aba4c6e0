"""Itemset plans over the basket files (integer incidents, word pantry)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tally.operators import itemsets as im
from tally.sources import basket_quarantine, read_table
from tally.sources import read_int_baskets as parse_int_baskets
from tally.sources import read_str_baskets as parse_str_baskets
from tally.sources.tables import BASKET_LINES


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASKET_LINES)


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_int_baskets(basket_lines(spark, tables_dir), "incidents")


def pantry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_str_baskets(basket_lines(spark, tables_dir), "pantry")


def read_int_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident baskets: distinct integer items ascending, per basket line."""
    return incidents(spark, tables_dir)


def incident_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident lines set aside for holding a non-integer item."""
    return basket_quarantine(basket_lines(spark, tables_dir), "incidents")


def read_str_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pantry baskets: distinct word items ascending, per basket line."""
    return pantry(spark, tables_dir)


def basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.basket_stats(incidents(spark, tables_dir))


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.item_support(incidents(spark, tables_dir))


def prune_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    return im.prune_baskets(incidents(spark, tables_dir), min_support)


def frequent_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    return im.frequent_pairs(incidents(spark, tables_dir), min_support)


def apriori(spark: SparkSession, tables_dir: str, min_support: float = 0.8) -> DataFrame:
    return im.apriori(incidents(spark, tables_dir), min_support)


def son_candidates(spark: SparkSession, tables_dir: str, local_support: float = 0.4,
                   parts: int = 1) -> DataFrame:
    return im.son_candidates(incidents(spark, tables_dir), local_support, parts)


def son(spark: SparkSession, tables_dir: str, min_support: float = 0.4,
        local_support: float | None = None, parts: int = 1, min_size: int = 2) -> DataFrame:
    return im.son(incidents(spark, tables_dir), min_support, local_support, parts, min_size)


def fp_growth(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    return im.fp_growth(pantry(spark, tables_dir), min_support)


def top_patterns_per_item(spark: SparkSession, tables_dir: str, features: Sequence = (17,),
                          k: int = 50, min_count: int = 1) -> DataFrame:
    return im.top_patterns_per_item(incidents(spark, tables_dir), features, k, min_count)


def top_patterns_per_item_many_features(spark: SparkSession, tables_dir: str,
                                        min_item_count: int = 1, k: int = 50,
                                        min_count: int = 1) -> DataFrame:
    """The most frequent itemsets of every incident item, all items mined at once."""
    return im.top_patterns_per_item(incidents(spark, tables_dir), None, k, min_count, min_item_count)


def itemset_summary(spark: SparkSession, tables_dir: str, min_support: float = 0.4) -> DataFrame:
    return im.itemset_summary(im.apriori(incidents(spark, tables_dir), min_support))


# DuckDB statements over the landing tables, stating what the plans return.

_BASKET_PIECES = r"""
SELECT basket_file, line_no, list_filter(string_split(line, ' '), lambda p: p <> '') AS pieces
FROM basket_lines
WHERE dataset = '{dataset}' AND ltrim(line, ' ') <> '' AND substr(line, 1, 1) NOT IN ('#', '%', '@')
"""

INT_BASKETS_SQL = (
    "SELECT basket_file, line_no, list_sort(list_distinct(list_transform(pieces, lambda p: "
    "TRY_CAST(p AS BIGINT)))) AS items FROM (" + _BASKET_PIECES.format(dataset="incidents") + ") "
    "WHERE len(list_filter(pieces, lambda p: NOT (regexp_full_match(p, '[0-9]+') "
    "AND TRY_CAST(p AS BIGINT) IS NOT NULL))) = 0")

STR_BASKETS_SQL = (
    "SELECT basket_file, line_no, list_sort(list_distinct(pieces)) AS items FROM ("
    + _BASKET_PIECES.format(dataset="pantry") + ")")

BASKET_STATS_SQL = (
    "WITH b AS (" + INT_BASKETS_SQL + ") SELECT (SELECT count(*) FROM b) AS n_baskets, "
    "(SELECT count(DISTINCT i) FROM b, unnest(items) AS u(i)) AS n_items, "
    "(SELECT max(i) FROM b, unnest(items) AS u(i)) AS max_item")

ITEM_SUPPORT_SQL = (
    "WITH b AS (" + INT_BASKETS_SQL + ") SELECT i AS item, count(*) AS support_count "
    "FROM b, unnest(items) AS u(i) GROUP BY i")

PRUNE_BASKETS_SQL = (
    "WITH b AS (" + INT_BASKETS_SQL + "), n AS (SELECT count(*) AS n FROM b), "
    "s AS (SELECT i AS item, count(*) AS c FROM b, unnest(items) AS u(i) GROUP BY i), "
    "f AS (SELECT item, c FROM s, n WHERE c::DOUBLE / n >= 0.1::DOUBLE), "
    "e AS (SELECT basket_file, line_no, i FROM b, unnest(items) AS u(i)) "
    "SELECT b.basket_file, b.line_no, coalesce((SELECT list(e.i ORDER BY f.c DESC, e.i) FROM e JOIN f "
    "ON e.i = f.item WHERE e.basket_file = b.basket_file AND e.line_no = b.line_no), []) AS items FROM b")

# All itemsets of each basket, by extending a set only with larger items.
# Baskets are first cut to their frequent items: every item of a frequent
# itemset is itself frequent, so nothing is lost and the enumeration stays
# small at the supports the plans use.
_SUBSETS = (
    "WITH RECURSIVE raw AS ({baskets}), n AS (SELECT count(*) AS n FROM raw), "
    "freq AS (SELECT i FROM raw, unnest(items) AS u(i), n GROUP BY i, n "
    "HAVING count(*)::DOUBLE / n >= {support}::DOUBLE), "
    "b AS (SELECT basket_file, line_no, list_sort(list_intersect(items, "
    "coalesce((SELECT list(i) FROM freq), []))) AS items FROM raw), "
    "sub(basket_file, line_no, itemset, last_pos) AS ("
    "SELECT basket_file, line_no, [items[i]], i FROM b, range(1, len(items) + 1) AS r(i) "
    "UNION ALL SELECT s.basket_file, s.line_no, list_append(s.itemset, b.items[j]), j "
    "FROM sub s JOIN b USING (basket_file, line_no), range(s.last_pos + 1, len(b.items) + 1) AS r(j) "
    "WHERE len(s.itemset) < {max_size}) ")


def frequent_itemsets_sql(baskets_sql: str, min_support: float, min_size: int = 1,
                          max_size: int = 64) -> str:
    """Frequent itemsets by enumerating every subset of each basket's frequent items."""
    return (
        _SUBSETS.format(baskets=baskets_sql, max_size=max_size, support=repr(float(min_support)))
        + "SELECT itemset, count(*) AS support_count, count(*)::DOUBLE / n AS support "
        "FROM sub, n WHERE len(itemset) >= " + str(min_size) +
        " GROUP BY itemset, n HAVING count(*) >= 1 AND count(*)::DOUBLE / n >= "
        + repr(float(min_support)) + "::DOUBLE")


APRIORI_SQL = frequent_itemsets_sql(INT_BASKETS_SQL, 0.8)

SON_SQL = frequent_itemsets_sql(INT_BASKETS_SQL, 0.4, min_size=2)

FP_GROWTH_SQL = frequent_itemsets_sql(STR_BASKETS_SQL, 0.1)

FREQUENT_PAIRS_SQL = (
    "SELECT itemset[1] AS item_a, itemset[2] AS item_b, support_count, support FROM ("
    + frequent_itemsets_sql(INT_BASKETS_SQL, 0.01, min_size=2, max_size=2) + ")")

ITEMSET_SUMMARY_SQL = (
    "WITH f AS (" + frequent_itemsets_sql(INT_BASKETS_SQL, 0.4) + ") "
    "SELECT CAST(len(itemset) AS INTEGER) AS itemset_size, count(*) AS n_itemsets FROM f GROUP BY 1 "
    "UNION ALL SELECT CAST(NULL AS INTEGER), count(*) FROM f")
