"""Comparison of DataFrames with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ["corpus_lines", "stopword_lines", "pagecount_lines", "basket_lines",
          "pagecount_landings"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list:
    """Collected rows, normalised and sorted, for order-free comparison."""
    return sorted((_norm(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, tables_dir: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
