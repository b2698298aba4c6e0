"""Access to the Parquet landing tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
STOPWORD_LINES = "stopword_lines"
PAGECOUNT_LINES = "pagecount_lines"
BASKET_LINES = "basket_lines"
PAGECOUNT_LANDINGS = "pagecount_landings"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landing table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
