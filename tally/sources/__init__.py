"""Readers that turn raw line tables into typed DataFrames.

Every landing table holds text lines; nothing is parsed when it lands. The
readers here apply the parsing rules once, with built-in Spark expressions,
and keep malformed input visible as a quarantine instead of failing late.
"""

from tally.sources.baskets import (
    basket_quarantine,
    read_int_baskets,
    read_str_baskets,
)
from tally.sources.corpus import read_corpus, read_stopwords
from tally.sources.pageviews import (
    dedupe_lines,
    malformed_pageview_lines,
    parse_pageviews,
)
from tally.sources.tables import read_table

__all__ = [
    "basket_quarantine",
    "dedupe_lines",
    "malformed_pageview_lines",
    "parse_pageviews",
    "read_corpus",
    "read_int_baskets",
    "read_stopwords",
    "read_str_baskets",
    "read_table",
]
