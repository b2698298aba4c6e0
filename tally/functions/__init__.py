"""Column expressions shared by the sources and operators."""

from tally.functions.numbers import int64_or_null, is_int64
from tally.functions.text import (
    UNDERSCORE,
    WHITESPACE,
    alnum_pieces,
    base_name,
    percent_decoded,
    strip_bom,
    utf16_length,
)
from tally.functions.time import utc_day, utc_hour

__all__ = [
    "UNDERSCORE",
    "WHITESPACE",
    "alnum_pieces",
    "base_name",
    "int64_or_null",
    "is_int64",
    "percent_decoded",
    "strip_bom",
    "utc_day",
    "utc_hour",
    "utf16_length",
]
