"""Strict integer parsing.

Spark's cast trims surrounding whitespace and control characters, so a field
such as ``"12\t"`` would cast to 12. The checks here first require the exact
text form and then the 64-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
UNSIGNED_DIGITS = r"\A[0-9]+\z"


def is_int64(text: Column, signed: bool = True) -> Column:
    """True when ``text`` is a base-10 integer that fits a signed 64-bit value."""
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.coalesce(text.rlike(pattern) & text.try_cast("bigint").isNotNull(), F.lit(False))


def int64_or_null(text: Column, signed: bool = True) -> Column:
    """The 64-bit value of ``text`` or null when it is not such an integer."""
    return F.when(is_int64(text, signed), text.try_cast("bigint"))


def shortest_decimal(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Always positional (no exponent) with at least one digit after the point:
    ``0.8``, ``1.0``, ``0.0001``. The JVM's own rendering switches to an
    exponent below 1e-3 and is not always the shortest form, so this one runs
    as an Arrow-batched pandas function; it is meant for output lines only.
    """
    from pyspark.sql.functions import pandas_udf

    # Defined here so that it travels to the workers with the plan.
    def positional(values):
        import numpy as np

        return values.map(lambda v: None if v != v else np.format_float_positional(
            v, unique=True, trim="0"))

    return pandas_udf(positional, "string")(value.cast("double"))
