"""Page-view dump parsing.

A dump line is ``project title views size`` with fields split by one space.
The landing table may hold a row twice (a shard that landed twice); rows with
the same ``(dump_file, line_no)`` are copies of one line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import is_int64

LINE_KEY = ["dump_file", "line_no"]

PAGEVIEW_COLUMNS = [
    "dump_file", "line_no", "dump_hour", "project", "title", "views", "size_bytes",
]


def _fields() -> Column:
    return F.split(F.col("line"), " ", -1)


def malformed_reason() -> Column:
    """Why a dump line is not a page-view record, or null when it is one.

    Reasons, first that applies: ``field_count`` (not exactly four fields when
    split at every single space), ``empty_field`` (empty project or title),
    ``bad_views`` and ``bad_size`` (not a base-10 signed 64-bit integer).
    """
    fields = _fields()
    return (
        F.when(F.size(fields) != 4, F.lit("field_count"))
        .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), F.lit("empty_field"))
        .when(~is_int64(F.get(fields, 2)), F.lit("bad_views"))
        .when(~is_int64(F.get(fields, 3)), F.lit("bad_size"))
    )


def record_fields() -> dict[str, Column]:
    """The typed fields of a well-formed dump line, by name."""
    fields = _fields()
    return {
        "project": F.get(fields, 0),
        "title": F.get(fields, 1),
        "views": F.get(fields, 2).try_cast("bigint"),
        "size_bytes": F.get(fields, 3).try_cast("bigint"),
    }


def parse_pageviews(
    pagecount_lines: DataFrame,
    mode: str = "PERMISSIVE",
    where: Column | None = None,
    columns: Sequence[str] | None = None,
    dedupe: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse dump lines into typed page-view records.

    ``mode='PERMISSIVE'`` leaves malformed lines out (see
    :func:`malformed_pageview_lines` for the quarantine); ``mode='FAILFAST'``
    fails the job on the first malformed line. The check sits in a filter, so
    column pruning cannot drop it.

    ``where`` is an optional row filter on the parsed columns and ``columns``
    the columns to keep; both are applied *before* removing copies of a line,
    which is valid because copies are identical, and keeps the de-duplicating
    shuffle as small as possible. With ``dedupe=False`` copies are kept, for
    callers whose result does not depend on them (maxima, distinct values).
    ``carry`` names further input columns to pass through (e.g. ``loaded_at``).

    Returns ``dump_file, line_no, dump_hour, project, title, views, size_bytes``
    (or ``columns``), one row per distinct line.
    """
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "DROPMALFORMED", "FAILFAST"):
        raise ValueError(f"unknown parse mode {mode!r}")
    reason = malformed_reason()
    if mode == "FAILFAST":
        check = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(
                F.lit("malformed page-view line "), F.col("dump_file"), F.lit(":"),
                F.col("line_no").cast("string"), F.lit(" ("), reason, F.lit(")"))),
        ).otherwise(F.lit(True))
        lines = pagecount_lines.where(check)
    else:
        lines = pagecount_lines.where(reason.isNull())
    parsed = lines.select(
        "dump_file", "line_no", "dump_hour",
        *[field.alias(name) for name, field in record_fields().items()], *carry)
    if where is not None:
        parsed = parsed.where(where)
    keep = list(columns) if columns is not None else PAGEVIEW_COLUMNS + list(carry)
    if dedupe:
        keep_with_key = LINE_KEY + [c for c in keep if c not in LINE_KEY]
        return dedupe_lines(parsed.select(*keep_with_key)).select(*keep)
    return parsed.select(*keep)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per line key; copies of a line are identical, so any copy will do."""
    return df.distinct()


def malformed_pageview_lines(pagecount_lines: DataFrame) -> DataFrame:
    """Quarantine: the dump lines that are not page-view records, with the reason.

    Returns ``dump_file, line_no, line, reason``, one row per distinct line.
    """
    bad = pagecount_lines.select(
        "dump_file", "line_no", "line", malformed_reason().alias("reason")
    ).where(F.col("reason").isNotNull())
    return dedupe_lines(bad)
