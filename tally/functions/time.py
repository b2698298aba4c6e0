"""Days and hours in UTC, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def utc_hour(moment: Column) -> Column:
    """The UTC hour of the day of a timestamp, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(moment), F.lit(86400)) / 3600).cast("int")
