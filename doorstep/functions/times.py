"""Calendar arithmetic on local dates and timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc


def month_start(date: str) -> Column:
    return trunc(date, "month")


def week_start(date: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it around DST transitions."""
    return expr(
        f"cast(to_date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def time_slot(timestamp: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return expr(
        f"floor(cast({timestamp} - TIMESTAMP_NTZ '0001-01-01' AS bigint) / {seconds})"
    )


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy_MM`` for use in export names."""
    return date_format(date, "yyyy_MM")
