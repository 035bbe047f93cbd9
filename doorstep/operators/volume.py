"""Daily inbound parcel volume per hub, used as the denominator of the fake-fail indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from doorstep.functions.ratios import finite
from doorstep.operators.keyed import keep_last, lookup
from doorstep.operators.shaping import union_by_name
from doorstep.rules import DEFAULT_RULES, Rules

VOLUME_KEY = ("volume_date", "hub_id")
VERSION_ORDER = ("source_seq", "row_seq")


def upsert_volume(*versions: DataFrame, keys: Sequence[str] = VOLUME_KEY) -> DataFrame:
    """Merge volume history and extracts, keeping the latest record for each hub-day.

    The latest record replaces the whole row, even if its volume is null. Sequence numbers are
    preserved, so the result can be merged again and extracts can arrive in any order.
    """
    latest = keep_last(union_by_name(versions), keys, VERSION_ORDER)
    return latest.withColumn("volume", finite("volume"))


def latest_channel_volume(
    versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest volume per day, hub and channel, corrected for double counting."""
    latest = upsert_volume(versions, keys=(*VOLUME_KEY, "sales_channel"))
    return latest.withColumn("volume", col("volume") / rules.channel_volume_divisor)


def slice_volume(volume: DataFrame, attempts: DataFrame) -> DataFrame:
    """Filter volume to the inclusive ``first_attempt_date`` range of the attempts."""
    bounds_sql = (
        "struct(min(first_attempt_date) AS first, max(first_attempt_date) AS last)"
    )
    date_range = attempts.selectExpr(bounds_sql).scalar()
    filtered = volume.filter(
        col("volume_date").between(date_range["first"], date_range["last"])
    )
    return filtered.select(*VOLUME_KEY, "hub_name", "volume")


def join_volume(
    report: DataFrame, volume: DataFrame, date_col: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``volume`` on ``date_col``, hub and ``extra_keys``. Unmatched rows get null."""
    daily_volume = volume.selectExpr(
        f"volume_date AS {date_col}", "hub_id", *extra_keys, "volume"
    )
    return lookup(report, daily_volume, [date_col, "hub_id", *extra_keys])


def volume_gap(period_volume: DataFrame, hub_report: DataFrame) -> DataFrame:
    """Return one row with the period's total volume, the hub report's total and their difference."""
    combined = union_by_name(
        [
            period_volume.selectExpr("volume AS period"),
            hub_report.selectExpr("volume AS reported"),
        ]
    )
    return combined.selectExpr(
        "coalesce(sum(period), 0) AS period_volume",
        "coalesce(sum(reported), 0) AS reported_volume",
    ).withColumn("gap", expr("period_volume - reported_volume"))


def volume_gap_by_hub_day(period_volume: DataFrame, hub_report: DataFrame) -> DataFrame:
    """Return the hub-days whose volume is unreported, missing, zero or counted more than once."""
    reported = hub_report.selectExpr(
        "first_attempt_date AS volume_date", "hub_id", "1 AS reported"
    )
    problem_sql = """
        CASE WHEN report_rows = 0 THEN 'no_attempts'
             WHEN volume IS NULL THEN 'no_volume'
             WHEN volume = 0 THEN 'zero_volume'
             WHEN report_rows > 1 THEN 'counted_twice' END AS problem
    """
    gap_sql = "coalesce(volume - report_rows * volume, 0) AS gap"
    return (
        union_by_name([period_volume, reported])
        .groupBy(*VOLUME_KEY)
        .agg(F.max("volume").alias("volume"), count("reported").alias("report_rows"))
        .selectExpr(*VOLUME_KEY, problem_sql, "volume", "report_rows", gap_sql)
        .filter("problem IS NOT NULL")
    )
