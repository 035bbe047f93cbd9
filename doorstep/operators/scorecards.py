"""Measures for the published reports.

An attempt can have several photo rows and an order several attempts, so every measure is a
distinct count. Distinct counts are not additive, so no report is derived from another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from doorstep.functions.ratios import safe_ratio
from doorstep.functions.times import month_start
from doorstep.operators.cleaning import IS_FAKE_FAIL
from doorstep.operators.distinct import (
    DistinctMeasure,
    aggregate_distinct,
    aggregate_distinct_small_groups,
)
from doorstep.operators.keyed import lookup
from doorstep.operators.volume import join_volume
from doorstep.schemas import CRITERIA

HUB_KEYS = ("first_attempt_date", "hub_id", "hub_name", "region")
DRIVER_KEYS = (
    "driver_id",
    "driver_name",
    "driver_type",
    "attempt_date",
    "hub_id",
    "hub_name",
    "region",
)
CHANNEL_KEYS = ("first_attempt_date", "hub_id", "hub_name", "sales_channel")
REASON_KEYS = (
    "attempt_date",
    "region",
    "hub_name",
    "driver_type",
    "driver_result",
    "reason",
)

HUB_ATTRIBUTES = ("province", "hub_type")

IS_CONFIRMED = "final_result = 1"


def _build_attempt_and_order_measures(
    prefix: str, where: str, orders_where: str = ""
) -> dict[str, DistinctMeasure]:
    return {
        f"{prefix}_attempts": DistinctMeasure("waypoint_id", where),
        f"{prefix}_orders": DistinctMeasure("order_id", orders_where or where),
    }


CRITERION_COUNTS = {
    name: DistinctMeasure("waypoint_id", f"{name} = 1") for name in CRITERIA
}

# Excuses overlap, so confirmed counts cannot be derived by subtracting the three excuse counts from fake fails.
# For failed photo reviews, attempts are counted before excuses are applied and orders after.
SCORECARD_COUNTS = {
    **CRITERION_COUNTS,
    **_build_attempt_and_order_measures("total", "true"),
    **_build_attempt_and_order_measures("fake_fail", IS_FAKE_FAIL),
    **_build_attempt_and_order_measures("disputed", "disputed = 1"),
    **_build_attempt_and_order_measures(
        "upheld", f"dispute_upheld = 1 AND {IS_FAKE_FAIL}"
    ),
    **_build_attempt_and_order_measures("outage", f"in_outage = 1 AND {IS_FAKE_FAIL}"),
    **_build_attempt_and_order_measures("bug", f"bug_reported = 1 AND {IS_FAKE_FAIL}"),
    **_build_attempt_and_order_measures("pod_sampled", "pod_sampled = 1"),
    **_build_attempt_and_order_measures(
        "pod_failed", "pod_unqualified = 1", "final_pod_result = 1"
    ),
    **_build_attempt_and_order_measures("confirmed", IS_CONFIRMED),
}

EVIDENCE_LISTS = {
    "fake_fail_waypoints": DistinctMeasure("waypoint_id", IS_FAKE_FAIL, listed=True),
    "confirmed_tracking_ids": DistinctMeasure("tracking_id", IS_CONFIRMED, listed=True),
}

# The reason report counts excuses on all attempts, not just on fake fails.
REASON_COUNTS = {
    "total_attempts": DistinctMeasure("waypoint_id"),
    "disputed_attempts": DistinctMeasure("waypoint_id", "disputed = 1"),
    "upheld_attempts": DistinctMeasure("waypoint_id", "dispute_upheld = 1"),
    "outage_attempts": DistinctMeasure("waypoint_id", "in_outage = 1"),
    "bug_attempts": DistinctMeasure("waypoint_id", "bug_reported = 1"),
    "pod_sampled_attempts": DistinctMeasure("waypoint_id", "pod_sampled = 1"),
    "pod_failed_attempts": DistinctMeasure("waypoint_id", "pod_unqualified = 1"),
    **CRITERION_COUNTS,
    "confirmed_attempts": DistinctMeasure("waypoint_id", IS_CONFIRMED),
}


def get_scorecard_measures(*names: str) -> dict[str, DistinctMeasure]:
    """Return the named scorecard measures, for metrics that must match the reports."""
    return {name: SCORECARD_COUNTS[name] for name in names}


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _drop_null_keys(attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the report's grouping keys."""
    return attempts.filter(_keys_not_null_sql(keys))


def build_scorecard(
    verdicts: DataFrame, keys: Sequence[str], *, lists: bool = True
) -> DataFrame:
    """Compute the 26 counts per group and, if ``lists`` is set, the lists of fake-fail IDs."""
    measures = {**SCORECARD_COUNTS, **(EVIDENCE_LISTS if lists else {})}
    return aggregate_distinct_small_groups(
        _drop_null_keys(verdicts, keys), keys, measures
    )


def evidence_lists(verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List each group's fake-fail waypoint IDs (before excuses) and tracking IDs (after excuses)."""
    return aggregate_distinct_small_groups(
        _drop_null_keys(verdicts, keys), keys, EVIDENCE_LISTS
    )


def evidence_rows(verdicts: DataFrame) -> DataFrame:
    """Return the hub, driver and channel evidence lists in long format, with one ID per row.

    ``report`` and ``list`` identify each ID's list, and keys that the report does not use are null.
    The content matches the lists, but no group has to be collected in a single task.
    """
    keys_by_report = {"hub": HUB_KEYS, "driver": DRIVER_KEYS, "channel": CHANNEL_KEYS}
    columns = dict.fromkeys((*HUB_KEYS, *DRIVER_KEYS, *CHANNEL_KEYS))
    reports_sql = ", ".join(
        f"IF({_keys_not_null_sql(keys)}, '{report}', NULL), {', '.join(key if key in keys else 'NULL' for key in columns)}"
        for report, keys in keys_by_report.items()
    )
    waypoints_col, parcels_col = EVIDENCE_LISTS
    ids_sql = f"'{waypoints_col}', waypoint_id, NULL, IF({IS_CONFIRMED}, '{parcels_col}', NULL), NULL, tracking_id"
    return (
        verdicts.filter(IS_FAKE_FAIL)
        .selectExpr(
            *columns, f"stack(2, {ids_sql}) AS (list, waypoint_id, tracking_id)"
        )
        .selectExpr(
            f"stack(3, {reports_sql}) AS (report, {', '.join(columns)})",
            "list",
            "waypoint_id",
            "tracking_id",
        )
        .filter("report IS NOT NULL AND list IS NOT NULL")
        .distinct()
    )


def hub_metrics(verdicts: DataFrame, *, lists: bool = True) -> DataFrame:
    """Build the scorecard per hub and day. Retries count toward the parcel's first attempt date."""
    return build_scorecard(verdicts, HUB_KEYS, lists=lists)


def driver_metrics(verdicts: DataFrame, *, lists: bool = True) -> DataFrame:
    """Build the scorecard per driver, hub and day. Retries count toward their own attempt date."""
    return build_scorecard(verdicts, DRIVER_KEYS, lists=lists)


def channel_metrics(verdicts: DataFrame, *, lists: bool = True) -> DataFrame:
    """Build the scorecard per hub, sales channel and first attempt date."""
    return build_scorecard(verdicts, CHANNEL_KEYS, lists=lists)


def reason_metrics(verdicts: DataFrame) -> DataFrame:
    """Count attempts, excuses and rule violations per day, hub and raw failure reason."""
    return aggregate_distinct_small_groups(
        _drop_null_keys(verdicts, REASON_KEYS), REASON_KEYS, REASON_COUNTS
    )


def get_hub_report_keys(prepared: DataFrame) -> DataFrame:
    """Return the hub report's distinct grouping keys, which can be computed without evidence."""
    return _drop_null_keys(prepared, HUB_KEYS).select(*HUB_KEYS).distinct()


def channel_fake_fails(prepared: DataFrame) -> DataFrame:
    """Count parcels with a fake fail, before excuses, per first attempt date, region and channel."""
    keys = ("first_attempt_date", "region", "sales_channel")
    fake_fails = _drop_null_keys(prepared.filter(IS_FAKE_FAIL), keys)
    return fake_fails.groupBy(*keys).agg(count_distinct("tracking_id").alias("parcels"))


def monthly_rollup(verdicts: DataFrame) -> DataFrame:
    """Compute the 26 monthly counts at hub, region and network level, deduplicating at each level."""
    levels_sql = """
        stack(3, 'network', NULL, NULL, 'region', region, NULL, 'hub', region, hub_id)
        AS (level, level_region, level_hub)
    """
    stacked = (
        verdicts.filter("region IS NOT NULL")
        .withColumn("month", month_start("first_attempt_date"))
        .selectExpr("*", levels_sql)
    )
    keys = ["level", "month", "level_region", "level_hub"]
    totals = aggregate_distinct(stacked, keys, SCORECARD_COUNTS)
    return totals.withColumnsRenamed({"level_region": "region", "level_hub": "hub_id"})


def fake_fail_index(report: DataFrame) -> DataFrame:
    """Add the ratio of fake-fail orders to hub volume, before and after excuses."""
    return report.withColumns(
        {
            "original_index": safe_ratio("fake_fail_orders", "volume"),
            "actual_index": safe_ratio("confirmed_orders", "volume"),
        }
    )


def join_hubs(report: DataFrame, hubs: DataFrame) -> DataFrame:
    """Left-join hub attributes, including those of deleted hubs. Unmatched rows get nulls."""
    return lookup(report, hubs.select("hub_id", *HUB_ATTRIBUTES), ["hub_id"])


def hub_report(
    verdicts: DataFrame, volume: DataFrame, hubs: DataFrame, *, lists: bool = True
) -> DataFrame:
    """Build the hub scorecard with volume, fake-fail indexes and hub attributes."""
    report = join_volume(
        hub_metrics(verdicts, lists=lists), volume, "first_attempt_date"
    )
    return join_hubs(fake_fail_index(report), hubs)


def driver_report(
    verdicts: DataFrame, volume: DataFrame, hubs: DataFrame, *, lists: bool = True
) -> DataFrame:
    """Build the driver scorecard, using the hub's total daily volume as the index denominator."""
    report = join_volume(driver_metrics(verdicts, lists=lists), volume, "attempt_date")
    return join_hubs(fake_fail_index(report), hubs)


def channel_report(
    verdicts: DataFrame,
    channel_volume: DataFrame,
    hubs: DataFrame,
    *,
    lists: bool = True,
) -> DataFrame:
    """Build the channel scorecard with per-channel volume and hub attributes."""
    metrics = channel_metrics(verdicts, lists=lists)
    report = join_volume(
        metrics, channel_volume, "first_attempt_date", ["sales_channel"]
    )
    return join_hubs(report, hubs)
