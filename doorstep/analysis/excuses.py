"""Analyze the evidence behind verdicts: rule violations, photo reviews, disputes and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from doorstep.functions.ratios import wilson_limits
from doorstep.functions.times import hour_start, month_start
from doorstep.operators.claims import DISPUTE_ORDER, is_upheld
from doorstep.operators.cleaning import IS_FAKE_FAIL
from doorstep.operators.distinct import DistinctMeasure, aggregate_distinct
from doorstep.operators.outages import join_windows, on_carrier, get_outage_windows
from doorstep.operators.scorecards import get_scorecard_measures
from doorstep.operators.shaping import union_by_name
from doorstep.operators.verdicts import EXCUSE_FLAGS
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.schemas import CRITERIA


def excuse_overlap(decided: DataFrame) -> DataFrame:
    """Count fake fails by month, hub and excuse flag combination. Shares sum to 1 per month and hub."""
    attempts = (
        decided.filter(IS_FAKE_FAIL)
        .groupBy(month_start("attempt_date").alias("month"), "hub_id", "waypoint_id")
        .agg(*(F.max(flag).alias(flag) for flag in EXCUSE_FLAGS))
    )
    combination_counts = attempts.groupBy("month", "hub_id", *EXCUSE_FLAGS).agg(
        count("*").alias("attempts")
    )
    hub_total = F.sum("attempts").over(Window.partitionBy("month", "hub_id"))
    return combination_counts.withColumn("share", col("attempts") / hub_total)


def criteria_patterns(decided: DataFrame) -> DataFrame:
    """Count attempts and their outcomes for each combination of rule violations."""
    outcome_measures = get_scorecard_measures(
        "fake_fail_attempts",
        "upheld_attempts",
        "confirmed_attempts",
        "pod_sampled_attempts",
        "pod_failed_attempts",
    )
    criteria_bits = ", ".join(f"IF(max({name}) = 1, '1', '0')" for name in CRITERIA)
    waypoints = decided.groupBy("waypoint_id").agg(
        expr(f"concat({criteria_bits}) AS pattern"),
        *(
            expr(f"bool_or({measure.where}) AS {name}")
            for name, measure in outcome_measures.items()
        ),
    )
    pattern_counts = waypoints.groupBy("pattern").agg(
        count("*").alias("attempts"),
        *(count_if(name).alias(name) for name in outcome_measures),
    )
    overturn_rate = try_divide("upheld_attempts", "fake_fail_attempts")
    return pattern_counts.withColumn("overturn_rate", overturn_rate)


def pod_review_yield(reviewed: DataFrame) -> DataFrame:
    """Compute photo review failure rates with 95% Wilson intervals. Requires only the review flags."""
    counts = aggregate_distinct(
        reviewed.withColumn("month", month_start("attempt_date")),
        ["month", "region", "driver_type", "driver_result"],
        {
            "attempts": DistinctMeasure("waypoint_id"),
            "reviewed": DistinctMeasure("waypoint_id", "pod_sampled = 1"),
            "unqualified": DistinctMeasure("waypoint_id", "pod_unqualified = 1"),
        },
    )
    lower_bound, upper_bound = wilson_limits("unqualified", "reviewed")
    rate = try_divide("unqualified", "reviewed")
    return counts.withColumns(
        {"rate": rate, "rate_low": lower_bound, "rate_high": upper_bound}
    )


def dispute_reversals(disputes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find waypoints whose last listed dispute contradicts the first. Only the first affects the verdict."""
    sort_key = struct(*DISPUTE_ORDER)
    is_last_upheld = is_upheld("last_status", rules)
    return (
        disputes.filter("waypoint_id IS NOT NULL")
        .groupBy("waypoint_id")
        .agg(
            count("*").alias("entries"),
            min_by("status", sort_key).alias("first_status"),
            max_by("status", sort_key).alias("last_status"),
        )
        .filter(is_upheld("first_status", rules) != is_last_upheld)
        .withColumn(
            "direction", when(is_last_upheld, "upheld_later").otherwise("revoked_later")
        )
    )


def outage_impact(
    decided: DataFrame, outages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count affected attempts, hubs and fake fails per outage window, plus fake fails with no other excuse."""
    windows = get_outage_windows(outages, rules)
    outage_applies = ~col("carrier_only") | (on_carrier(rules) == 1)
    affected_attempts = join_windows(decided.filter("in_outage = 1"), windows).filter(
        outage_applies
    )
    is_outage_only = f"{IS_FAKE_FAIL} AND dispute_upheld = 0 AND bug_reported = 0"
    # Union in the windows so that those with no attempts still get a row. They add no ids to the counts.
    return aggregate_distinct(
        union_by_name([affected_attempts, windows]),
        windows.columns,
        {
            "attempts": DistinctMeasure("waypoint_id"),
            "hubs": DistinctMeasure("hub_id"),
            "fake_fail_attempts": DistinctMeasure("waypoint_id", IS_FAKE_FAIL),
            "outage_only_attempts": DistinctMeasure("waypoint_id", is_outage_only),
        },
    )


def detect_outages(
    flagged: DataFrame, min_attempts: int = 8, margin: float = 0.3
) -> DataFrame:
    """Flag unusually high rates of unconnected calls per hour and carrier.

    ``flagged`` is the output of ``flag_outages``. A suspect hour is ``unlisted`` if no recorded outage
    covers any of its attempts.
    """
    timestamped_attempts = flagged.filter("attempt_datetime IS NOT NULL")
    hourly_counts = aggregate_distinct(
        timestamped_attempts.withColumn("hour_start", hour_start("attempt_datetime")),
        ["hour_start", "on_carrier"],
        {
            "attempts": DistinctMeasure("waypoint_id"),
            "unconnected": DistinctMeasure("waypoint_id", "no_connected_call = 1"),
            "covered": DistinctMeasure("waypoint_id", "in_outage = 1"),
        },
    )
    carrier_window = Window.partitionBy("on_carrier")
    baseline_rate = F.sum("unconnected").over(carrier_window) / F.sum("attempts").over(
        carrier_window
    )
    is_suspect = f"attempts >= {min_attempts} AND unconnected / attempts >= usual_share + {margin}D"
    return (
        hourly_counts.withColumn("usual_share", baseline_rate)
        .withColumn("suspect", expr(is_suspect))
        .withColumn("unlisted", expr("suspect AND covered = 0"))
    )
