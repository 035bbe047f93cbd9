"""Driver-level fake-fail analysis: type conflicts, rankings, streaks and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number, unix_date

from doorstep.functions.classify import classify_driver, classify_driver_sampling
from doorstep.functions.times import week_start
from doorstep.operators.cleaning import IS_FAKE_FAIL
from doorstep.operators.components import connected_components
from doorstep.operators.distinct import DistinctMeasure, aggregate_distinct
from doorstep.operators.keyed import distinct_keys, lookup, skew_aware_lookup
from doorstep.operators.scorecards import IS_CONFIRMED, get_scorecard_measures
from doorstep.operators.shaping import union_by_name
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.scratch import materialize

# Unrelated drivers share placeholders such as "-", so only a full phone number links two accounts.
_VALID_PHONE_PATTERN = r"\A[0-9]{9,}+\z"


def driver_type_conflicts(
    attempts: DataFrame, route_stats: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each driver id and name under the report and sampling rules, and flag conflicts."""
    driver_names = union_by_name(
        [
            attempts.selectExpr("driver_id", "driver_name", "true AS attempted"),
            route_stats.selectExpr("driver_id", "driver_name", "false AS attempted"),
        ]
    )
    report_type = classify_driver("driver_name", rules)
    sampling_type = classify_driver_sampling("driver_name", rules)
    return (
        driver_names.filter("driver_id IS NOT NULL")
        .groupBy("driver_id", "driver_name")
        .agg(
            report_type.alias("report_type"),
            sampling_type.alias("sampling_type"),
            (report_type != sampling_type).alias("conflict"),
            expr("count_if(attempted) AS attempt_rows"),
            expr("count_if(NOT attempted) AS route_rows"),
        )
    )


def top_drivers_per_hub(decided: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top drivers by confirmed orders per hub and week, breaking ties by fewest total orders."""
    weekly_counts = aggregate_distinct(
        decided.filter("driver_id IS NOT NULL").withColumn(
            "week_start", week_start("attempt_date")
        ),
        ["week_start", "hub_id", "driver_id"],
        get_scorecard_measures("confirmed_orders", "total_orders"),
    )
    rank_window = Window.partitionBy("week_start", "hub_id").orderBy(
        desc("confirmed_orders"), "total_orders", "driver_id"
    )
    return (
        weekly_counts.filter("confirmed_orders > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "week_start",
            "hub_id",
            "place",
            "driver_id",
            "confirmed_orders",
            "total_orders",
        )
    )


def driver_streaks(decided: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each driver's streaks of consecutive days with a confirmed fake fail."""
    confirmed = materialize(
        decided.filter(f"{IS_CONFIRMED} AND driver_id IS NOT NULL")
        .select("driver_id", "attempt_date", "waypoint_id")
        .distinct()
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    day_number = row_number().over(
        Window.partitionBy("driver_id").orderBy("attempt_date")
    )
    driver_days = confirmed.select("driver_id", "attempt_date").distinct()
    streak_days = driver_days.withColumn("run", unix_date("attempt_date") - day_number)
    return (
        skew_aware_lookup(
            confirmed, streak_days, ["driver_id", "attempt_date"], "inner"
        )
        .groupBy("driver_id", "run")
        .agg(
            F.min("attempt_date").alias("first_date"),
            F.max("attempt_date").alias("last_date"),
            expr("datediff(max(attempt_date), min(attempt_date)) + 1 AS days"),
            count_distinct("waypoint_id").alias("confirmed_attempts"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def driver_identity_groups(cleaned: DataFrame) -> DataFrame:
    """Link accounts by shared phone number and return each with its group's id, size and fake-fail count."""
    driver_attempts = cleaned.filter("driver_id IS NOT NULL")
    phones = materialize(
        driver_attempts.select("driver_id", "driver_contact").distinct()
    )
    # Linking every account to its phone's minimum driver_id connects them without generating all pairs.
    valid_phones = phones.filter(col("driver_contact").rlike(_VALID_PHONE_PATTERN))
    min_driver_ids = valid_phones.groupBy("driver_contact").agg(
        F.min("driver_id").alias("first_user")
    )
    edges = lookup(valid_phones, min_driver_ids, ["driver_contact"], "inner")
    components = connected_components(edges, "driver_id", "first_user").toDF(
        "driver_id", "component"
    )

    members = lookup(
        distinct_keys(phones, "driver_id"), components, ["driver_id"]
    ).selectExpr("driver_id", "coalesce(component, driver_id) AS group_id")
    driver_fake_fails = (
        driver_attempts.filter(IS_FAKE_FAIL)
        .select("driver_id", "waypoint_id")
        .distinct()
    )
    group_fake_fails = skew_aware_lookup(
        driver_fake_fails, components, ["driver_id"]
    ).selectExpr("waypoint_id", "coalesce(component, driver_id) AS group_id")
    group_stats = aggregate_distinct(
        union_by_name([members, group_fake_fails]),
        ["group_id"],
        {
            "group_size": DistinctMeasure("driver_id"),
            "group_fake_fails": DistinctMeasure("waypoint_id"),
        },
    )
    return lookup(members, group_stats, ["group_id"], "inner")
