"""Reconcile the inputs against each other to catch silent data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct, expr

from doorstep.operators.bugs import explode_routes, filter_parcel_reports
from doorstep.operators.claims import DISPUTE_KIND, REVIEW_KIND
from doorstep.operators.keyed import distinct_keys
from doorstep.operators.shaping import union_by_name
from doorstep.operators.verdicts import Evidence
from doorstep.schemas import PHOTO_KEY


def _find_unmatched_keys(
    cleaned: DataFrame, join_key: str, claims_by_source: dict[str, DataFrame]
) -> DataFrame:
    claims = union_by_name(
        [
            df.selectExpr(f"'{source}' AS source", join_key)
            for source, df in claims_by_source.items()
        ]
    )
    return (
        claims.filter(f"{join_key} IS NOT NULL")
        .groupBy("source", join_key)
        .count()
        .join(distinct_keys(cleaned, join_key), join_key, "left_anti")
        .selectExpr("source", f"string({join_key}) AS claimed_id", "count AS claims")
    )


def unmatched_claims(cleaned: DataFrame, evidence: Evidence) -> DataFrame:
    """Return ids referenced by reviews, disputes and bug reports that match no attempt."""
    waypoint_claims = {REVIEW_KIND: evidence.reviews, DISPUTE_KIND: evidence.disputes}
    return union_by_name(
        [
            _find_unmatched_keys(cleaned, "waypoint_id", waypoint_claims),
            _find_unmatched_keys(
                cleaned,
                "tracking_id",
                {"parcel": filter_parcel_reports(evidence.bug_reports)},
            ),
            _find_unmatched_keys(
                cleaned, "route_id", {"route": explode_routes(evidence.bug_reports)}
            ),
        ]
    )


def route_reconciliation(cleaned: DataFrame, route_stats: DataFrame) -> DataFrame:
    """Return routes whose reported count of failed waypoints differs from the stored count."""
    reported_fails = route_stats.selectExpr(
        "route_id", "coalesce(fail_waypoints_on_route, 0) AS stated"
    )
    mismatch_type_expr = """
        CASE WHEN stat_rows = 0 THEN 'no_stats'
             WHEN stored_fails = 0 THEN 'no_attempts'
             WHEN stat_rows > 1 THEN 'repeated_stats'
             ELSE 'count_differs' END
    """
    return (
        union_by_name([reported_fails, cleaned.select("route_id", "waypoint_id")])
        .filter("route_id IS NOT NULL")
        .groupBy("route_id")
        .agg(
            count("stated").alias("stat_rows"),
            expr("coalesce(sum(stated), 0) AS stated_fails"),
            count_distinct("waypoint_id").alias("stored_fails"),
        )
        .filter("stated_fails != stored_fails")
        .withColumn("problem", expr(mismatch_type_expr))
    )


def ingest_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the photo rows that ingesting ``incoming`` would add, remove or update with a different result."""
    key_columns = ("attempt_date", *PHOTO_KEY)
    # There is only one row per calendar date, so this is small enough to broadcast.
    incoming_dates = broadcast(distinct_keys(incoming, "attempt_date"))
    overwritten = existing.join(incoming_dates, "attempt_date", "left_semi")
    combined = overwritten.selectExpr(
        *key_columns, "result", "false AS is_new"
    ).unionByName(incoming.selectExpr(*key_columns, "result", "true AS is_new"))
    change_type_expr = """
        CASE WHEN old_rows = 0 THEN 'added'
             WHEN new_rows = 0 THEN 'removed'
             WHEN old_results != new_results THEN 'redecided' END AS change
    """
    return (
        combined.groupBy(*key_columns)
        .agg(
            expr("count_if(NOT is_new) AS old_rows"),
            expr("count_if(is_new) AS new_rows"),
            expr("sort_array(collect_set(IF(is_new, NULL, result))) AS old_results"),
            expr("sort_array(collect_set(IF(is_new, result, NULL))) AS new_results"),
        )
        .selectExpr(
            *key_columns,
            change_type_expr,
            "old_rows",
            "new_rows",
            "old_results",
            "new_results",
        )
        .filter("change IS NOT NULL")
    )
