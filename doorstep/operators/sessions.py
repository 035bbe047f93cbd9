"""Sessionization of attempts that a driver marked as failed in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag

from doorstep.functions.times import time_slot
from doorstep.operators.keyed import skew_aware_lookup

FAIL_EVENT_COLUMNS = ("driver_id", "attempt_datetime", "waypoint_id")

SESSION_GAP_SECONDS = 120
MIN_BURST_ATTEMPTS = 5


def get_fail_events(attempts: DataFrame) -> DataFrame:
    """Select the driver, timestamp and waypoint of each failed attempt, dropping rows with nulls."""
    return attempts.select(*FAIL_EVENT_COLUMNS).dropna()


def find_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per driver session, in which consecutive events are at most ``gap_seconds`` apart.

    Events are bucketed into slots of ``gap_seconds``, so events in a slot always share a session.
    The window function processes only one row per slot, so the task size for a skewed driver ID
    is bounded by the time range rather than the row count.
    """
    bucketed = events.withColumn("slot", time_slot("attempt_datetime", gap_seconds))
    slot_bounds = bucketed.groupBy("driver_id", "slot").agg(
        F.min("attempt_datetime").alias("starts"),
        F.max("attempt_datetime").alias("ends"),
    )
    driver_window = Window.partitionBy("driver_id").orderBy("slot")
    session_start_sql = (
        f"IF(starts - earlier_end <= INTERVAL {gap_seconds} SECONDS, NULL, starts)"
    )
    sessions = (
        slot_bounds.withColumn("earlier_end", lag("ends").over(driver_window))
        .withColumn("first_time", F.max(expr(session_start_sql)).over(driver_window))
        .select("driver_id", "slot", "first_time")
    )
    return (
        skew_aware_lookup(bucketed, sessions, ["driver_id", "slot"], "inner")
        .groupBy("driver_id", "first_time")
        .agg(
            F.max("attempt_datetime").alias("last_time"),
            count_distinct("waypoint_id").alias("attempts"),
        )
    )


def fail_bursts(
    sessions: DataFrame, min_attempts: int = MIN_BURST_ATTEMPTS
) -> DataFrame:
    """Return sessions with at least ``min_attempts`` attempts, too many for all to be genuine."""
    return sessions.filter(col("attempts") >= min_attempts)
