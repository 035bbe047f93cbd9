"""Detect bursts of failed deliveries that a driver reported too quickly to have attempted them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from doorstep.functions.times import time_slot
from doorstep.operators.keyed import lookup
from doorstep.operators.sessions import (
    MIN_BURST_ATTEMPTS,
    FAIL_EVENT_COLUMNS,
    SESSION_GAP_SECONDS,
    fail_bursts,
    get_fail_events,
    find_sessions,
)
from doorstep.runtime.scratch import materialize
from doorstep.sources.tables import KeyedTable
from doorstep.streaming.runs import each_batch

_SESSION_KEY = ("driver_id", "first_time")
_SLOT_KEY = ("driver_id", "slot")
_EVENT_SCHEMA = "driver_id bigint, attempt_datetime timestamp_ntz, waypoint_id bigint"
_SESSION_SCHEMA = "driver_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, attempts bigint, day date"
_EXPLODE_DAYS_EXPR = "explode(sequence(date(first_time), date(last_time))) AS day"


def _collect_distinct_days(intervals: DataFrame) -> set[date]:
    return {
        day for (day,) in intervals.selectExpr(_EXPLODE_DAYS_EXPR).distinct().collect()
    }


class IncrementalBurstSessions:
    """Incrementally sessionize each driver's fail events, including arbitrarily late ones.

    Spark's session windows require a watermark to emit results and do not support distinct counts.
    Instead, each micro-batch recomputes only the stored sessions adjacent to its events and deletes
    those merged into an earlier session. Events are partitioned by day, and a session is stored in
    every day partition it spans, so a batch reads only nearby partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        self.gap_seconds = gap_seconds
        self.marks = KeyedTable(
            spark, f"{root}/marks", FAIL_EVENT_COLUMNS, "date(attempt_datetime)"
        )
        self.sessions = KeyedTable(
            spark, f"{root}/sessions", [*_SESSION_KEY, "day"], "day"
        )
        self.marks.create_if_missing(StructType.fromDDL(_EVENT_SCHEMA))
        self.sessions.create_if_missing(StructType.fromDDL(_SESSION_SCHEMA))

    def follow(self, attempts: DataFrame) -> DataStreamWriter:
        return each_batch(get_fail_events(attempts), self.add)

    def read(self, min_attempts: int = MIN_BURST_ATTEMPTS) -> DataFrame:
        """Return the sessions with at least ``min_attempts`` distinct waypoints."""
        return fail_bursts(
            self.sessions.read().filter("day = date(first_time)").drop("day"),
            min_attempts,
        )

    def add(self, events: DataFrame) -> None:
        # Upsert the events first, so a stored session never has missing events.
        self.marks.upsert(events.distinct())
        new_slots = self._slotted(events).select(*_SLOT_KEY).distinct()
        padding = f"INTERVAL {2 * self.gap_seconds} SECONDS"
        nearby_days = _collect_distinct_days(
            events.selectExpr(
                f"attempt_datetime - {padding} AS first_time",
                f"attempt_datetime + {padding} AS last_time",
            )
        )
        affected = materialize(self._sessions_near(new_slots, nearby_days))
        slots = (
            self._spread(affected, margin=0)
            .select(*_SLOT_KEY)
            .union(new_slots)
            .distinct()
        )
        nearby_events = self.marks.read(
            lambda df: lookup(self._slotted(df), slots, _SLOT_KEY, "left_semi"),
            nearby_days | _collect_distinct_days(affected),
        )
        recomputed = find_sessions(nearby_events, self.gap_seconds).selectExpr(
            "*", _EXPLODE_DAYS_EXPR
        )
        changes = recomputed.join(
            affected.selectExpr(*_SESSION_KEY, _EXPLODE_DAYS_EXPR),
            self.sessions.keys,
            "full",
        )
        self.sessions.upsert(changes, removed="attempts IS NULL")

    def _slotted(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "slot", time_slot("attempt_datetime", self.gap_seconds)
        )

    def _spread(self, sessions: DataFrame, margin: int) -> DataFrame:
        """Explode each session into one row per time slot, padded by ``margin`` slots on each side."""
        first_slot, last_slot = (
            time_slot(column, self.gap_seconds)
            for column in ("first_time", "last_time")
        )
        return sessions.withColumn(
            "slot", explode(sequence(first_slot - margin, last_slot + margin))
        )

    def _sessions_near(self, slots: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the stored sessions that an event in any of the given slots could extend."""
        drivers = slots.select("driver_id").distinct()
        stored_sessions = self.sessions.read(
            lambda df: lookup(df, drivers, ["driver_id"], "left_semi"), days
        )
        adjacent_sessions = lookup(
            self._spread(stored_sessions, margin=1), slots, _SLOT_KEY, "left_semi"
        )
        return adjacent_sessions.drop("slot", "day").distinct()
