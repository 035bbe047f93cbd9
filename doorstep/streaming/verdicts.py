"""Compute verdicts for streaming attempts and match the attempts to disputes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from doorstep.operators.bugs import (
    PARCEL_FLAGS,
    ROUTE_FLAGS,
    get_accepted_parcels,
    get_accepted_routes,
    join_bug_flags,
)
from doorstep.operators.claims import (
    DISPUTE_FLAGS,
    DISPUTE_ORDER,
    REVIEW_FLAGS,
    is_upheld,
    filter_listed_disputes,
    build_waypoint_flags,
)
from doorstep.operators.cleaning import IS_FAKE_FAIL, RESULT_FIELDS, resolve_attempts
from doorstep.operators.feeds import with_origin
from doorstep.operators.keyed import (
    distinct_keys,
    find_hot_keys,
    join_flags,
    require_row_ids,
)
from doorstep.operators.outages import flag_outages
from doorstep.operators.shaping import union_by_name
from doorstep.operators.verdicts import Evidence, final_pod_verdict, final_verdict
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.scratch import materialize
from doorstep.schemas import VERDICT_COLUMNS, VERDICT_FLAGS, to_ddl
from doorstep.sources.tables import KeyedTable
from doorstep.streaming.runs import each_batch_with_days, upsert_into

# Attempt columns required for a verdict, in addition to the row id.
VERDICT_FIELDS = (
    *RESULT_FIELDS,
    "route_id",
    "attempt_datetime",
    "driver_contact",
    "callee",
)

# Columns whose values depend on other rows of the same parcel or route.
_SHARED_COLUMNS = ("first_attempt_date", *PARCEL_FLAGS, *ROUTE_FLAGS)

_VERDICT_TABLE_SCHEMA = {
    "origin": "string",
    "feed_day": "date",
    "row_id": "bigint",
    "waypoint_id": "bigint",
    "tracking_id": "string",
    "route_id": "bigint",
    "attempt_date": "date",
    "first_attempt_date": "date",
    "driver_result": "string",
    **dict.fromkeys((*VERDICT_FLAGS, *PARCEL_FLAGS, *ROUTE_FLAGS), "int"),
}


def _with_verdicts(flagged: DataFrame) -> DataFrame:
    return final_pod_verdict(final_verdict(flagged)).selectExpr(*_VERDICT_TABLE_SCHEMA)


class IncrementalVerdicts:
    """Incrementally maintain a verdict table that matches a full recompute over all attempts so far.

    Each new row is first evaluated independently. Additional rows can only lower a parcel's first
    attempt date or set bug flags, so the correct values are the minimum date and maximum flags over
    the batch and the stored rows of its parcels and reported routes. The table is partitioned by
    day: a micro-batch reads only the partitions holding those rows and upserts only changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        evidence: Evidence,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.rules = rules
        self._outages = evidence.outages
        self._waypoints = materialize(
            build_waypoint_flags(evidence.reviews, evidence.disputes, rules)
        )
        self._parcels = materialize(get_accepted_parcels(evidence.bug_reports))
        self._routes = materialize(
            get_accepted_routes(evidence.bug_reports).withColumn("by_route", lit(1))
        )
        self.table = KeyedTable(
            spark,
            root,
            ["attempt_date", "origin", "feed_day", "row_id"],
            "attempt_date",
        )
        self.table.create_if_missing(StructType.fromDDL(to_ddl(_VERDICT_TABLE_SCHEMA)))

    def follow(self, attempts: DataFrame) -> DataStreamWriter:
        df = require_row_ids(with_origin(attempts)).select(
            "origin", "feed_day", "row_id", *VERDICT_FIELDS
        )
        flagged = flag_outages(
            resolve_attempts(df, self.rules), self._outages, self.rules
        )
        return each_batch_with_days(
            flagged, ["tracking_id", "route_id"], "attempt_date", self._add
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*VERDICT_COLUMNS, "origin")

    def _decide_alone(self, batch: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(
            batch,
            waypoint_id=self._waypoints,
            tracking_id=self._parcels,
            route_id=self._routes,
        )
        with_claim_flags = join_flags(
            batch,
            self._waypoints,
            "waypoint_id",
            REVIEW_FLAGS + DISPUTE_FLAGS,
            hot_keys,
        )
        non_outage_flags = {
            flag: expr(f"{flag} * (1 - in_outage)")
            for flag in PARCEL_FLAGS + ROUTE_FLAGS
        }
        flagged = join_bug_flags(
            with_claim_flags, self._parcels, self._routes, hot_keys
        ).withColumns(non_outage_flags)
        return _with_verdicts(
            flagged.withColumn("first_attempt_date", col("attempt_date"))
        )

    def _add(self, batch: DataFrame, days: Iterable[date]) -> None:
        new_verdicts = self._decide_alone(batch)
        stored_verdicts = self._related_to(batch, days).withColumn(
            "was", struct(*_SHARED_COLUMNS)
        )
        combined = materialize(union_by_name([stored_verdicts, new_verdicts]))
        parcels = combined.groupBy("tracking_id").agg(
            F.min("first_attempt_date").alias("first_attempt_date"),
            *(F.max(flag).alias(flag) for flag in PARCEL_FLAGS),
        )
        routes = (
            combined.filter("by_route = 1").select("route_id", "by_route").distinct()
        )
        hot_keys = find_hot_keys(combined, tracking_id=parcels, route_id=routes)
        updated = join_bug_flags(
            combined.drop("first_attempt_date"), parcels, routes, hot_keys
        )
        changed = updated.filter(~col("was").eqNullSafe(struct(*_SHARED_COLUMNS)))
        self.table.upsert(_with_verdicts(changed).distinct())

    def _related_to(self, attempts: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return the stored rows that share a parcel or a reported route with the given attempts."""
        parcels = distinct_keys(attempts, "tracking_id").withColumn(
            "same_parcel", lit(1)
        )
        routes = self._routes.join(
            distinct_keys(attempts, "route_id"), "route_id", "left_semi"
        )
        routes = routes.withColumnRenamed("by_route", "same_route")

        def filter_related(df: DataFrame) -> DataFrame:
            hot_keys = find_hot_keys(df, tracking_id=parcels, route_id=routes)
            df = join_flags(df, parcels, "tracking_id", ["same_parcel"], hot_keys)
            df = join_flags(df, routes, "route_id", ["same_route"], hot_keys)
            return df.filter("same_parcel + same_route > 0").drop(
                "same_parcel", "same_route"
            )

        return self.table.read(filter_related, days)


def match_disputes(
    attempts: DataFrame,
    disputes: DataFrame,
    manifest: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the dispute status of each waypoint with both a fake fail and a manifest-listed dispute.

    Uses a union and aggregation instead of a join. On streams this keeps one state row per waypoint,
    whichever side arrives first, and avoids join fan-out from multiple photo rows.
    """
    fake_fails = resolve_attempts(attempts, rules).filter(IS_FAKE_FAIL)
    listed_disputes = filter_listed_disputes(disputes, manifest).filter(
        "waypoint_id IS NOT NULL"
    )
    combined = union_by_name(
        [
            fake_fails.select("waypoint_id", "attempt_date"),
            listed_disputes.select(
                "waypoint_id", struct(*DISPUTE_ORDER, "status").alias("entry")
            ),
        ]
    )
    return (
        combined.groupBy("waypoint_id")
        .agg(
            F.min("attempt_date").alias("attempt_date"),
            count("entry").alias("entries"),
            F.min("entry")["status"].alias("first_status"),
        )
        .filter("attempt_date IS NOT NULL AND entries > 0")
        .withColumn("dispute_upheld", is_upheld("first_status", rules).cast("int"))
    )


def upsert_dispute_matches(
    attempts: DataFrame,
    disputes: DataFrame,
    manifest: DataFrame,
    table: KeyedTable,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Run ``match_disputes`` on two streams and upsert the output into a table keyed by waypoint."""
    return upsert_into(match_disputes(attempts, disputes, manifest, rules), table)
