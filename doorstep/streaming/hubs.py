"""Streaming hub metrics, aggregated by hour and by each parcel's first attempt date."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from doorstep.analysis.hubs import HUB_DAY
from doorstep.functions.ratios import safe_ratio
from doorstep.functions.times import hour_start
from doorstep.operators.cleaning import IS_FAKE_FAIL, RESULT_FIELDS, resolve_attempts
from doorstep.operators.distinct import DistinctMeasure, aggregate_distinct
from doorstep.operators.keyed import distinct_keys, lookup, skew_aware_lookup
from doorstep.operators.shaping import union_by_name
from doorstep.operators.volume import join_volume
from doorstep.rules import DEFAULT_RULES, UNDECIDED, Rules
from doorstep.runtime.scratch import materialize
from doorstep.sources.tables import KeyedTable
from doorstep.streaming.runs import each_batch_with_days, upsert_into

HUB_HOUR_KEY = ("hub_id", "hour_start")

# Attempt columns required by the hourly metrics.
HOURLY_FIELDS = (*RESULT_FIELDS, "attempt_datetime", "driver_id")

_HOURLY_METRICS = {
    "attempts": DistinctMeasure("waypoint_id"),
    "fake_fail_attempts": DistinctMeasure("waypoint_id", IS_FAKE_FAIL),
    "undecided_attempts": DistinctMeasure(
        "waypoint_id", f"driver_result = '{UNDECIDED}'"
    ),
    "drivers": DistinctMeasure("driver_id"),
}

_DATE_COLUMN = "first_attempt_date"
_ORDER_KEY = ("tracking_id", "hub_id", "order_id")
_ORDER_SCHEMA = "tracking_id string, hub_id bigint, order_id bigint, first_attempt_date date, fake_fail boolean"
_HUB_DAY_SCHEMA = (
    "first_attempt_date date, hub_id bigint, total_orders bigint, fake_fail_orders bigint, "
    "volume double, original_index double"
)


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication and would shuffle every copy of
    a row to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def aggregate_hourly_hub_metrics(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct attempts, fake fails, undecided attempts and drivers per hub and clock hour.

    Structured Streaming has no exact distinct count, so ids are deduplicated per hub, hour and
    measure and then counted. The state key includes the id, which distributes a high-volume hub
    across all partitions.
    """
    stack_args = ", ".join(
        f"{i}, IF({measure.where}, {measure.column}, NULL)"
        for i, measure in enumerate(_HOURLY_METRICS.values())
    )
    return (
        resolve_attempts(attempts, rules)
        .filter("attempt_datetime IS NOT NULL")
        .withColumn("hour_start", hour_start("attempt_datetime"))
        .selectExpr(
            *HUB_HOUR_KEY,
            f"stack({len(_HOURLY_METRICS)}, {stack_args}) AS (measure, member)",
        )
        .filter("member IS NOT NULL")
        .transform(_deduplicate_within_batches)
        .dropDuplicates()
        .groupBy(*HUB_HOUR_KEY)
        .agg(
            *(
                expr(f"count_if(measure = {i}) AS {name}")
                for i, name in enumerate(_HOURLY_METRICS)
            )
        )
    )


def upsert_hourly_hub_metrics(
    attempts: DataFrame, table: KeyedTable, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert the streaming output of ``aggregate_hourly_hub_metrics`` into a table keyed by hub and hour."""
    return upsert_into(aggregate_hourly_hub_metrics(attempts, rules), table)


class IncrementalHubIndex:
    """Incrementally maintain the fake-fail index of each hub-day, before exemptions.

    A late attempt can move its whole parcel to an earlier date, and a streaming aggregation
    cannot retract the previous count. A second table therefore tracks the date each order counts
    toward, and each micro-batch recomputes only the hub-days its parcels move from or to. Both
    tables are partitioned by that date, and a batch reads only its parcels' attempt dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        volume: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.volume, self.rules = volume, rules
        self.orders = KeyedTable(
            spark, f"{root}/orders", [*_ORDER_KEY, _DATE_COLUMN], _DATE_COLUMN
        )
        self.hub_days = KeyedTable(spark, f"{root}/hub_days", HUB_DAY, _DATE_COLUMN)
        self.orders.create_if_missing(StructType.fromDDL(_ORDER_SCHEMA))
        self.hub_days.create_if_missing(StructType.fromDDL(_HUB_DAY_SCHEMA))

    def follow(self, attempts: DataFrame) -> DataStreamWriter:
        orders = resolve_attempts(attempts, self.rules).selectExpr(
            *_ORDER_KEY,
            f"attempt_date AS {_DATE_COLUMN}",
            f"({IS_FAKE_FAIL}) IS TRUE AS fake_fail",
        )
        return each_batch_with_days(orders, ["tracking_id"], _DATE_COLUMN, self._add)

    def read(self) -> DataFrame:
        return self.hub_days.read()

    def _add(self, batch: DataFrame, days: Collection[date]) -> None:
        # Write the hub-days first. If the job stops between the writes, the orders table still
        # has the parcels' previous dates, so the replayed batch recomputes the same hub-days.
        orders = materialize(self._orders_of_parcels(batch, days))
        self.hub_days.upsert(self._recount(orders, days), removed="total_orders = 0")
        stack_expr = "stack(2, first_attempt_date, false, left_day, true)"
        changes = orders.selectExpr(
            *_ORDER_KEY, "fake_fail", f"{stack_expr} AS (first_attempt_date, gone)"
        )
        self.orders.upsert(
            changes.filter("first_attempt_date IS NOT NULL"), removed="gone"
        )

    def _orders_of_parcels(self, batch: DataFrame, days: Collection[date]) -> DataFrame:
        """Return all current orders for the batch's parcels; ``left_day`` is a moved order's previous date."""
        parcels = distinct_keys(batch, "tracking_id")
        stored = self.orders.read(
            lambda rows: lookup(rows, parcels, ["tracking_id"], "left_semi"), days
        )
        combined = union_by_name(
            [stored.selectExpr("*", "first_attempt_date AS stored_day"), batch]
        )
        first_dates = combined.groupBy("tracking_id").agg(
            F.min("first_attempt_date").alias("day")
        )
        orders = combined.groupBy(*_ORDER_KEY).agg(
            bool_or("fake_fail").alias("fake_fail"),
            F.max("stored_day").alias("stored_day"),
        )
        return lookup(orders, first_dates, ["tracking_id"], "inner").selectExpr(
            *_ORDER_KEY,
            "fake_fail",
            "day AS first_attempt_date",
            "nullif(stored_day, day) AS left_day",
        )

    def _recount(self, orders: DataFrame, days: Collection[date]) -> DataFrame:
        """Recompute the metrics for the current and previous hub-days of the given orders."""
        dates_expr = "explode(array_compact(array(first_attempt_date, left_day))) AS first_attempt_date"
        affected_hub_days = orders.selectExpr(dates_expr, "hub_id").distinct()
        parcels = distinct_keys(orders, "tracking_id")

        def filter_other_parcels(rows: DataFrame) -> DataFrame:
            rows = skew_aware_lookup(rows, affected_hub_days, HUB_DAY, "left_semi")
            return lookup(rows, parcels, ["tracking_id"], "left_anti")

        counts = aggregate_distinct(
            union_by_name(
                [
                    self.orders.read(filter_other_parcels, days),
                    orders,
                    affected_hub_days,
                ]
            ),
            HUB_DAY,
            {
                "total_orders": DistinctMeasure("order_id"),
                "fake_fail_orders": DistinctMeasure("order_id", "fake_fail"),
            },
        )
        metrics = join_volume(counts, self.volume, "first_attempt_date")
        return metrics.withColumn(
            "original_index", safe_ratio("fake_fail_orders", "volume")
        )
