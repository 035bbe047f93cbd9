"""Approximate statistics from bounded-size sketches, which avoid shuffling all distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from doorstep.functions.classify import classify_driver
from doorstep.functions.times import month_start
from doorstep.operators.cleaning import IS_FAKE_FAIL
from doorstep.operators.risk import route_fail_rate
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.scratch import materialize

# HyperLogLog sketches of 2 ** 13 registers: at most 8 KiB each, with an error of about 1.2%.
_SKETCH_BITS = 13
_SKETCH_EXPRESSIONS = {
    "attempts": "waypoint_id",
    "orders": "order_id",
    "fake_fail_orders": f"IF({IS_FAKE_FAIL}, order_id, NULL)",
    "drivers": "driver_id",
}

PERCENTILES = (10, 25, 50, 75, 90, 99)

_CALLEE_BUCKETS = 1 << 16


def daily_summaries(cleaned: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of attempts, orders and drivers per day and hub."""
    return cleaned.groupBy("attempt_date", "hub_id").agg(
        *(
            hll_sketch_agg(expr(id_expr), _SKETCH_BITS).alias(name)
            for name, id_expr in _SKETCH_EXPRESSIONS.items()
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and hub; a null key marks the total over all months or hubs."""
    with_month = summaries.withColumn("month", month_start("attempt_date"))
    return with_month.cube("month", "hub_id").agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_EXPRESSIONS
        )
    )


def fail_rate_quantiles(
    route_stats: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate route fail rate percentiles per month and driver type, within 0.01% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = (
        route_fail_rate(route_stats)
        .filter("route_date IS NOT NULL AND total > 0")
        .groupBy(
            month_start("route_date").alias("month"),
            classify_driver("driver_name", rules).alias("driver_type"),
        )
        .agg(
            count("*").alias("routes"),
            percentile_approx("fail_percent", quantiles, 10_000).alias("values"),
        )
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "values"))
    return aggregated.select("*", pairs.alias("percentile", "fail_percent")).select(
        "month", "driver_type", "percentile", "routes", "fail_percent"
    )


def frequent_callees(
    attempts: DataFrame, one_in: int = 2000, min_rows: int = 5
) -> DataFrame:
    """Return exact counts for callees in at least ``min_rows`` rows and ``1 / one_in`` of all calls.

    Most phone numbers are rare, so counting them all would shuffle the whole column. A first pass
    counts hash buckets instead, and only numbers in buckets that meet the threshold are counted.
    """
    bucket = pmod(xxhash64("callee"), lit(_CALLEE_BUCKETS))
    calls = attempts.filter("callee IS NOT NULL").select(
        "callee", bucket.alias("bucket")
    )
    bucket_counts = materialize(calls.groupBy("bucket").count())
    total = bucket_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    is_frequent = col("count") >= max(min_rows, -(-total // one_in))
    return (
        calls.join(broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi")
        .groupBy("callee")
        .count()
        .filter(is_frequent)
        .selectExpr("callee", "count AS estimated_rows", f"{total}L AS total_rows")
    )
