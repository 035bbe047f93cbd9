"""Estimate the fake fails missing from hub metrics because their photos were not reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from doorstep.functions.times import month_start
from doorstep.operators.keyed import find_hot_keys, keep_last, lookup
from doorstep.operators.verdicts import EXCUSE_FLAGS
from doorstep.runtime.scratch import materialize

_STRATUM_COLUMNS = ("prediction", "tier")
_COUNT_EXPRESSIONS = {
    "undecided": "1",
    "reviewed": "pod_sampled",
    "found": "final_pod_result",
    "unchecked": f"1 - greatest(pod_sampled, {', '.join(EXCUSE_FLAGS)})",
}


def estimate_hidden_fake_fails(scored: DataFrame, fail_rates: DataFrame) -> DataFrame:
    """Estimate the number of fake fails among unchecked, undecided attempts per month and hub.

    ``scored`` holds decided candidates with their ``prediction`` and is deduplicated to the latest row
    per waypoint. Reviews oversample suspect attempts by high-risk drivers, so failure rates are
    extrapolated within strata of prediction and risk tier. A stratum with no reviews falls back to
    the overall rate; if there are no reviews at all, the estimate is null.
    """
    candidates = scored.selectExpr(
        "waypoint_id",
        "row_id",
        "driver_id",
        "attempt_date",
        "hub_id",
        "prediction",
        "pod_unqualified",
        *(f"{expr} AS {name}" for name, expr in _COUNT_EXPRESSIONS.items()),
    )
    attempts = materialize(keep_last(candidates, ["waypoint_id"], ["row_id"]))
    tiers = fail_rates.select("driver_id", "tier")
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS]
    stratum_counts = materialize(
        lookup(
            attempts, tiers, ["driver_id"], hot=find_hot_keys(attempts, driver_id=tiers)
        )
        .groupBy(
            month_start("attempt_date").alias("month"), "hub_id", *_STRATUM_COLUMNS
        )
        .agg(*sum_exprs, F.sum("pod_unqualified").alias("faulted"))
    )
    failure_rate = try_divide(F.sum("faulted"), F.sum("reviewed"))
    stratum_rates = stratum_counts.groupBy(*_STRATUM_COLUMNS).agg(
        failure_rate.alias("rate")
    )
    expected_fake_fails = col("unchecked") * coalesce(
        "rate", stratum_counts.agg(failure_rate).scalar()
    )
    estimate = F.sum(when(col("unchecked") > 0, expected_fake_fails))
    return (
        lookup(stratum_counts, stratum_rates, _STRATUM_COLUMNS)
        .groupBy("month", "hub_id")
        .agg(
            *sum_exprs,
            when(F.sum("unchecked") > 0, estimate)
            .otherwise(0.0)
            .alias("estimated_hidden"),
        )
    )
