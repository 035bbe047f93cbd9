"""Decompose the fake-fail rate into driver and hub effects.

This is a ridge regression with one effect per driver and one per hub. Given the hub effects,
each driver's effect has a closed form, which leaves a linear system over hubs alone. It is
solved by conjugate gradients with a diagonal preconditioner. Most drivers serve one hub, so the
system is nearly diagonal and converges in a few iterations. The solver is matrix-free: each
iteration runs two aggregations over the (driver, hub) pairs and collects only scalar sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from doorstep.operators.keyed import lookup
from doorstep.rules import UNDECIDED
from doorstep.runtime.scratch import IterativeCheckpointer, materialize

_MAX_ITERATIONS = 500


def _aggregate_driver_hub_stats(decided: DataFrame, penalty: float) -> DataFrame:
    """Aggregate attempts, fake fails and their ``excess`` over the mean per driver and hub.

    ``shrink`` is the shrinkage factor that converts a driver's summed residuals into the driver effect.
    """
    counts = materialize(
        decided.filter(f"driver_id IS NOT NULL AND NOT driver_result <=> '{UNDECIDED}'")
        .groupBy("driver_id", "hub_id", "waypoint_id")
        .agg(F.max("final_result").alias("fake"))
        .groupBy("driver_id", "hub_id")
        .agg(count("*").alias("attempts"), F.sum("fake").alias("fakes"))
    )
    mean_rate = counts.selectExpr("sum(fakes) / sum(attempts)").scalar()
    shrinkage = counts.groupBy("driver_id").agg(
        (1 / (F.sum("attempts") + penalty)).alias("shrink")
    )
    excess = col("fakes") - col("attempts") * mean_rate
    return materialize(
        lookup(counts, shrinkage, ["driver_id"], "inner").withColumn("excess", excess)
    )


def _with_driver_contribution(
    driver_hub_stats: DataFrame, values: DataFrame, value_expr: str
) -> DataFrame:
    """Add ``absorbed``: each row's contribution from the driver effect fitted to ``value_expr``."""
    driver_totals = values.groupBy("driver_id").agg(
        expr(f"sum({value_expr}) AS driver_total")
    )
    joined = lookup(driver_hub_stats, driver_totals, ["driver_id"], "inner")
    return joined.withColumn("absorbed", expr("attempts * shrink * driver_total"))


def _solve_hub_effects(
    driver_hub_stats: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    hub_state = materialize(
        _with_driver_contribution(driver_hub_stats, driver_hub_stats, "excess")
        .groupBy("hub_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("fakes").alias("fakes"),
            expr(f"{penalty}D + sum(attempts * (1 - attempts * shrink)) AS diagonal"),
            expr(f"{penalty}D * (1 + sum(attempts * shrink)) AS row_sum"),
            expr("sum(excess - absorbed) AS residual"),
        )
        .selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    )
    checkpointer = IterativeCheckpointer(driver_hub_stats.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        # The system is diagonally dominant with no positive off-diagonal entries, so the
        # maximum of |residual| / row_sum bounds the error of every hub and driver effect.
        if hub_state.filter(f"abs(residual) > {tolerance}D * row_sum").isEmpty():
            return hub_state
        with_direction = lookup(
            driver_hub_stats,
            hub_state.select("hub_id", "direction"),
            ["hub_id"],
            "inner",
        )
        driver_contributions = (
            _with_driver_contribution(
                driver_hub_stats, with_direction, "attempts * direction"
            )
            .groupBy("hub_id")
            .agg(F.sum("absorbed").alias("absorbed"))
        )
        matvec = expr(f"(attempts + {penalty}D) * direction - absorbed")
        hub_state = checkpointer.materialize(
            lookup(hub_state, driver_contributions, ["hub_id"])
            .withColumn("response", matvec)
            .drop("absorbed")
        )
        residual_norm_sq, curvature, cross_term, matvec_norm_sq = hub_state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(direction * response)",
            "sum(residual * response / diagonal)",
            "sum(response * response / diagonal)",
        ).first()
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq
        ) / residual_norm_sq
        hub_state = hub_state.withColumns(
            {
                "effect": expr(f"effect + {alpha}D * direction"),
                "residual": expr(f"residual - {alpha}D * response"),
            }
        ).withColumn("direction", expr(f"residual / diagonal + {beta}D * direction"))
    raise ArithmeticError(
        f"The hub effects did not settle within {_MAX_ITERATIONS} steps"
    )


def driver_hub_effects(
    decided: DataFrame, penalty: float = 20.0, tolerance: float = 0.001
) -> DataFrame:
    """Return one row per driver and per hub with its decided attempt count, raw rate and effect.

    ``penalty`` acts as a pseudo-count of attempts at the mean rate, shrinking small-sample effects
    toward 0. Every effect is within ``tolerance`` of the exact solution.
    """
    driver_hub_stats = _aggregate_driver_hub_stats(decided, penalty)
    hub_effects = _solve_hub_effects(driver_hub_stats, penalty, tolerance)
    driver_effects = (
        lookup(
            driver_hub_stats,
            hub_effects.select("hub_id", "effect"),
            ["hub_id"],
            "inner",
        )
        .groupBy("driver_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("fakes").alias("fakes"),
            expr("sum(shrink * (excess - attempts * effect)) AS effect"),
        )
    )
    metric_exprs = ("attempts", "fakes / attempts AS raw_rate", "effect")
    return driver_effects.selectExpr(
        "'driver' AS kind", "driver_id AS entity_id", *metric_exprs
    ).unionByName(
        hub_effects.selectExpr("'hub' AS kind", "hub_id AS entity_id", *metric_exprs)
    )
