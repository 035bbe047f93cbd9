"""Ratios and their confidence intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, sqrt, when


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns: 0 for a null denominator or zero numerator, otherwise null on division by zero."""
    return expr(
        f"IF({denominator} IS NULL OR {numerator} = 0, 0D, try_divide({numerator}, {denominator}))"
    )


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({column}) < double('Infinity'), {column}, NULL)")


def wilson_limits(
    successes: str, trials: str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval of ``successes / trials``, or nulls if there are no trials."""
    k = col(successes).cast("double")
    n = nullif(col(trials), lit(0))
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * sqrt(k * (n - k) / n + z * z / 4) / (n + z * z)
    lower = when(k > 0, centre - margin).when(n.isNotNull(), 0.0)
    upper = when(k < n, centre + margin).when(n.isNotNull(), 1.0)
    return lower, upper
