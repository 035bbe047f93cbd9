"""DataFrame helpers for projection, filtering, unions and sorting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, concat, lit

from doorstep.functions.times import month_label
from doorstep.period import ALL_DATES, Period


def project_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    first: Sequence[str] = (),
) -> DataFrame:
    """Drop and rename columns, then move those in ``first`` to the front.

    Missing columns in ``drop`` or ``rename`` are ignored; those in ``first`` are added as null string columns.
    """
    df = df.drop(*drop).withColumnsRenamed(dict(rename or {}))
    existing_cols = df.columns
    leading_exprs = [
        f"`{name}`" if name in existing_cols else f"string(NULL) AS `{name}`"
        for name in first
    ]
    return df.selectExpr(
        *leading_exprs, *(f"`{name}`" for name in existing_cols if name not in first)
    )


def drop_empty_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where all ``subset`` columns are null. Exclude position columns from ``subset``."""
    return df.filter(" OR ".join(f"`{name}` IS NOT NULL" for name in subset))


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. Scans the input once."""
    non_null_counts = df.selectExpr(
        *(f"count(`{name}`)" for name in df.columns)
    ).first()
    empty_cols = [
        name for name, count in zip(df.columns, non_null_counts) if count == 0
    ]
    return df.drop(*(name for name in empty_cols if name not in keep))


def filter_date_range(
    df: DataFrame, period: Period, date_col: str = "attempt_date"
) -> DataFrame:
    """Return the rows whose ``date_col`` falls within the period."""
    return df if period == ALL_DATES else df.filter(period.covers(date_col))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_by_time(
    df: DataFrame, time_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort ascending with nulls last. ``tiebreakers`` also spread a skewed date across partitions."""
    return df.orderBy(*(asc_nulls_last(name) for name in (time_col, *tiebreakers)))


def period_label(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with labels for the first month, last month and month range of ``date_col``."""
    first = month_label(F.min(date_col))
    last = month_label(F.max(date_col))
    return df.agg(
        first.alias("first_month"),
        last.alias("last_month"),
        concat(first, lit("_to_"), last).alias("month_span"),
    )
