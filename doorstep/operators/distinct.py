"""Compute multiple exact, conditional distinct counts in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set, expr, struct

from doorstep.operators.keyed import split_off_large_groups
from doorstep.runtime.frames import (
    is_broadcast_enabled,
    inputs_exceed_broadcast_threshold,
)

_MAX_CONDITIONS = 63


class DistinctMeasure(NamedTuple):
    """An aggregate over the distinct non-null values of ``column`` in rows matching a SQL condition.

    Produces a count, or an ascending array of the values if ``listed`` is true.
    """

    column: str
    where: str = "true"
    listed: bool = False


def _assign_condition_bits(measures: Mapping[str, DistinctMeasure]) -> dict[str, int]:
    conditions = list(dict.fromkeys(measure.where for measure in measures.values()))
    if len(conditions) > _MAX_CONDITIONS:
        raise ValueError(
            f"At most {_MAX_CONDITIONS} different conditions fit into one pass"
        )
    return {condition: 1 << index for index, condition in enumerate(conditions)}


def _pack_conditions(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, DistinctMeasure]
) -> DataFrame:
    """Encode the conditions that each row matches as a bitmask.

    The output columns are, in order: the keys, ``_each_<column>`` per measured column, and ``_bits``.
    """
    condition_bits = _assign_condition_bits(measures)
    column_masks: dict[str, int] = {}
    for column, condition, _ in measures.values():
        column_masks[column] = column_masks.get(column, 0) | condition_bits[condition]

    bitmask_expr = " | ".join(
        f"IF({condition}, {bit}L, 0L)" for condition, bit in condition_bits.items()
    )
    # Null out values that no measure needs, so partial aggregation merges those rows before the shuffle.
    value_exprs = [
        f"IF(_bits & {mask}L != 0, {column}, NULL) AS _each_{column}"
        for column, mask in column_masks.items()
    ]
    return df.withColumn("_bits", expr(bitmask_expr)).selectExpr(
        *keys, *value_exprs, "_bits"
    )


def aggregate_distinct(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, DistinctMeasure]
) -> DataFrame:
    """Group by ``keys`` and compute one column per distinct measure.

    With ``count_distinct``, every measure would add a copy of each row to the shuffle.
    Instead, conditions are encoded as a bitmask and each row is copied only once per
    measured column. The first aggregation ORs the bitmasks per group and value, which
    distributes skewed groups across the cluster; the second counts the matching values.
    """
    condition_bits = _assign_condition_bits(measures)
    packed = _pack_conditions(df, keys, measures)
    value_cols = packed.columns[len(keys) : -1]
    if len(value_cols) == 1:
        grouped = packed.groupBy(*keys, *value_cols)
    else:
        grouped = packed.groupingSets(
            [[*keys, value_col] for value_col in value_cols], *keys, *value_cols
        )
    value_masks = grouped.agg(bit_or("_bits").alias("_bits"))

    measure_exprs = []
    for name, (column, condition, as_array) in measures.items():
        value_expr = (
            f"IF(_bits & {condition_bits[condition]}L != 0, _each_{column}, NULL)"
        )
        agg_expr = (
            f"sort_array(collect_list({value_expr}))"
            if as_array
            else f"count({value_expr})"
        )
        measure_exprs.append(expr(f"{agg_expr} AS {name}"))
    return value_masks.groupBy(*keys).agg(*measure_exprs)


def aggregate_distinct_small_groups(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, DistinctMeasure]
) -> DataFrame:
    """Compute ``aggregate_distinct``, optimised for large tables with many small groups.

    Two-stage aggregation would shuffle a small group's keys with every value, then shuffle nearly
    as many partial counts. Instead, its values are collected in a single shuffle and counted
    locally. Only large groups use two stages. Detecting them costs an extra scan of the keys.
    """
    if (
        df.isStreaming
        or not is_broadcast_enabled(df.sparkSession)
        or not inputs_exceed_broadcast_threshold(df)
    ):
        return aggregate_distinct(df, keys, measures)
    small_groups, large_groups = split_off_large_groups(df, keys)
    condition_bits = _assign_condition_bits(measures)
    packed = _pack_conditions(small_groups, keys, measures)
    collected = packed.groupBy(*keys).agg(
        collect_set(struct(*packed.columns[len(keys) :])).alias("_rows")
    )

    measure_exprs = []
    for name, (column, condition, as_array) in measures.items():
        predicate = f"_row._bits & {condition_bits[condition]}L != 0 AND _row._each_{column} IS NOT NULL"
        values_expr = (
            f"array_distinct(filter(_rows, _row -> {predicate})._each_{column})"
        )
        measure_exprs.append(
            f"sort_array({values_expr}) AS {name}"
            if as_array
            else f"bigint(size({values_expr})) AS {name}"
        )
    aggregated = collected.selectExpr(*keys, *measure_exprs)
    return (
        aggregated
        if large_groups is None
        else aggregated.union(aggregate_distinct(large_groups, keys, measures))
    )
