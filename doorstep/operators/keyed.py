"""Skew-tolerant joins and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    max_by,
    min_by,
    raise_error,
    struct,
    xxhash64,
)

from doorstep.operators.sieve import split_duplicate_candidates
from doorstep.runtime.frames import fits_broadcast_threshold
from doorstep.runtime.scratch import materialize
from doorstep.runtime.session import SHUFFLE_PARTITIONS

HotKeys = Collection[int]
"""Hashes of high-frequency key values."""

# A key is hot if it is among the most frequent in a sample and meets the minimum sampled row count.
_SAMPLED_SHARE = 0.01
_HOT_KEYS_PER_COLUMN = 100
_MIN_SAMPLED_ROWS = 50

_MAX_SALTS = 4096

# Groups of roughly this many rows or more are never collected in a single task.
_LARGE_GROUP_ROWS = 10_000


def get_row_id_columns(rows: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a row.

    Rows from a file use their record number as ``row_id``. Weekly feeds reuse file names, so it
    is unique only in combination with ``origin``, ``attempt_date`` and the delivery's ``feed_day``.
    """
    if "origin" not in rows.columns:
        return ["row_id"]
    return [
        "attempt_date",
        "origin",
        *(["feed_day"] if "feed_day" in rows.columns else []),
        "row_id",
    ]


def require_row_ids(rows: DataFrame) -> DataFrame:
    """Add a check that fails at execution time on a null ``row_id``, for steps that need row identity."""
    missing_id_error = raise_error(
        "Every attempt needs a row_id for this step, but one has none"
    )
    return rows.withColumn("row_id", coalesce("row_id", missing_id_error))


def find_hot_keys(rows: DataFrame, **tables: DataFrame) -> HotKeys:
    """Detect hot join keys in one pass. ``tables`` maps each key column to its lookup table.

    The result only affects how ``lookup`` partitions rows, so a sample is enough: false positives
    and negatives do not change the output. Keys of broadcastable tables are skipped, as salting
    would only inflate those tables. Returns no hot keys for a streaming DataFrame.
    """
    keys = [key for key, table in tables.items() if not fits_broadcast_threshold(table)]
    if rows.isStreaming or not keys:
        return ()
    hashes = ", ".join(f"xxhash64({key})" for key in keys)
    sampled = rows.sample(_SAMPLED_SHARE, seed=0).selectExpr(
        f"explode(array({hashes})) AS hash"
    )
    frequent_keys = (
        sampled.groupBy("hash").count().filter(f"count >= {_MIN_SAMPLED_ROWS}")
    )
    top_keys = frequent_keys.orderBy(desc("count")).take(
        _HOT_KEYS_PER_COLUMN * len(keys)
    )
    return [row["hash"] for row in top_keys]


def split_off_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups and large groups (``None`` if there are none). Keys are null-safe.

    Sizes are estimated from a sample, but each group always ends up entirely in exactly one output.
    """
    hashed = rows.withColumn("_group", xxhash64(*keys))
    sampled_counts = (
        hashed.select("_group").sample(_SAMPLED_SHARE, seed=0).groupBy("_group").count()
    )
    large_groups = materialize(
        sampled_counts.filter(col("count") >= _LARGE_GROUP_ROWS * _SAMPLED_SHARE).drop(
            "count"
        )
    )
    if large_groups.isEmpty():
        return rows, None
    return tuple(
        hashed.join(broadcast(large_groups), "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, hot: HotKeys, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Distribute hot-key rows across ``_salt`` values and replicate their lookup rows for each salt."""
    num_salts = min(4 * int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), _MAX_SALTS)
    key_type = rows.schema[key].dataType.simpleString()
    is_hot = f"xxhash64(cast({key} AS {key_type})) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    return (
        rows.withColumn(
            "_salt", expr(f"IF({is_hot}, pmod(hash({spread_by}), {num_salts}), 0)")
        ),
        table.withColumn(
            "_salt", expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
        ),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys = (),
    spread_by: str = "row_id",
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    Spark broadcasts the table if its estimated size is small enough. Otherwise, two mechanisms
    mitigate skew:

    * Adaptive query execution splits skewed partitions, but only if both sides come directly from
      a shuffle whose partitioning is not reused downstream. A plain join to an aggregate, or one
      followed by a ``groupBy``, does not qualify. Null-safe keys hash differently, so this join does.
    * AQE detects skew by compressed size, so it misses duplicate rows. The ``hot`` values of the
      first key, from ``find_hot_keys``, are therefore salted with the column ``spread_by``.
    """
    if hot:
        salted = _salt_hot_keys(rows, table, keys[0], hot, spread_by)
        return lookup(*salted, [*keys, "_salt"], how).drop("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup``, first detecting and salting hot values of the composite join key.

    The salt comes from the source partition ID, so rows need no ID and even exact duplicates
    stay about as widely distributed as in the input.
    """
    cast_keys = ", ".join(
        f"cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    hashed_rows, hashed_table = (
        df.withColumn("_key", expr(f"xxhash64({cast_keys})")) for df in (rows, table)
    )
    hot = find_hot_keys(hashed_rows, _key=table)
    if not hot:
        return lookup(rows, table, keys, how)
    return lookup(
        hashed_rows, hashed_table, ["_key", *keys], how, hot, "spark_partition_id()"
    ).drop("_key")


def sorted_lookup(
    rows: DataFrame, table: DataFrame, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``lookup`` on ``order`` plus ``keys`` and sort by ``order`` in a single shuffle.

    A join would hash-partition the rows, and sorting would shuffle them again. Instead, both sides
    are unioned and range-partitioned, and a window fills in the lookup values. The table may contain
    duplicate rows. Keys are null-safe. End ``order`` with an ID so that hot keys are split into ranges.
    """
    join_keys = [*order, *keys]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *join_keys,
            struct(*(f"`{column}`" for column in df.drop(*join_keys).columns)).alias(
                name
            ),
        )

    combined = pack_values(rows, "_row").unionByName(
        pack_values(table, "_found"), allowMissingColumns=True
    )
    lookup_values = first("_found", ignorenulls=True).over(
        Window.partitionBy(*join_keys)
    )
    joined = (
        combined.repartitionByRange(*join_keys)
        .withColumn("_found", lookup_values)
        .filter("_row IS NOT NULL")
    )
    return joined.select(
        *(name if name in join_keys else f"_row.`{name}`" for name in rows.columns),
        "_found.*",
    )


def join_flags(
    rows: DataFrame,
    flags_df: DataFrame,
    key: str,
    flag_cols: Sequence[str],
    hot: HotKeys = (),
) -> DataFrame:
    """Left-join 0/1 flags from a table with one row per key, defaulting to 0 for unmatched rows."""
    joined = lookup(
        rows.drop(*flag_cols), flags_df.filter(f"{key} IS NOT NULL"), [key], hot=hot
    )
    return joined.withColumns(
        {flag: expr(f"coalesce({flag}, 0)") for flag in flag_cols}
    )


def join_attempt_flags(
    attempts: DataFrame, flags_df: DataFrame, key: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Detect hot keys in ``attempts`` for a single join, then apply ``join_flags``."""
    return join_flags(
        attempts, flags_df, key, flag_cols, find_hot_keys(attempts, **{key: flags_df})
    )


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``. Keys are null-safe.

    Uses an aggregation rather than a window, so each task reduces its input to one row per key
    before the shuffle and streaming is supported. ``count_as`` names an extra column holding
    each key's input row count. Large, wide tables are scanned three times so that only rows
    with duplicate keys are sorted and shuffled.
    """
    return _deduplicate_by_key(max_by, rows, keys, order, count_as)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. See ``keep_last``."""
    return _deduplicate_by_key(min_by, rows, keys, order, count_as)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    duplicate_candidates, unique_rows = split_duplicate_candidates(rows, keys)
    deduplicated = duplicate_candidates.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("_kept"), count("*").alias("_versions")
    )
    columns = [name if name in keys else f"_kept.{name}" for name in rows.columns]
    deduplicated = deduplicated.selectExpr(
        *columns, *([f"_versions AS {count_as}"] if count_as else [])
    )
    if unique_rows is None:
        return deduplicated
    return deduplicated.union(
        unique_rows.selectExpr("*", *([f"1L AS {count_as}"] if count_as else []))
    )


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return rows.select(key).filter(f"{key} IS NOT NULL").distinct()
