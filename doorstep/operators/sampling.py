"""Exact, deterministic sampling and train/test splits.

Rows are ordered by a seeded hash of their row ID, and a sample takes the first rows in that
order. Results are therefore stable across repartitioning and recomputation. To avoid sorting
a whole stratum in one task, each operator finds the sample's cutoff hash and then compares
every row against it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    bround,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from doorstep.operators.keyed import (
    find_hot_keys,
    lookup,
    join_flags,
    require_row_ids,
    get_row_id_columns,
)
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.scratch import materialize
from doorstep.schemas import PHOTO_KEY

DEFAULT_SEED = 42

TIME_ORDER = ("attempt_date", "attempt_datetime", *PHOTO_KEY)

# The hash range is split into 2 ** 14 equal buckets; only the cutoff bucket needs sorting.
_BUCKET_BITS = 14


def _random_order(df: DataFrame, seed: int, salt: str) -> Column:
    """Return a seeded hash of the row ID. The salt keeps samples with the same seed independent."""
    return xxhash64(lit(f"{salt}:{seed}"), *get_row_id_columns(df))


def _stratified_sample_mask(
    df: DataFrame, stratum_col: str, fractions: Mapping[int, float], order: Column
) -> Column:
    """Return a mask selecting the leading fraction of each stratum, with counts rounded half to even.

    Scans the input twice and fetches one value per stratum each time.
    """
    bucketed = df.select(
        col(stratum_col).alias("stratum"), order.alias("place")
    ).withColumn("bucket", shiftright("place", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy("stratum")
    fraction_cases = " ".join(
        f"WHEN {key} THEN {value:.12f}BD" for key, value in fractions.items()
    )
    sample_size = bround(
        F.sum("count").over(stratum_window) * expr(f"CASE stratum {fraction_cases} END")
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    cutoff_buckets = (
        bucketed.groupBy("stratum", "bucket")
        .count()
        .withColumn("wanted", (sample_size - preceding_count).cast("bigint"))
        .filter("wanted BETWEEN 1 AND count")
    )
    # At most one bucket is broadcast and one row collected per entry in ``fractions``.
    cutoffs = (
        bucketed.join(broadcast(cutoff_buckets), ["stratum", "bucket"])
        .withColumn("rank", row_number().over(stratum_window.orderBy("place")))
        .filter("rank = wanted")
        .collect()
    )
    mask = lit(False)
    for row in cutoffs:
        mask |= col(stratum_col).eqNullSafe(row["stratum"]) & (order <= row["place"])
    return mask


def sample_by_tier(
    suspects: DataFrame, seed: int = DEFAULT_SEED, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``drawn``, which flags an exact sample stratified by risk ``tier``."""
    order = _random_order(suspects, seed, "tier")
    is_drawn = _stratified_sample_mask(
        require_row_ids(suspects), "tier", dict(enumerate(rules.tier_shares)), order
    )
    return suspects.withColumn("drawn", is_drawn)


def split_stratified(
    labelled: DataFrame, test_fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_fraction`` of each 0/1 ``label``, else ``train``."""
    order = _random_order(labelled, seed, "split")
    is_test = _stratified_sample_mask(
        require_row_ids(labelled), "label", {0: test_fraction, 1: test_fraction}, order
    )
    return labelled.withColumn("split", when(is_test, "test").otherwise("train"))


def cap_per_driver(
    df: DataFrame, seed: int = DEFAULT_SEED, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``driver_rows`` count and ``kept``, which flags a capped random sample per driver.

    All rows are kept if the total is below the review budget. Per-driver counts are materialized.
    Each evaluation of a capped result scans the input twice, so pass a materialized DataFrame.
    """
    driver_stats = materialize(
        df.groupBy("driver_id").agg(F.count("*").alias("driver_rows"))
    )
    if (driver_stats.agg(F.sum("driver_rows")).first()[0] or 0) < rules.review_budget:
        return lookup(df, driver_stats, ["driver_id"]).withColumn("kept", lit(True))
    order = _random_order(df, seed, "cap")
    # Spark also applies the row_number limit within each task before the shuffle.
    cutoffs = (
        require_row_ids(df)
        .select("driver_id", order.alias("place"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("driver_id").orderBy("place"))
        )
        .filter(col("rank") <= rules.rows_per_driver)
        .groupBy("driver_id")
        .agg(F.max("place").alias("_last_place"))
    )
    driver_stats = lookup(driver_stats, cutoffs, ["driver_id"])
    joined = lookup(
        df, driver_stats, ["driver_id"], hot=find_hot_keys(df, driver_id=driver_stats)
    )
    is_within_cap = coalesce(order <= col("_last_place"), lit(False))
    return joined.withColumn("kept", is_within_cap).drop("_last_place")


def draw_sample(
    suspects: DataFrame, seed: int = DEFAULT_SEED, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``drawn`` by risk tier, and ``sampled`` for the drawn rows within the per-driver cap."""
    flagged = sample_by_tier(suspects, seed, rules)
    capped = cap_per_driver(flagged.filter("drawn"), seed, rules).drop("driver_rows")
    not_drawn = flagged.filter("NOT drawn").withColumn("kept", lit(False))
    return capped.unionByName(not_drawn).withColumnRenamed("kept", "sampled")


def number_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a global 1-based row number in ascending order with nulls last.

    Rows are range-sorted and materialized with partition IDs and monotonic IDs, which keeps the
    numbering stable. Each partition's offset is then derived from the per-partition row counts.
    """
    sorted_df = df.orderBy(*map(asc_nulls_last, order))
    id_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_columns))
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    first_positions = accumulate((count for _, count, _ in partition_stats), initial=1)
    for (partition_id, _, min_id), first_position in zip(
        partition_stats, first_positions
    ):
        offsets[partition_id] = first_position - min_id
    position = expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return indexed.withColumn("position", position).drop("_part", "_place")


def split_by_position(df: DataFrame, train_rows: int = 500_000) -> DataFrame:
    """Add ``position`` in time order, and ``split``: ``train`` for the first ``train_rows``, else ``test``."""
    numbered = number_rows(
        require_row_ids(df), [*dict.fromkeys((*TIME_ORDER, *get_row_id_columns(df)))]
    )
    return numbered.withColumn(
        "split", expr(f"IF(position <= {train_rows}, 'train', 'test')")
    )


def allocate_review_quotas(
    candidates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate the review budget across drivers as evenly as their undecided attempts allow.

    Each driver gets reviews up to a common cap. The remainder is assigned one review each to
    drivers above the cap, ordered by riskiest ``tier`` and then by largest backlog.
    """
    budget = rules.review_budget
    undecided_count = count_distinct("waypoint_id").alias("undecided")
    backlogs = materialize(candidates.groupBy("driver_id", "tier").agg(undecided_count))
    # Backlogs above the budget are equivalent, so this histogram has at most budget + 1 rows.
    histogram = backlogs.groupBy(least("undecided", lit(budget + 1))).count().collect()
    pending_drivers = sum(driver_count for _, driver_count in histogram)
    remaining_budget = budget
    for backlog, driver_count in sorted(histogram):
        if backlog * pending_drivers > remaining_budget:
            break
        pending_drivers = pending_drivers - driver_count
        remaining_budget = remaining_budget - backlog * driver_count
    if pending_drivers == 0:
        return backlogs.withColumn("quota", col("undecided"))

    cap, remainder = divmod(remaining_budget, pending_drivers)
    extra_reviews = (
        backlogs.filter(col("undecided") > cap)
        .orderBy("tier", desc("undecided"), "driver_id")
        .limit(remainder)
        .selectExpr("driver_id", "1 AS extra")
    )
    quota = least("undecided", lit(cap)) + col("extra")
    return (
        join_flags(backlogs, extra_reviews, "driver_id", ["extra"])
        .withColumn("quota", quota)
        .drop("extra")
    )
