"""Exact k-nearest-neighbour scores without a pairwise comparison of candidates and training rows.

The metric is the Hamming distance between the binary features of two attempts. For the criteria,
that is the number of differing bits in a bitmask. For region and reason, it is the total number of
indicators set on the two sides, minus two for each they share. It is therefore enough to count the
training rows per mask over four grouping sets: overall, by region, by reason, and by both. Each
candidate pattern joins to its four groups, of at most 512 entries each, and derives its full
distance histogram by inclusion-exclusion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from doorstep.operators.keyed import distinct_keys, join_flags, skew_aware_lookup
from doorstep.runtime.scratch import materialize
from doorstep.schemas import CRITERIA

_CRITERIA_MASK_SQL = " + ".join(
    f"IF({name} = 1, {1 << bit}, 0)" for bit, name in enumerate(CRITERIA)
)
_CATEGORY_COLUMNS = ("region", "reason_code")
_PATTERN_KEY = (*_CATEGORY_COLUMNS, "mask")

# The four grouping sets of a pattern; ``shared`` is the number of category columns in each set.
_GROUPING_SETS_SQL = """
    stack(4, 0, NULL, NULL,  1, region, NULL,  1, NULL, reason_code,  2, region, reason_code)
    AS (shared, tally_region, tally_reason)
"""

# Inclusion-exclusion terms. The overall grouping set counts every row as if no category matched.
# The others reduce the distance by two per matching category and subtract the miscounted rows.
_CORRECTIONS_SQL = """
    posexplode(CASE shared WHEN 0 THEN array(1) WHEN 1 THEN array(-1, 1) ELSE array(1, -2, 1) END)
    AS (steps_closer, sign)
"""


def _expand_grouping_sets(patterns: DataFrame) -> DataFrame:
    non_null_count_sql = "int(tally_region IS NOT NULL) + int(tally_reason IS NOT NULL)"
    return patterns.selectExpr("*", _GROUPING_SETS_SQL).filter(
        f"shared = {non_null_count_sql}"
    )


def _build_distance_histograms(
    query_patterns: DataFrame, training: DataFrame
) -> DataFrame:
    training_counts = (
        _expand_grouping_sets(training)
        .groupBy(
            expr("struct(tally_region, tally_reason) AS tally"),
            expr(f"{_CRITERIA_MASK_SQL} AS other_mask"),
            expr("1 + int(region IS NOT NULL) AS other_indicators"),
        )
        .agg(F.sum("rows").alias("rows"), expr("sum(rows * label) AS positives"))
    )
    for column in _CATEGORY_COLUMNS:
        known_categories = distinct_keys(training, column).withColumn(
            f"known_{column}", lit(1)
        )
        query_patterns = join_flags(
            query_patterns, known_categories, column, [f"known_{column}"]
        )
    distance_sql = """
        bit_count(mask ^ other_mask) + known_region + known_reason_code + other_indicators
        - 2 * steps_closer AS distance
    """
    return (
        _expand_grouping_sets(query_patterns)
        .withColumn("tally", struct("tally_region", "tally_reason"))
        .join(training_counts, "tally")
        .selectExpr("*", _CORRECTIONS_SQL)
        .groupBy(*_PATTERN_KEY, expr(distance_sql))
        .agg(
            expr("sum(sign * rows) AS rows"), expr("sum(sign * positives) AS positives")
        )
        .filter("rows > 0")
    )


def neighbour_scores(
    candidates: DataFrame, training: DataFrame, k: int = 5
) -> DataFrame:
    """Add ``radius``, ``neighbours``, ``score`` and ``prediction`` to encoded candidates.

    ``training`` holds materialized, labelled pattern counts. The neighbours are the ``k`` nearest
    training rows, including ties; the score is the fraction of them that are fake fails.
    """
    with_mask = candidates.withColumn("mask", expr(_CRITERIA_MASK_SQL))
    # Each pattern fans out to a few thousand rows, so use more partitions than the input size suggests.
    num_partitions = candidates.sparkSession.sparkContext.defaultParallelism
    query_patterns = (
        with_mask.select(*_PATTERN_KEY)
        .distinct()
        .repartition(num_partitions, *_PATTERN_KEY)
    )
    distance_window = Window.partitionBy(*_PATTERN_KEY).orderBy("distance")
    scores = (
        _build_distance_histograms(query_patterns, training)
        .withColumn("closer", F.sum("rows").over(distance_window) - col("rows"))
        .filter(col("closer") < k)
        .groupBy(*_PATTERN_KEY)
        .agg(
            F.max("distance").alias("radius"),
            F.sum("rows").alias("neighbours"),
            expr("sum(positives) / sum(rows) AS score"),
            expr("int(2 * sum(positives) > sum(rows)) AS prediction"),
        )
    )
    return skew_aware_lookup(
        with_mask, materialize(scores), _PATTERN_KEY, "inner"
    ).drop("mask")
