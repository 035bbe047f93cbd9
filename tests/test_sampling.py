from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from doorstep.operators import sampling
from doorstep.queries import sampling as queries
from doorstep.queries.statements import load_statement
from doorstep.rules import DEFAULT_RULES
from tests.comparison import assert_matches_sql
from tests.rows import create_df, values

TIER_SHARES = [Fraction(50, 100), Fraction(15, 100), Fraction(5, 100)]


def assert_exact_tier_shares(flagged_df):
    rows = flagged_df.collect()
    sample_counts = Counter(row.tier for row in rows if row.drawn)
    for tier, size in Counter(row.tier for row in rows).items():
        assert sample_counts[tier] == round(size * TIER_SHARES[tier])


@pytest.mark.parametrize(
    "sizes", [(1, 10, 10), (3, 30, 30), (5, 0, 50), (70_001, 9, 40_010)]
)
def test_tier_sample_sizes_are_exact_with_half_even_rounding(spark, sizes):
    tier_expr = f"CASE WHEN id < {sizes[0]} THEN 0 WHEN id < {sum(sizes[:2])} THEN 1 ELSE 2 END AS tier"
    df = spark.range(sum(sizes)).selectExpr("id AS row_id", tier_expr)
    assert_exact_tier_shares(sampling.sample_by_tier(df))


def test_sample_is_deterministic_per_seed_and_uniformly_distributed(spark):
    df = spark.range(8000).selectExpr(
        "id AS row_id", "0 AS tier", "id % 2 AS driver_id"
    )
    rules = replace(DEFAULT_RULES, review_budget=10, rows_per_driver=800)

    def sample_row_ids(candidates_df, seed):
        return values(
            sampling.draw_sample(candidates_df, seed, rules).filter(
                "sampled AND drawn"
            ),
            "row_id",
        )

    sampled_ids = sample_row_ids(df, 1)
    assert len(sampled_ids) == 1600
    assert sampled_ids == sample_row_ids(df.repartition(5), 1)
    assert len(set(sampled_ids) & set(sample_row_ids(df, 2))) == pytest.approx(
        1600 / 5, rel=0.2
    )
    assert list(
        Counter(row_id // 2000 for row_id in sampled_ids).values()
    ) == pytest.approx([400] * 4, rel=0.15)


@pytest.mark.parametrize(
    "size, kept", [(10_999, {0: 20, 1: 10_979}), (11_000, {0: 20, 1: 50})]
)
def test_cap_per_driver_applies_once_row_count_reaches_review_budget(spark, size, kept):
    df = spark.range(size).selectExpr("id AS row_id", "int(id >= 20) AS driver_id")
    capped_rows = sampling.cap_per_driver(df).collect()
    assert len(capped_rows) == size
    assert Counter(row.driver_id for row in capped_rows if row.kept) == kept
    assert {row.driver_rows for row in capped_rows} == {20, size - 20}


@pytest.mark.parametrize("budget", [0, 2, 11, 12, 22, 23])
def test_review_quotas_match_round_robin_allocation(spark, budget):
    backlogs = {1: (2, 9), 2: (0, 4), 3: (1, 1), 4: (0, 4), 5: (0, 5)}
    rows = [
        (driver_id, tier, n)
        for driver_id, (tier, size) in backlogs.items()
        for n in range(size)
    ]
    round_robin_order = sorted(
        rows, key=lambda row: (row[2], row[1], -backlogs[row[0]][1], row[0])
    )
    expected_quotas = Counter(
        driver_id for driver_id, _, _ in round_robin_order[:budget]
    )
    candidates_df = create_df(
        spark, "driver_id bigint, tier int, waypoint_id bigint", rows * 2
    )
    quotas_df = sampling.allocate_review_quotas(
        candidates_df, replace(DEFAULT_RULES, review_budget=budget)
    )
    assert values(quotas_df, "quota", by="driver_id") == [
        expected_quotas[driver_id] for driver_id in backlogs
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id AS row_id", "nullif(least(id % 7, 3), 0) AS day"
    )
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.day is None, row.day, row.row_id)
    )
    numbered_df = sampling.number_rows(df, ["day", "row_id"])
    expected = [(position, row.row_id) for position, row in enumerate(sorted_rows, 1)]
    assert values(numbered_df, "position", "row_id", by="position") == expected


def test_cap_per_driver_keeps_all_candidates_below_review_budget(spark, awkward_dir):
    expected_sql = f"""
        SELECT row_id, driver_id, count(*) OVER (PARTITION BY driver_id) AS driver_rows, true AS kept
        FROM ({load_statement("audit_candidates")}) WHERE driver_id IS NOT NULL
    """
    assert_matches_sql(
        queries.cap_per_driver(spark, awkward_dir), expected_sql, awkward_dir
    )
