from random import Random

import pytest

from doorstep.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from doorstep.llm.search import quantize, top_k_inner_product
from tests.llm.corpus import (
    assert_matches_sql,
    collect_column_by_id,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows), "shard block score query_id"
        )
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k_inner_product(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize("largest", [2, 10**9])
def test_tiling_and_tree_merge_return_exact_top_k_with_ties(spark, largest):
    rng = Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 400)
    ]
    assert search(
        spark, rows[::10], rows, 7, tile_rows=25, fan_in=3
    ) == brute_force_top_k(rows[::10], rows, 7)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1] * 5000)]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    assert search(spark, rows, rows, 10) == brute_force_top_k(
        [valid_rows[0], *valid_rows[2:]], valid_rows, 10
    )
    assert (
        search(spark, rows, [], 10)
        == search(spark, [], rows, 10)
        == search(spark, rows[:1], rows[:1], 10)
        == []
    )
    assert search(spark, rows[:1], rows[:1], 10, skip_own=False) == [(1, 1, 1, 5)]
    overflow_rows = [(1, [2**62, 2**62]), (2, [2**62, 1 - 2**62]), (3, [4, 4])]
    assert search(spark, overflow_rows[:1], overflow_rows, 2) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**62),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
    ]
    vectors_df = table(
        spark, "vec_id long, embedding array<float>", enumerate(embeddings)
    )
    assert collect_column_by_id(
        vectors_df.withColumn("vector", quantize("embedding")), "vector", "vec_id"
    ) == [[512, -1], *[None] * 4]


def test_nearest_vectors_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_vectors(spark, sample_dir), NEAREST_VECTORS_SQL, sample_dir
    )
