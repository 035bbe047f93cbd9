from random import Random

import pytest

from doorstep.llm import stars
from doorstep.llm.staging import stage
from doorstep.llm.stars import connected_components
from tests.llm.corpus import table
from tests.skew import (
    STAR_GRAPH_SHAPES,
    NO_BROADCAST_NO_AQE_CONFIG,
    NUM_SPOKES,
    create_star_graph_edges,
    max_partition_fraction,
)


@pytest.mark.parametrize("links_per_task", [1 << 19, 20])
def test_connected_components_maps_chains_hubs_and_cycles_to_min_node(
    spark, configure, links_per_task
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = Random(1)
    nodes = rng.sample(range(-500, 500), 260)
    chain = nodes[:60]
    hub = nodes[60:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub),
        *zip(cycle, cycle[3:] + cycle),
    ] * 2
    rng.shuffle(edges)
    components_df = connected_components(
        table(spark, "node long, other long", edges), links_per_task
    )
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_small_graph_is_not_coalesced_to_one_partition(spark, monkeypatch):
    file_counts = []

    def stage_and_count_files(df):
        staged_df = stage(df)
        file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(stars, "stage", stage_and_count_files)
    num_partitions = spark.sparkContext.defaultParallelism
    components_df = connected_components(
        spark.range(0, 400, 1, num_partitions).selectExpr(
            "id AS node", "id + 1 AS other"
        )
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, 0) for node in range(1, 401)
    ]
    input_file_count, combined_file_count, *_ = file_counts
    assert combined_file_count > input_file_count // 2


@pytest.mark.parametrize("shape", STAR_GRAPH_SHAPES)
def test_alternate_stars_distributes_hub_edges_across_partitions(
    spark, configure, shape
):
    configure(NO_BROADCAST_NO_AQE_CONFIG)
    result_df = stars.alternate_stars(create_star_graph_edges(spark, shape))
    assert max_partition_fraction(result_df) < 0.35
    assert sorted(map(tuple, result_df.collect())) == [
        (node, 0) for node in range(1, NUM_SPOKES + 1)
    ]
