"""Tests for skewed joins, where a single hot key accounts for most rows."""

import pytest

from doorstep.operators.components import alternate_stars, connected_components
from tests.rows import values
from tests.skew import (
    STAR_GRAPH_SHAPES,
    NO_BROADCAST_NO_AQE_CONFIG,
    NUM_SPOKES,
    create_star_graph_edges,
    max_partition_fraction,
)


@pytest.mark.parametrize("shape", STAR_GRAPH_SHAPES)
def test_star_graph_edges_are_balanced_across_partitions_and_form_one_component(
    spark, configure, shape
):
    configure(NO_BROADCAST_NO_AQE_CONFIG)
    edges_df = create_star_graph_edges(spark, shape)
    assert max_partition_fraction(alternate_stars(edges_df)) < 0.35
    components_df = connected_components(edges_df, "node", "parent")
    assert values(components_df, "node", "component", by="node") == [
        (node, 0) for node in range(1, NUM_SPOKES + 1)
    ]
