"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps grows with the logarithm of a component's size rather than with its diameter, and no
step increases the edge count or collects a node's neighbours in one task. Edges of high-degree
nodes are salted by their other endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from doorstep.operators.keyed import HotKeys, find_hot_keys, lookup
from doorstep.runtime.scratch import IterativeCheckpointer


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, ["parent"], hot=hot_keys, spread_by="node")
    return joined.selectExpr(
        "node", "parent AS former", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = lookup(
        edges, _get_min_parents(edges), ["node"], hot=hot_keys, spread_by="former"
    )
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def alternate_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``parent``.
    """
    min_parents = _get_min_parents(edges)
    hot_keys = find_hot_keys(edges, node=min_parents, parent=min_parents)
    return _small_star(_large_star(edges, hot_keys), hot_keys)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    node_states = endpoints.groupBy("member").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_states.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (``node``, ``component``) for each node connected to a smaller node.

    The component ID is its smallest node, which has no row of its own in the output.
    """
    checkpointer = IterativeCheckpointer(edges.sparkSession)
    parent_edges = checkpointer.materialize(
        edges.filter(f"{src_col} != {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS parent",
        )
        .distinct()
    )
    while not _has_converged(parent_edges):
        parent_edges = checkpointer.materialize(
            alternate_stars(parent_edges).distinct()
        )
    return parent_edges.withColumnRenamed("parent", "component")
