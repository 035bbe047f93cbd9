"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. Both steps preserve connectivity when
applied to any subset of the edges. So, like a map-side combiner, each task first runs them on its
own partition, which eliminates most edges and most distributed iterations. The distributed steps
are aggregations and joins. They salt the edges of high-degree nodes by the opposite endpoint, so
no node's neighbours are ever collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from doorstep.llm.staging import stage
from doorstep.operators.keyed import find_hot_keys, lookup


def _compute_local_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.stack([edges["node"], edges["parent"]]), return_inverse=True
    )

    def compute_min_parents(nodes: np.ndarray, parents: np.ndarray) -> np.ndarray:
        min_parents = np.arange(len(ids))
        np.minimum.at(min_parents, nodes, parents)
        return min_parents

    previous_endpoints = None
    while not np.array_equal(endpoints, previous_endpoints):
        nodes, parents = previous_endpoints = endpoints
        parents = compute_min_parents(nodes, parents)[parents]
        min_parents = compute_min_parents(nodes, parents)[nodes]
        endpoints = np.divmod(
            np.unique(
                np.where(parents == min_parents, nodes, parents) * len(ids)
                + min_parents
            ),
            len(ids),
        )
    return pa.record_batch([ids[indices] for indices in endpoints], ["node", "parent"])


def _contract_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _compute_local_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _compute_local_stars(pa.concat_batches(buffer))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def alternate_stars(edges: DataFrame) -> DataFrame:
    """Apply one distributed large-star step and one small-star step to staged edges."""
    min_parents = _get_min_parents(edges)
    hot_keys = find_hot_keys(edges, node=min_parents, parent=min_parents)
    joined = lookup(
        edges,
        min_parents.withColumnRenamed("node", "parent"),
        ["parent"],
        hot=hot_keys,
        spread_by="node",
    )
    large_star = joined.selectExpr(
        "node", "parent AS former", "coalesce(lowest, parent) AS parent"
    )
    small_star = lookup(
        large_star,
        _get_min_parents(large_star),
        ["node"],
        hot=hot_keys,
        spread_by="former",
    )
    return small_star.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count the nodes that have a parent and at least one other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, has_parent)")
    return (
        endpoints.groupBy("member")
        .agg(expr("max(has_parent) * count(*) AS n"))
        .filter("n > 1")
        .count()
    )


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 19) -> DataFrame:
    """Return (``node``, ``component``) labels for the graph defined by (``node``, ``other``) edges.

    Each component is identified by its smallest node, which is itself omitted from the result.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    edges = stage(oriented_edges.filter("node != parent"))
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        coalesced = edges.coalesce(
            max(min_partitions, 1 + edges.count() // edges_per_task)
        )
        contracted = stage(
            coalesced.mapInArrow(
                partial(_contract_batches, limit=edges_per_task),
                "node long, parent long",
            )
        )
        edges = stage(alternate_stars(contracted).distinct())
        if not _count_unconverged_nodes(edges):
            return edges.withColumnRenamed("parent", "component")
