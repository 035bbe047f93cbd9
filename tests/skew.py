"""Helpers for measuring join skew with Spark's own skew mitigation disabled."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64
from pytest import MonkeyPatch

from doorstep.operators import keyed

NO_BROADCAST_NO_AQE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

NUM_SPOKES = 20_000

# SQL expressions for edges from a node to a parent with a smaller ID, given IDs from 1 to ``NUM_SPOKES``.
STAR_GRAPH_SHAPES = {
    "a hub below its neighbours": ("id AS node", "0L AS parent"),
    "a hub above its neighbours": (f"{NUM_SPOKES}L AS node", "id - 1 AS parent"),
}


def create_star_graph_edges(spark: SparkSession, shape: str) -> DataFrame:
    """Create edges connecting nodes 0 to ``NUM_SPOKES``, with one of them as the hub."""
    return spark.range(1, NUM_SPOKES + 1).selectExpr(*STAR_GRAPH_SHAPES[shape])


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("cells")
    )
    partition_sizes = [
        size
        for _, size, _ in partition_ids_df.groupBy("task")
        .agg(count("*"), F.max("cells"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def force_salting(monkeypatch: MonkeyPatch, operator: ModuleType) -> set[str]:
    """Lower the hot-key threshold to three rows and return a set that accumulates the key columns the operator salts."""
    monkeypatch.setattr(keyed, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(keyed, "_MIN_SAMPLED_ROWS", 3)
    salted_columns = set()

    def find_hot_keys_spy(df: DataFrame, **tables: DataFrame) -> keyed.HotKeys:
        if hot_keys := keyed.find_hot_keys(df, **tables):
            salted_columns.update(tables)
        return hot_keys

    monkeypatch.setattr(operator, "find_hot_keys", find_hot_keys_spy)
    return salted_columns
