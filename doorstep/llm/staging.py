"""Staging of intermediate tables for jobs that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from doorstep.llm.batches import rebatch_by_key
from doorstep.runtime.scratch import materialize, create_scratch_folder
from doorstep.runtime.session import SHUFFLE_PARTITIONS, changed_settings

_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files.

    Later steps read the staged table, so losing an executor only requires recomputing the current
    step, and local disk usage is bounded by the largest step rather than the sum of all steps.
    """
    with changed_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df)


def stage_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Stage a DataFrame as a bucketed table, so that a join on ``key`` alone does not shuffle it.

    Each task writes one file per bucket it has rows for, so input partitions should contain few keys.
    Bucketing metadata is only available through the catalog, so the table is registered until opened.
    """
    spark = df.sparkSession
    table_name = f"doorstep_{uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get(conf_key))
        for conf_key in (SHUFFLE_PARTITIONS, _MAX_BUCKETS_KEY)
    )
    with changed_settings(spark, _STAGING_CONF):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=f"{create_scratch_folder(spark)}/rows"
        )
    staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def compute_max_group_size(df: DataFrame, least: int, most: int) -> int:
    """Return the row count above which a group in a staged DataFrame should be split.

    The threshold is twice the average shuffle partition size, to avoid straggler tasks. It is raised
    to ``least``, as smaller groups are not worth an extra pass, then capped at ``most`` to bound memory.
    """
    rows_per_partition = df.count() // int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return min(most, max(least, 2 * rows_per_partition))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes thousands of small groups in a single call.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, key))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )
