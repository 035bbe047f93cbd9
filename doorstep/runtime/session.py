"""Spark session setup for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The streaming queries never evict keys, so their state must be stored off-heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup per write and is only used in progress reports.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_DEFAULT_SPARK_CONFIG = {
    **ROCKSDB_STATE_STORE_CONFIG,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One report run generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_split_size_lock = Lock()


def build_session(
    app_name: str = "doorstep", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**_DEFAULT_SPARK_CONFIG, **(settings or {})}
    ).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries keep the settings they started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the file input size per task at ``max_bytes``."""
    max_bytes = min(max_bytes, spark._jconf.filesMaxPartitionBytes())
    return changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)}
    )


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Use one file listing task per core, rather than per path, for readers opened in the block."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with _split_size_lock, changed_settings(spark, settings):
        yield
