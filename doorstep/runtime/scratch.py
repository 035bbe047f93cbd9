"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from doorstep.runtime.files import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, on application exit.
    """
    scope = _scope.get()
    if scope is None:
        return TemporaryFolder(spark, get_checkpoint_root(spark)).path
    name = uuid4().hex
    scope.make(name)
    return scope / name


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running streams do not accumulate it."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table once and read it back.

    This truncates the lineage like a checkpoint. Parquet also enables column pruning for each
    reader and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _read_checkpoint(df, create_scratch_folder(df.sparkSession))


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for internal Parquet tables, which are rewritten on every run."""
    return df.write.option("compression", "zstd")


def _read_checkpoint(df: DataFrame, folder: str) -> DataFrame:
    create_parquet_writer(df).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


class IterativeCheckpointer:
    """Manages checkpoints for a loop in which each iteration reads only the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parent = create_scratch_folder(spark)
        self._latest: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous iteration's checkpoint."""
        folder = TemporaryFolder(self._spark, self._parent)
        checkpointed_df = _read_checkpoint(df, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpointed_df
