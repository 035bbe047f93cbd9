"""Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 16
) -> list[Any]:
    """Run the actions, up to ``at_once`` at a time, and return their results in order.

    Each action inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
