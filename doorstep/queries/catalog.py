"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.queries import (
    cleaning,
    feeds,
    models,
    reports,
    sampling,
    streams,
    studies,
    verdicts,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every query module, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (
            feeds,
            cleaning,
            verdicts,
            reports,
            models,
            sampling,
            studies,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
