"""Speculative parallel execution of a finite-state machine over long, chunked sequences.

Every chunk first runs speculatively from the sequence's initial state. A fix-up pass then reruns
each chunk from the previous chunk's final state until it converges with its earlier path. Most
machines converge quickly from any initial state, so one or two passes suffice (Maleki et al., 2014).

On some inputs the paths never converge, and each pass would resolve only one more chunk. Chunks of
such sequences are run from every possible state, and those mappings are composed by pointer doubling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from doorstep.llm.staging import stage
from doorstep.operators.keyed import lookup, skew_aware_lookup

TransitionTable = Sequence[Sequence[int]]
"""``steps[state][symbol]`` is the next state. States and symbols are zero-based."""

_CHUNK_KEY = ["sequence", "chunk"]
_INT_LIST_TYPE = pa.list_(pa.int32())


def rerun(
    steps: TransitionTable,
    symbols: Sequence[int],
    entry_state: int,
    earlier: Sequence[int] | None = None,
) -> list[int]:
    """Return the state before each symbol plus the final state, reusing ``earlier`` once the paths converge."""
    path = [entry_state]
    for i, symbol in enumerate(symbols):
        if earlier and earlier[i] == path[-1]:
            return [*path, *earlier[i + 1 :]]
        path.append(steps[path[-1]][symbol])
    return path


def _path(steps: TransitionTable, entry_state: Column, earlier: Column) -> Column:
    def compute_paths(
        symbols: pa.Array, entries: pa.Array, previous_paths: pa.Array
    ) -> pa.Array:
        chunks = zip(
            symbols.to_pylist(), entries.to_pylist(), previous_paths.to_pylist()
        )
        return pa.array([rerun(steps, *chunk) for chunk in chunks], _INT_LIST_TYPE)

    return arrow_udf(compute_paths, "array<int>")("symbols", entry_state, earlier)


def _chunk_state_mapping(steps: TransitionTable) -> Column:
    """Return an array that maps each possible entry state of a chunk to its final state."""
    by_symbol = np.array(steps).T

    def compute_mappings(symbols: pa.Array) -> pa.Array:
        all_states = np.arange(len(steps))
        mappings = [
            reduce(lambda states, symbol: by_symbol[symbol, states], chunk, all_states)
            for chunk in symbols.to_pylist()
        ]
        return pa.array([mapping.tolist() for mapping in mappings], _INT_LIST_TYPE)

    return arrow_udf(compute_mappings, "array<int>")("symbols")


def _shift_chunks(chunks: DataFrame, value: str, distance: int = 1) -> DataFrame:
    return chunks.selectExpr("sequence", f"chunk + {distance} AS chunk", value)


def _find_entry_state_mismatches(chunks: DataFrame) -> DataFrame:
    """Return the chunks that did not start in the previous chunk's final state, with that state as ``entry``."""
    assumed_states = chunks.selectExpr(*_CHUNK_KEY, "path[0] AS assumed")
    expected_states = _shift_chunks(chunks, "element_at(path, -1) AS entry")
    return (
        lookup(assumed_states, expected_states, _CHUNK_KEY, "inner")
        .filter("entry != assumed")
        .drop("assumed")
    )


def _fix_up(chunks: DataFrame, entries: DataFrame, steps: TransitionTable) -> DataFrame:
    to_rerun = lookup(chunks, entries, _CHUNK_KEY, "inner")
    corrected = to_rerun.withColumn(
        "path", _path(steps, col("entry"), col("path"))
    ).drop("entry")
    return stage(
        lookup(chunks, entries, _CHUNK_KEY, "left_anti").unionByName(corrected)
    )


def _entry_states_by_doubling(
    chunks: DataFrame, steps: TransitionTable, start: int
) -> DataFrame:
    """Compute the exact ``entry`` state of every chunk after the first, using O(log n) joins for n chunks."""
    mappings = stage(
        chunks.select(*_CHUNK_KEY, _chunk_state_mapping(steps).alias("mapping"))
    )
    max_chunks = mappings.groupBy("sequence").count().agg(F.max("count")).first()[0]
    composed = expr(
        "coalesce(transform(before, value -> mapping[value]), mapping) AS mapping"
    )
    for level in range((max_chunks - 1).bit_length()):
        preceding = _shift_chunks(mappings, "mapping AS before", 1 << level)
        mappings = stage(
            lookup(mappings, preceding, _CHUNK_KEY).select(*_CHUNK_KEY, composed)
        )
    return _shift_chunks(mappings, f"mapping[{start}] AS entry")


def compute_state_paths(
    chunks: DataFrame, steps: TransitionTable, start: int, patience: int = 3
) -> DataFrame:
    """Add each chunk's state ``path``, as if its whole sequence were run serially from state ``start``.

    Chunks need a ``sequence``, a consecutive ``chunk`` index and a ``symbols`` array. Sequences that
    have not converged after ``patience`` fix-up passes fall back to pointer doubling, with the same result.
    """
    chunks = stage(
        chunks.withColumn(
            "path", _path(steps, lit(start), lit(None).cast("array<int>"))
        )
    )
    while not (mismatches := stage(_find_entry_state_mismatches(chunks))).isEmpty():
        if patience <= 0:
            unconverged = skew_aware_lookup(
                chunks,
                stage(mismatches.select("sequence").distinct()),
                ["sequence"],
                "left_semi",
            )
            return _fix_up(
                chunks, _entry_states_by_doubling(unconverged, steps, start), steps
            )
        chunks = _fix_up(chunks, mismatches, steps)
        patience = patience - 1
    return chunks
