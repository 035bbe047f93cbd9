"""Helpers for running Python UDFs on bounded-size chunks, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_SLICE_BYTES = 1 << 21
_ROWS_PER_BATCH = 128

TextFunction = Callable[[list[bytes]], Sequence]
"""Maps a list of UTF-8 encoded texts to one value per text."""


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def slice_by_bytes(texts: pa.Array, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of at most ``limit`` bytes, not counting each slice's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return run_slices((np.cumsum(sizes) - sizes) // limit)


def map_texts(
    text: Column | str,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    limit: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply a function to batches of whole texts, calling ``func_factory`` once per task to create it."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            chunks = [
                pa.array(func(texts[span].to_pylist()), arrow_type)
                for span in slice_by_bytes(texts, limit)
            ]
            yield pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batches, return_type)(utf8(text))


def map_rows(
    func: Callable[..., object], return_type: str, *columns: Column | str
) -> Column:
    """Apply a function row-wise to the columns, converting values to Python objects in small batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(rows: pa.Array) -> pa.Array:
        slices = (
            rows.slice(start, _ROWS_PER_BATCH).flatten()
            for start in range(0, len(rows), _ROWS_PER_BATCH)
        )
        chunks = [
            pa.array(map(func, *(field.to_pylist() for field in fields)), arrow_type)
            for fields in slices
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, return_type)(struct(*columns))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    boundaries = [*np.flatnonzero(run_starts(*keys)).tolist(), len(keys[0])]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def offset_in_run(starts: np.ndarray) -> np.ndarray:
    """Return each row's offset within its run, given a mask of run starts."""
    indices = np.arange(len(starts))
    return indices - np.maximum.accumulate(np.where(starts, indices, 0))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so that each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
