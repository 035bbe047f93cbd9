"""Bloom filter pre-filtering to avoid shuffling wide rows unnecessarily."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64

from doorstep.runtime.frames import (
    is_broadcast_enabled,
    inputs_exceed_broadcast_threshold,
)
from doorstep.runtime.scratch import materialize

# Blocked Bloom filter: each key sets three bits in one 64-bit word. The size is capped at 16 MB.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_sieve_key, {shift}) & 63))"
    for shift in (40, 46, 52)
)

# Pre-counting keys is only worthwhile with at least this many columns per key column.
_MIN_COLUMNS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key matches and definite non-matches without shuffling them.

    Each DataFrame in ``key_dfs`` holds key values for a subset of the input columns. Matching is null-safe.
    Every row is in exactly one output, and each output rescans the input. A saturated filter only
    adds false positives to the first output, which contains all rows if broadcasts are disabled.
    """
    if not is_broadcast_enabled(rows.sparkSession):
        return rows, rows.filter("false")
    probed = rows.withColumn("_wanted", lit(False))
    for keys in key_dfs:
        key_hash = xxhash64(
            *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
        )
        hashes = materialize(keys.select(key_hash.alias("_sieve_key")))
        word_index = pmod(
            "_sieve_key", lit(min(hashes.count() // _KEYS_PER_WORD + 1, _MAX_WORDS))
        )
        bloom = materialize(
            hashes.groupBy(word_index.alias("_word")).agg(
                expr(f"bit_or({_BLOOM_MASK_SQL}) AS _set_bits")
            )
        )
        probed = (
            probed.withColumn("_sieve_key", key_hash)
            .join(broadcast(bloom), word_index == col("_word"), "left")
            .withColumn(
                "_wanted",
                expr(
                    f"_wanted OR (({_BLOOM_MASK_SQL}) & ~coalesce(_set_bits, 0L)) = 0"
                ),
            )
            .drop("_sieve_key", "_word", "_set_bits")
        )
    return probed.filter("_wanted").drop("_wanted"), probed.filter("NOT _wanted").drop(
        "_wanted"
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into possible duplicates and rows whose key is known to be unique.

    Streaming, small or narrow DataFrames are not split; the result is then ``(rows, None)``.
    """
    is_narrow = len(rows.columns) < _MIN_COLUMNS_PER_KEY * len(keys)
    if (
        rows.isStreaming
        or not keys
        or is_narrow
        or not is_broadcast_enabled(rows.sparkSession)
        or not inputs_exceed_broadcast_threshold(rows)
    ):
        return rows, None
    return split_by_bloom_filter(
        rows,
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows"),
    )
