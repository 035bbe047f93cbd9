"""Exact top-k inner product search using tiled matrix multiplication.

Candidate rows are sharded and staged once. Queries are broadcast in blocks of bounded size, one
block at a time. Each task multiplies the block by every tile of its shard and keeps the top ``k``
per query. A tree reduction then merges the partial results. No vector is shuffled twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from doorstep.llm.batches import offset_in_run, run_starts
from doorstep.llm.staging import stage
from doorstep.runtime.frames import create_empty_df

_COMPONENTS_PER_BLOCK = 1 << 23
_TILES_PER_SHARD = 32
_SCORES_PER_BATCH = 1 << 21
_LONG_MAX = (1 << 63) - 1

# The loss is the negated score, so an ascending sort puts the best matches first.
_TOP_K_SCHEMA = (
    "query_id long, query_hash long, best array<struct<loss: long, vec_id: long>>"
)


def quantize(vector: Column | str, scale: float = 1024) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that multiplies these matrices without rounding or overflow."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = max_abs[0] * max_abs[1] * left.shape[1]
    return np.float64 if bound < 1 << 53 else np.int64 if bound <= _LONG_MAX else object


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, without sorting. Earlier columns win ties."""
    if k >= scores.shape[1]:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _search_tile(
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    rows: pa.RecordBatch,
    k: int,
    skip_own: bool,
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches in a tile, as arrays of (query index, loss, vector id) rows."""
    rows = rows.sort_by("vec_id")
    row_ids = rows["vec_id"].to_numpy()
    tile_matrix = _to_padded_matrix(rows["vector"])
    dim = min(query_matrix.shape[1], tile_matrix.shape[1])
    dtype = _select_exact_dtype(query_matrix, tile_matrix)
    query_matrix = query_matrix[:, :dim].astype(dtype)
    tile_matrix = tile_matrix[:, :dim].T.astype(dtype)
    batch_size = max(1, _SCORES_PER_BATCH // len(rows))
    for start in range(0, len(query_matrix), batch_size):
        product = query_matrix[start : start + batch_size] @ tile_matrix
        scores = (
            product.clip(-_LONG_MAX, _LONG_MAX) if dtype is object else product
        ).astype(np.int64)
        excluded = (query_ids[start : start + batch_size, None] == row_ids) & skip_own
        scores[excluded] = -_LONG_MAX - 1
        query_indices, row_indices = np.nonzero(_top_k_mask(scores, k) & ~excluded)
        yield np.stack(
            [
                start + query_indices,
                -scores[query_indices, row_indices],
                row_ids[row_indices],
            ],
            axis=1,
        )


def _search_shard(
    batches: Iterable[pa.RecordBatch],
    block: Broadcast,
    k: int,
    skip_own: bool,
    tile_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches within one partition for each query in the broadcast block."""
    query_ids, query_hashes, query_matrix = block.value
    top_k = np.zeros((0, 3), np.int64)
    for tile in (
        batch.slice(start, tile_rows)
        for batch in batches
        for start in range(0, len(batch), tile_rows)
    ):
        top_k = np.concatenate(
            [top_k, *_search_tile(query_ids, query_matrix, tile, k, skip_own)]
        )
        top_k = top_k[np.lexsort(top_k.T[::-1])]
        top_k = top_k[offset_in_run(run_starts(top_k[:, 0])) < k]
    query_indices, losses, vec_ids = top_k.T
    top_k_lists = pa.ListArray.from_arrays(
        np.searchsorted(query_indices, np.arange(len(query_matrix) + 1)).astype(
            np.int32
        ),
        pa.StructArray.from_arrays([losses, vec_ids], ["loss", "vec_id"]),
    )
    yield pa.record_batch(
        [query_ids, query_hashes, top_k_lists], ["query_id", "query_hash", "best"]
    )


def _merge_top_k(
    top_k_lists: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Tree-reduce the per-shard top-k lists to one per query, merging ``fan_in`` at a time."""
    while num_shards > 1:
        top_k_lists = top_k_lists.groupBy(
            "query_id", "query_hash", expr(f"shard div {fan_in}").alias("shard")
        ).agg(F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best"))
        num_shards = -(-num_shards // fan_in)
    return top_k_lists


def _filter_valid_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    projected = vectors.select(
        col("vec_id").cast("long").alias(id_alias),
        col("vector").cast("array<long>").alias("vector"),
    )
    return projected.filter(
        col(id_alias).isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _query_blocks(
    queries: DataFrame, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (ids, hashes, matrix) blocks of about ``tile_rows`` queries, or fewer for high-dimensional vectors."""
    valid_queries = stage(
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("query_hash", xxhash64("query_id", "vector"))
    )
    num_queries, max_dim = valid_queries.agg(
        count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    num_blocks = max(
        -(-num_queries // tile_rows), -(-num_queries * max_dim // _COMPONENTS_PER_BLOCK)
    )
    for block_index in range(num_blocks):
        if block := valid_queries.filter(
            pmod("query_hash", lit(num_blocks)) == block_index
        ).toArrow():
            ids, vectors, hashes = (column.combine_chunks() for column in block.columns)
            yield ids.to_numpy(), hashes.to_numpy(), _to_padded_matrix(vectors)


def top_k_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    tile_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return (``query_id``, ``rank``, ``vec_id``, ``score``) for up to ``k`` best matches per query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id. With ``skip_own``, rows with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. Duplicate rows count as separate candidates, but
    queries are deduplicated. If either input is empty, so is the result.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in 2")
    sc = rows.sparkSession.sparkContext
    num_shards = max(
        -(-rows.count() // (tile_rows * _TILES_PER_SHARD)), sc.defaultParallelism
    )
    candidates = stage(_filter_valid_vectors(rows, "vec_id").repartition(num_shards))
    num_partitions = candidates.rdd.getNumPartitions()
    results = [create_empty_df(rows.sparkSession, _TOP_K_SCHEMA)]
    for block in map(sc.broadcast, _query_blocks(queries, tile_rows)):
        search = partial(
            _search_shard, block=block, k=k, skip_own=skip_own, tile_rows=tile_rows
        )
        top_k_lists = candidates.mapInArrow(search, _TOP_K_SCHEMA).withColumn(
            "shard", spark_partition_id()
        )
        results.append(
            stage(_merge_top_k(top_k_lists, num_partitions, k, fan_in).drop("shard"))
        )
        block.destroy()
    ranked = reduce(DataFrame.unionByName, results).select(
        "query_id", posexplode("best")
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
    )
