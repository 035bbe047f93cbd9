"""Detect candidate duplicate hashes using a seen-once and a seen-twice Bloom filter.

A hash is added to the second filter if the first already contains it. All bits of a hash fall in one
64-bit word, so both filters can be sharded and each shard merged independently. The seen-once
filter grows with the input and stays on the executors; only the seen-twice filter is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.llm.batches import run_slices

# A *slot* packs a word index into the seen-once filter, followed by four 6-bit bit positions.
_BITS_PER_HASH = 4
_WORD_SHIFT = 6 * _BITS_PER_HASH

# 16 bits per hash. Distinct duplicates number at most half the hashes, so the second filter can be smaller.
_HASHES_PER_WORD = 4
_MIN_FOLD_FACTOR = 4

_BATCHES_PER_CHUNK = 200


class BloomFilter(NamedTuple):
    """A filter segment starting at ``first_word``. Every ``fold`` consecutive word indices map to one word."""

    words: np.ndarray
    first_word: int = 0
    fold: int = 1

    def _locate(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = [np.uint64(1) << (slots >> (6 * i) & 63) for i in range(_BITS_PER_HASH)]
        return (
            (slots >> _WORD_SHIFT) - self.first_word
        ) // self.fold, np.bitwise_or.reduce(bits)

    def add(self, slots: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._locate(slots))

    def has(self, slots: np.ndarray) -> np.ndarray:
        word_idx, mask = self._locate(slots)
        return self.words[word_idx] & mask == mask


class FilterLayout(NamedTuple):
    """Dimensions of both filters. The seen-twice filter is smaller by a factor of ``fold``."""

    shards: int
    shard_words: int
    fold: int

    @classmethod
    def fitting(
        cls, num_hashes: int, max_bytes: int, shard_hashes: int
    ) -> FilterLayout:
        num_words = 1 + num_hashes // _HASHES_PER_WORD
        num_shards = min(1 + num_hashes // shard_hashes, max_bytes // 8)
        shard_words = -(-num_words // num_shards)
        fold = max(_MIN_FOLD_FACTOR, -(-shard_words // (max_bytes // 8 // num_shards)))
        return cls(num_shards, -(-shard_words // fold) * fold, fold)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) % np.uint64(
            self.shards * self.shard_words << _WORD_SHIFT
        )

    def empty_shard(self, shard: int, fold: int) -> BloomFilter:
        return BloomFilter(
            np.zeros(self.shard_words // fold, np.uint64),
            shard * self.shard_words,
            fold,
        )


class DuplicateFilter(NamedTuple):
    """The fully merged seen-twice filter."""

    layout: FilterLayout
    words: np.ndarray

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of candidate duplicates, with possible false positives but no false negatives."""
        return BloomFilter(self.words, fold=self.layout.fold).has(
            self.layout.slots(hashes)
        )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], layout: FilterLayout
) -> Iterator[pa.RecordBatch]:
    """Build a task's two partial filters per shard. They are sparse, so only occupied slots are emitted."""
    while chunk := [
        batch["hash"].to_numpy() for batch in islice(batches, _BATCHES_PER_CHUNK)
    ]:
        slots, counts = np.unique(
            layout.slots(np.concatenate(chunk)), return_counts=True
        )
        shards = (slots >> _WORD_SHIFT) // layout.shard_words
        runs = list(run_slices(shards))
        yield pa.record_batch(
            {
                "shard": pa.array([int(shards[run.start]) for run in runs], pa.int64()),
                "once": pa.array([slots[run].tobytes() for run in runs], pa.binary()),
                "twice": pa.array(
                    [slots[run][counts[run] > 1].tobytes() for run in runs], pa.binary()
                ),
            }
        )


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for run in run_slices(shards):
            slot_arrays = (
                np.frombuffer(b"".join(batch[name][run].to_pylist()), np.uint64)
                for name in ("once", "twice")
            )
            yield int(shards[run.start]), *slot_arrays


def _merge_filters(
    batches: Iterable[pa.RecordBatch], layout: FilterLayout
) -> Iterator[pa.RecordBatch]:
    """Merge partial filters per shard. A slot is a duplicate if it repeats within or across partials."""
    for shard, partials in groupby(_group_by_shard(batches), itemgetter(0)):
        once_filter = layout.empty_shard(shard, 1)
        twice_filter = layout.empty_shard(shard, layout.fold)
        for _, seen_once, seen_twice in partials:
            slots, counts = np.unique(seen_once, return_counts=True)
            twice_filter.add(
                np.append(seen_twice, slots[(counts > 1) | once_filter.has(slots)])
            )
            once_filter.add(slots)
        yield pa.record_batch(
            {"shard": [shard], "words": [twice_filter.words.tobytes()]}
        )


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = 64 << 20, shard_hashes: int = 1 << 22
) -> DuplicateFilter:
    """Build a duplicate filter of at most ``max_bytes`` from a materialized table's 64-bit ``hash`` column.

    Capacity is about one duplicate hash per byte. Beyond that the false positive rate rises, but there
    are never false negatives. Each task merges the filters for about ``shard_hashes`` hashes.
    """
    if max_bytes < 8:
        raise ValueError("A filter needs at least 8 bytes")
    num_hashes = hashes.count()
    parallelism = hashes.sparkSession.sparkContext.defaultParallelism
    layout = FilterLayout.fitting(
        num_hashes, max_bytes, min(shard_hashes, 1 + num_hashes // parallelism)
    )
    partials = hashes.mapInArrow(
        partial(_build_partial_filters, layout=layout),
        "shard long, once binary, twice binary",
    )
    sorted_partials = partials.repartition("shard").sortWithinPartitions("shard")
    merged = sorted_partials.mapInArrow(
        partial(_merge_filters, layout=layout), "shard long, words binary"
    )
    words = np.zeros((layout.shards, layout.shard_words // layout.fold), np.uint64)
    for shard, shard_bytes in merged.collect():
        words[shard] = np.frombuffer(shard_bytes, np.uint64)
    return DuplicateFilter(layout, words.ravel())
