"""NumPy routines for ``repeats``: minimizer anchors, suffix arrays and longest previous factors.

A *window* is a suffix truncated to the minimum repeat length. Its *core* is its minimizer, the
fixed-length substring with the lowest hash, and its *anchor* is the position of that core. Equal
windows therefore have equal cores at equal offsets. A *segment* is a run of consecutive windows
that share an anchor, and its *lead* is the distance from its first window to that anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from doorstep.llm.batches import offset_in_run, run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 16


def count_anchor_offsets(length: int) -> int:
    """Return the number of anchor offsets: a power of two that leaves a third of the window for the core."""
    return 1 << (max(1, 2 * length // 3).bit_length() - 1)


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    echo: np.ndarray
    """The number of subsequent windows that only repeat the segment, as in ``ababab...``."""
    core: np.ndarray


class Segmenter:
    """Splits texts into segments, using working memory independent of text length."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._offsets = count_anchor_offsets(length)
        size = _WINDOW_BATCH_SIZE + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._places = np.arange(size, dtype=np.uint64)

    def cut(self, texts: list[bytes]) -> Iterator[Segments]:
        """Yield batches of segments that cover every window of the texts exactly once."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = np.cumsum([0, *map(len, texts)])
        for start in range(0, len(data) - self._length + 1, _WINDOW_BATCH_SIZE):
            yield self._cut_stretch(
                data[start : start + _WINDOW_BATCH_SIZE + self._length - 1],
                text_bounds - start,
            )

    def _cut_stretch(self, data: np.ndarray, text_bounds: np.ndarray) -> Segments:
        length = self._length
        core_length = self._length - self._offsets + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        core_hashes = prefix_sums[core_length:] - prefix_sums[:-core_length]
        core_hashes *= self._inverses[: len(core_hashes)]

        minimizers = (core_hashes >> _POSITION_BITS << _POSITION_BITS) | self._places[
            : len(core_hashes)
        ]
        for level in range(self._offsets.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )

        # Also split at the start of each text and at the first window that overruns its end.
        is_boundary = run_starts(minimizers)
        split_points = np.concatenate([text_bounds, text_bounds - length + 1])
        is_boundary[
            split_points[(split_points > 0) & (split_points < len(minimizers))]
        ] = True
        start = np.flatnonzero(is_boundary)
        windows = np.diff(start, append=len(minimizers))
        text_idx = np.searchsorted(text_bounds, start, side="right") - 1
        in_bounds = start + length <= text_bounds[text_idx + 1]
        start = start[in_bounds]
        windows = windows[in_bounds]
        text_idx = text_idx[in_bounds]

        # Collapse each run of identical segments to two: the first, and one representing the rest.
        segment_hashes = (
            prefix_sums[start + windows + length - 1] - prefix_sums[start]
        ) * self._inverses[start]
        retained = np.flatnonzero(
            offset_in_run(run_starts(text_idx, windows, segment_hashes)) < 2
        )
        repeats = (np.diff(retained, append=len(start)) - 1) * windows[retained]
        start = start[retained]
        windows = windows[retained]
        text_idx = text_idx[retained]
        anchor = (minimizers[start] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
        return Segments(
            text_idx,
            start - text_bounds[text_idx],
            windows,
            anchor - start,
            repeats,
            core_hashes[anchor].view(np.int64),
        )


class _RangeMinimum:
    """A sparse table for vectorized range minimum queries, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        levels = [values]
        while (width := 1 << (len(levels) - 1)) * 2 <= len(values):
            levels.append(np.minimum(levels[-1], np.roll(levels[-1], -width)))
        self._levels = np.stack(levels)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._levels[level, start], self._levels[level, stop - (1 << level)]
        )


def _to_padded_array(strings: list[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)


def iter_suffix_arrays(
    segments: list[bytes], leads: np.ndarray, core_hashes: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a suffix array of the segments' windows for each anchor offset.

    Only the suffixes at the anchors are sorted by comparison. The order one byte further left is
    induced from it by a stable sort on that byte, and so on. Suffixes that differ in or before
    their core can never be equal, so they go in separate buckets. Singleton buckets are dropped.

    Each result holds the segment index and window index of every suffix, and the length of its
    longest common prefix (LCP) with the preceding suffix.
    """
    spans = list(zip(segments, leads.tolist()))
    right_bytes = _to_padded_array([data[lead:] for data, lead in spans], length)
    order = np.lexsort((right_bytes.view(f"S{length}").ravel(), core_hashes))
    right_bytes = right_bytes[order]
    leads = leads[order]
    left_bytes = _to_padded_array(
        [data[:lead][::-1] for data, lead in spans], int(leads.max()) + 1
    )[order]
    min_offset = leads + length - np.array([len(data) for data in segments])[order]
    mismatches = right_bytes[1:] != right_bytes[:-1]
    anchor_lcp = _RangeMinimum(
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)
    )

    ranks = np.arange(len(order))
    buckets = core_hashes[order]
    for offset in range(left_bytes.shape[1]):
        is_bucket_start = run_starts(buckets)
        non_singleton = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        ranks = ranks[non_singleton]
        buckets = np.cumsum(is_bucket_start[non_singleton])
        if not len(ranks):
            return
        is_window = min_offset[ranks] <= offset
        suffixes = ranks[is_window]
        non_first = np.flatnonzero(~run_starts(buckets[is_window]))
        lcp = np.zeros(len(suffixes), np.int64)
        lcp[non_first] = offset + anchor_lcp(
            suffixes[non_first - 1], suffixes[non_first]
        )
        yield order[suffixes], leads[suffixes] - offset, np.minimum(lcp, length)

        can_extend = leads[ranks] > offset
        ranks = ranks[can_extend]
        buckets = buckets[can_extend] * 256 + left_bytes[ranks, offset]
        induced_order = np.argsort(buckets, kind="stable")
        ranks = ranks[induced_order]
        buckets = buckets[induced_order]


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP and index of each suffix's nearest predecessor with a smaller text position.

    Uses vectorized pointer jumping: each suffix skips the entries its candidate has already skipped.
    """
    match_len = lcp.copy()
    source = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_len >= least)
    while len(active := active[positions[source[active]] > positions[active]]):
        skipped = source[active]
        match_len[active] = np.minimum(match_len[active], match_len[skipped])
        source[active] = source[skipped]
        active = active[match_len[active] >= least]
    return np.where(match_len >= least, match_len, 0), source


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each sorted suffix's longest prefix that occurs earlier.

    The best earlier match is the previous or the next smaller position in suffix order
    (Crochemore and Ilie, 2008). ``lcp`` is each suffix's common prefix length with its predecessor.
    Factors shorter than ``least`` are reported as 0, and their source is undefined.
    """
    prev_len, prev_source = _find_previous_smaller(positions, lcp, least)
    next_len, next_source = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), least
    )
    next_len = next_len[::-1]
    next_source = len(positions) - 1 - next_source[::-1]
    return np.maximum(prev_len, next_len), np.where(
        prev_len >= next_len, prev_source, next_source
    )
