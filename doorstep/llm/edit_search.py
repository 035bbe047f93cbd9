"""Approximate multi-pattern search using a pigeonhole filter and Myers' bit-vector algorithm."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from doorstep.llm.batches import run_slices, offset_in_run, run_starts

_WORD_BITS = 64
_LETTER_CLASSES = 64
_HITS_PER_BATCH = 1 << 14


class Probe(NamedTuple):
    """A search pattern and the maximum edit distance allowed for a match."""

    text: str
    budget: int


def _myers_step(match_mask, v_pos, v_neg):
    """Compute one column of the edit distance matrix, allowing a match to start anywhere (Myers, 1999).

    Returns the new vertical and horizontal deltas as positive and negative bit vectors. Accepts
    both arbitrary-precision integers and arrays of machine words.
    """
    xv = match_mask | v_neg
    xh = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(xh | v_pos), v_pos & xh
    return (h_neg << 1) | ~(xv | (h_pos << 1)), (h_pos << 1) & xv, h_pos, h_neg


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between the pattern and any substring of the text."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    all_ones = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    v_pos, v_neg = all_ones, 0
    min_distance = distance = len(pattern)
    for char in text:
        if not min_distance:
            break
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            masks.get(char, 0), v_pos & all_ones, v_neg & all_ones
        )
        distance += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def min_excerpt_distance(passage: str, length: int, text: str, max_edits: int) -> int:
    """Return the lowest ``min_substring_distance`` over excerpts of this length, capped at ``max_edits + 1``.

    Shifting an excerpt by one character changes its distance by at most one, so most offsets can be skipped.
    """
    min_distance, start = max_edits + 1, 0
    while min_distance and start + length <= len(passage):
        distance = min_substring_distance(passage[start : start + length], text)
        min_distance = min(min_distance, distance)
        start += distance - min_distance + 1
    return min_distance


def _letter_classes(text: str) -> np.ndarray:
    """Map characters to a reduced alphabet. Collisions can only lower edit distances."""
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % _LETTER_CLASSES
    ).astype(np.uint8)


def _even_split_offsets(total: int, num_parts: int) -> list[int]:
    return [total * i // num_parts for i in range(num_parts + 1)]


class _ProbeSegment(NamedTuple):
    probe: int
    start: int
    length: int
    budget: int


class ProbeIndex:
    """Finds every candidate location where a probe could match within its edit budget.

    Each probe is split into ``budget + 1`` pieces, so any match contains one piece exactly. Most hits
    on such short pieces are false positives, so the pieces are also grouped into segments that fit in
    a machine word. By the same pigeonhole argument, some segment has fewer edits than pieces; this
    check is vectorised over thousands of hits. Neither filter produces false negatives.

    Candidates include ``margin`` extra characters of context on each side.
    """

    def __init__(self, probes: Sequence[Probe], margin: int = 0) -> None:
        self._probes, self._margin = probes, margin
        self._lengths = np.array([len(probe.text) for probe in probes], np.int64)
        segments: list[_ProbeSegment] = []
        postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for idx, (text, max_edits) in enumerate(probes):
            offsets = _even_split_offsets(len(text), max_edits + 1)
            pieces_per_segment = max(1, _WORD_BITS // -(-len(text) // (max_edits + 1)))
            for first, stop in pairwise(
                _even_split_offsets(
                    max_edits + 1, -(-(max_edits + 1) // pieces_per_segment)
                )
            ):
                for start, end in pairwise(offsets[first : stop + 1]):
                    postings[text[start:end]].append(
                        (len(segments), end - offsets[first])
                    )
                length = min(_WORD_BITS, offsets[stop] - offsets[first])
                segments.append(
                    _ProbeSegment(idx, offsets[first], length, stop - first - 1)
                )

        self._stretches = _ProbeSegment(*np.array(segments, np.int64).reshape(-1, 4).T)
        self._masks = np.zeros((len(segments), _LETTER_CLASSES), np.uint64)
        bits = np.uint64(1) << np.arange(_WORD_BITS, dtype=np.uint64)
        for masks, (probe, start, length, _) in zip(self._masks, segments):
            np.bitwise_or.at(
                masks,
                _letter_classes(probes[probe].text[start : start + length]),
                bits[:length],
            )

        self._first_use = np.cumsum([0, *map(len, postings.values())])
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._pieces.add_word(piece, idx)
        self._pieces.make_automaton()

    def suspects(self, texts: Sequence[str]) -> Iterator[tuple[int, int, list[str]]]:
        """Yield (text index, probe index, candidate substrings), ordered by text and probe."""
        joined = "\n".join(texts)
        raw_hits = self._pieces.iter(joined) if self._probes else ()
        hits = np.fromiter(chain.from_iterable(raw_hits), np.int64).reshape(-1, 2)
        if not len(hits):
            return
        char_classes = _letter_classes(joined)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        cum_postings = np.cumsum(np.diff(self._first_use)[hits[:, 1]])
        candidates = (
            self._screen(hits[batch], char_classes, text_offsets)
            for batch in run_slices(cum_postings // _HITS_PER_BATCH)
        )
        text_indices, probe_indices, starts = self._outermost(
            np.concatenate(list(map(self._outermost, candidates)))
        ).T
        for run in run_slices(text_indices, probe_indices):
            text_idx = int(text_indices[run.start])
            probe_idx = int(probe_indices[run.start])
            yield text_idx, probe_idx, self._surroundings(
                texts[text_idx], self._probes[probe_idx], starts[run]
            )

    def _screen(
        self, hits: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return (text index, probe index, estimated start) for hits whose enclosing segment also matches."""
        hit_ends, piece_ids = hits.T
        hit_idx = np.repeat(
            np.arange(len(hits)),
            self._first_use[piece_ids + 1] - self._first_use[piece_ids],
        )
        segment_idx, piece_end = self._uses[
            self._first_use[piece_ids[hit_idx]] + offset_in_run(run_starts(hit_idx))
        ].T
        probe_idx, offset, length, max_edits = (
            field[segment_idx] for field in self._stretches
        )
        start = hit_ends[hit_idx] + 1 - piece_end

        high_bit = (length - 1).astype(np.uint64)
        v_pos = ~np.zeros(len(hit_idx), np.uint64)
        v_neg = np.zeros(len(hit_idx), np.uint64)
        distance = length.astype(np.uint64)
        min_distance = distance.copy()
        for step in range(int((length + 2 * max_edits).max())):
            chars = char_classes.take(start - max_edits + step, mode="clip")
            v_pos, v_neg, h_pos, h_neg = _myers_step(
                self._masks[segment_idx, chars], v_pos, v_neg
            )
            distance += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)

        text_idx = np.searchsorted(text_offsets, hit_ends[hit_idx], side="right") - 1
        return np.stack(
            [text_idx, probe_idx, start - offset - text_offsets[text_idx]], axis=1
        )[min_distance <= max_edits]

    def _outermost(self, candidates: np.ndarray) -> np.ndarray:
        """Sort (text, probe, start) rows and keep only the first and last start in each probe-length bucket.

        Their context windows cover those of the dropped starts. Without this pruning, periodic text
        such as a table of zeros would produce dozens of starts per character.
        """
        candidates = candidates[np.lexsort(candidates.T[::-1])]
        text_idx, probe_idx, start = candidates.T
        is_bucket_start = run_starts(
            text_idx, probe_idx, start // self._lengths[probe_idx]
        )
        return candidates[is_bucket_start | np.roll(is_bucket_start, -1)]

    def _surroundings(self, text: str, probe: Probe, starts: np.ndarray) -> list[str]:
        """Return the context windows around sorted start offsets, merging any that overlap."""
        padding = probe.budget + self._margin
        width = len(probe.text) + 2 * padding
        has_gap = np.diff(starts) > width
        first_starts = starts[np.append(True, has_gap)] - padding
        last_starts = starts[np.append(has_gap, True)] - padding
        return [
            text[max(0, first) : last + width]
            for first, last in zip(first_starts.tolist(), last_starts.tolist())
        ]
