"""Detect benchmark items in training texts, including reformatted or lightly edited copies.

Items are shipped to the tasks that scan the corpus, so texts are searched without a shuffle. An
index needs far more memory than its items, so each task normalises a batch of texts once and then
indexes and searches one block of items at a time.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, inline_outer, sha2

from doorstep.llm.batches import MAX_SLICE_BYTES, run_slices, map_texts
from doorstep.llm.edit_search import (
    Probe,
    ProbeIndex,
    min_substring_distance,
    min_excerpt_distance,
)
from doorstep.llm.staging import stage

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_LEAKS_TYPE = "array<struct<item_id: long, whole_item: boolean, distance: int, match_chars: int, telling: boolean>>"

# Bytes of text per batch, to amortise the cost of rebuilding each block's index.
_BYTES_PER_INDEX_BUILD = 32 << 20

BenchmarkItem = tuple[int | None, str]


class _Match(NamedTuple):
    """A match for a benchmark item. Better matches sort first."""

    by_chance: bool
    in_part: bool
    distance: int
    minus_chars: int

    def as_leak(self, item_id: int | None) -> tuple:
        return (
            item_id,
            not self.in_part,
            self.distance,
            -self.minus_chars,
            not self.by_chance,
        )


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. Match lengths are in characters after ``normalize``."""

    error_rate: float = 0.1
    """Maximum edit distance as a fraction of the passage length."""
    excerpt_chars: int | None = 110
    """For longer items, also search for every excerpt of this length, at any offset."""
    telling_bytes: int = 10
    """Items with fewer bytes, such as "Yes.", still match, but count as coincidental inside a longer text."""
    block_chars: int = 500_000
    """Maximum characters of item text indexed at once, unless a single item is longer."""
    pass_chars: int = 32_000_000
    """Maximum characters of item text sent to the tasks. Larger benchmarks need extra passes over the corpus."""

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be in [0, 1)")

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return int(length * self.error_rate)

    def probes(self, item: str) -> Iterator[tuple[Probe, str | None]]:
        """Yield a whole-item probe, then short seeds, each with the passage spanning all excerpts that contain it.

        Every excerpt contains three adjacent, non-overlapping seeds, so one has at most a third of its edits.
        """
        if not item:
            return
        yield Probe(item, self.budget(len(item))), None
        excerpt_len = self.excerpt_chars
        if not excerpt_len or len(item) <= excerpt_len:
            return
        stride = (excerpt_len + 1) // 10
        seed_len = 3 * stride
        max_edits = self.budget(excerpt_len) // 3
        if seed_len <= max_edits:
            stride = 1
            seed_len = excerpt_len
            max_edits = self.budget(excerpt_len)
        for start in range(0, len(item) - seed_len + 1, stride):
            yield Probe(item[start : start + seed_len], max_edits), item[
                max(0, start + seed_len - excerpt_len) : start + excerpt_len
            ]


def normalize(text: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse punctuation and whitespace to single spaces."""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", text).casefold()
        )
    return b" ".join(
        text.encode().lower().translate(_ASCII_PUNCTUATION_TO_SPACE).split()
    ).decode()


class _BlockIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, items: Sequence[BenchmarkItem], rule: LeakRule) -> None:
        self._rule = rule
        self._excerpt_chars = rule.excerpt_chars or 0
        self._excerpt_budget = rule.budget(self._excerpt_chars)
        self._probes: list[Probe] = []
        self._origins: list[tuple[int | None, str | None]] = []
        for item_id, text in items:
            for probe, passage in rule.probes(normalize(text)):
                self._probes.append(probe)
                self._origins.append((item_id, passage))
        self._index = ProbeIndex(
            self._probes, margin=self._excerpt_chars + self._excerpt_budget
        )

    def search(
        self,
        normalized_texts: Sequence[str],
        best_matches: Sequence[dict[int | None, _Match]],
    ) -> None:
        """Update ``best_matches`` in place with each item's best match in each normalised text."""
        for text_idx, probe_idx, windows in self._index.suspects(normalized_texts):
            probe, (item_id, passage) = (
                self._probes[probe_idx],
                self._origins[probe_idx],
            )
            is_excerpt = passage is not None
            current_best = best_matches[text_idx].get(item_id)
            match_chars = self._excerpt_chars if is_excerpt else len(probe.text)
            is_short = (
                not is_excerpt and len(probe.text.encode()) < self._rule.telling_bytes
            )
            exact_match = _Match(
                is_short and normalized_texts[text_idx] != probe.text,
                is_excerpt,
                0,
                -match_chars,
            )
            if current_best and current_best <= exact_match:
                continue
            max_edits = self._rule.budget(match_chars)
            if is_excerpt:
                distance = min(
                    min_excerpt_distance(passage, match_chars, window, max_edits)
                    for window in windows
                )
            else:
                distance = min(
                    min_substring_distance(probe.text, window) for window in windows
                )
            if distance <= max_edits:
                match = exact_match._replace(distance=distance)
                best_matches[text_idx][item_id] = min(current_best or match, match)


def _batch_items(
    items: Iterable[BenchmarkItem], max_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Split items into size-limited batches. Always yields at least one batch, which may be empty."""
    batch, size = [], 0
    for item_id, text in items:
        if batch and size + len(text) > max_chars:
            yield batch
            batch, size = [], 0
        batch.append((item_id, text))
        size += len(text) + 1
    yield batch


class _LeakSearcher:
    """Searches texts for benchmark items block by block, keeping one index in memory at a time."""

    def __init__(self, items: Sequence[BenchmarkItem], rule: LeakRule) -> None:
        self._rule = rule
        self._blocks = list(_batch_items(items, rule.block_chars))
        self._only = _BlockIndex(items, rule) if len(self._blocks) == 1 else None

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        normalized_texts = [normalize(text.decode(errors="replace")) for text in texts]
        sizes = np.array(list(map(len, normalized_texts)))
        best_matches: list[dict[int | None, _Match]] = [{} for _ in texts]
        for items in self._blocks:
            index = self._only or _BlockIndex(items, self._rule)
            for batch_slice in run_slices(
                (np.cumsum(sizes) - sizes) // MAX_SLICE_BYTES
            ):
                index.search(normalized_texts[batch_slice], best_matches[batch_slice])
        return [
            [match.as_leak(item_id) for item_id, match in matches.items()]
            for matches in best_matches
        ]


def _iter_search_passes(
    benchmark: DataFrame, rule: LeakRule
) -> Iterator[tuple[Column, bool]]:
    """Yield (leaks column, is last pass) for each pass over the corpus."""
    items = benchmark.filter("text IS NOT NULL").select(
        col("item_id").cast("long"), "text"
    )
    for pass_items, next_items in pairwise(
        chain(_batch_items(items.toLocalIterator(), rule.pass_chars), [None])
    ):
        is_one_block = sum(len(text) + 1 for _, text in pass_items) <= rule.block_chars
        batch_bytes = MAX_SLICE_BYTES if is_one_block else _BYTES_PER_INDEX_BUILD
        yield map_texts(
            "text", partial(_LeakSearcher, pass_items, rule), _LEAKS_TYPE, batch_bytes
        ), next_items is None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``whole_item`` is false if only an excerpt matched, and ``distance`` is the match's minimum edit
    distance. Every match within the rule's edit budget is found, regardless of text or item length.
    ``match_chars`` is the length of the matched item or excerpt. ``telling`` marks a significant
    match: one that has at least ``rule.telling_bytes`` bytes or covers the whole text.

    Texts and items with no letters or digits never match. Null ids are passed through, and other
    columns are ignored. Duplicate ids in either table collapse to one row with the best match.
    If either table is empty, so is the result.
    """
    pass_results = []
    for leaks, is_last in _iter_search_passes(benchmark, rule):
        matches = docs.select("doc_id", inline_outer(leaks)).filter(
            "distance IS NOT NULL"
        )
        pass_results.append(matches if is_last else stage(matches))
    best_match = expr(
        "min(struct(NOT telling AS by_chance, NOT whole_item AS in_part, distance, -match_chars AS minus))"
    )
    pairs = (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
    )
    return pairs.selectExpr(
        "doc_id",
        "item_id",
        "NOT best.in_part AS whole_item",
        "best.distance",
        "-best.minus AS match_chars",
        "NOT best.by_chance AS telling",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose own text has a significant (``telling``) match, as defined by ``find_leaks``.

    The last pass is a plain filter, so a benchmark within ``rule.pass_chars`` needs no shuffle.
    """
    digest = sha2("text", 256)
    pass_digests = []
    for leaks, is_last in _iter_search_passes(benchmark, rule):
        is_contaminated = array_contains(leaks["telling"], True)
        if is_last:
            docs = docs.filter(~is_contaminated)
        else:
            pass_digests.append(
                stage(
                    docs.filter(is_contaminated)
                    .select(digest.alias("digest"))
                    .distinct()
                )
            )
    if not pass_digests:
        return docs
    contaminated_digests = reduce(DataFrame.unionByName, pass_digests)
    return docs.join(
        contaminated_digests, digest == contaminated_digests["digest"], "left_anti"
    )
