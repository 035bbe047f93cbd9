"""NumPy routines for ``near_duplicates``: shingling, MinHash signatures and pairwise matching within a cell."""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from doorstep.llm.batches import run_starts, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 22
_SIGNATURE_ERROR_PROBABILITY = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold matches in no band with probability 7e-9.
    """

    percent: int = 85
    """Minimum Jaccard similarity between two shingle sets, as a percentage."""
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("percent must be in (0, 100], and the sizes positive")

    def least_agreement(self) -> int:
        """Return the number of matching MinHash values to require for a false negative rate of at most 1e-9."""
        num_hashes = self.bands * self.band_rows
        match_prob = self.percent / 100
        cumulative_prob = 0.0
        for matches in range(num_hashes):
            cumulative_prob += (
                comb(num_hashes, matches)
                * match_prob**matches
                * (1 - match_prob) ** (num_hashes - matches)
            )
            if cumulative_prob > _SIGNATURE_ERROR_PROBABILITY:
                return matches
        return num_hashes


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word shingles, with A-Z lowercased.

    A text shorter than the shingle size ``words`` has one shingle, and a text with no words has none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(1, len(word_hashes) - words + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(words, len(word_hashes))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(mix64(shingles))
    return shingles[run_starts(shingles)]


class MinHashSketcher:
    """Compute each text's shingle count, shingle set digest, LSH band keys and MinHash signature.

    The hash functions are ``a * x + b`` modulo 2**64 with odd ``a``, whose high bits are universal
    (Dietzfelbinger et al., 1997). A signature stores one byte of each MinHash value.
    """

    RETURNS = "struct<n_shingles: long, digest: binary, buckets: array<long>, signature: binary>"

    def __init__(self, config: SimilarityConfig) -> None:
        self._similarity = config
        shape = (2, config.bands * config.band_rows)
        factors, self._shifts = np.random.default_rng(config.seed).integers(
            0, 1 << 64, shape, np.uint64
        )
        self._factors = factors | np.uint64(1)
        self._band_weights = mix64(self._factors) | np.uint64(1)

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        return [
            self._sketch(shingle_set(text, self._similarity.shingle_words))
            for text in texts
        ]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = ~np.zeros_like(self._factors)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = shingles[start : start + _SHINGLES_PER_BATCH, None] * self._factors
            hashes += self._shifts
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def _sketch(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None
        min_hashes = mix64(self.minima(shingles))
        buckets = (
            (min_hashes * self._band_weights)
            .reshape(self._similarity.bands, -1)
            .sum(axis=1)
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            buckets.view(np.int64),
            min_hashes.astype(np.uint8).tobytes(),
        )


def agreeing_signatures(signatures: list[bytes], least: int) -> np.ndarray:
    """Return a boolean matrix marking the signature pairs that match in ``least`` or more positions."""
    signature_matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(signatures), -1
    )
    return (signature_matrix[:, None] == signature_matrix).sum(axis=2) >= least


def similar_sets(sets: list[bytes], percent: int) -> np.ndarray:
    """Return a boolean matrix marking the shingle set pairs whose exact Jaccard similarity reaches ``percent``.

    Intersection sizes are the product of the incidence matrix of shared shingles and its transpose.
    """
    sizes = np.array([len(shingles) // 8 for shingles in sets])
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    sort_idx = np.argsort(shingles)
    is_run_start = run_starts(shingles[sort_idx])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[sort_idx[is_shared]]
    column_idx = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    batch_width = max(1, _CELLS_PER_BATCH // len(sets))
    num_columns = int(column_idx.max(initial=-1)) + 1
    for start in range(0, num_columns, batch_width):
        batch_slice = slice(*np.searchsorted(column_idx, [start, start + batch_width]))
        incidence = np.zeros(
            (len(sets), min(batch_width, num_columns - start)), np.float32
        )
        incidence[set_idx[batch_slice], column_idx[batch_slice] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return 100 * intersection_sizes >= percent * (
        sizes[:, None] + sizes - intersection_sizes
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
