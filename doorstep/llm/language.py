"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree encodes it in the fewest bits. Escapes follow method C with exclusion, and the counts are
not updated during encoding.

Only the most frequent contexts, up to a size limit, are sent to the executors. The rest stay in a
staged table, and the few bytes that follow a rare context are scored by joining against it.

A byte string is packed into a single integer, with a leading 1 bit that marks its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log2,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from doorstep.llm.batches import (
    map_texts,
    offset_in_run,
    slice_by_bytes,
    run_starts,
    utf8,
)
from doorstep.llm.staging import stage
from doorstep.operators.keyed import keep_first, skew_aware_lookup

UNDETERMINED = "und"

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_PADDING = b"\xff"
_ROOT_CONTEXT = 1

_PREDICTION_TYPE = "struct<lang: string, score: double>"
_CODE_LENGTHS_TYPE = "struct<has_letter: boolean, bits: array<double>, rare: array<struct<gram: long, n: long>>>"


def _byte_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return one packed n-gram per input byte: the byte and the ``order`` bytes before it."""
    padding = _START_PADDING * order
    ngrams = np.zeros(sum(map(len, texts)), np.int64)
    for lag in range(order, -1, -1):
        ngrams <<= 8
        ngrams |= np.frombuffer(
            b"".join((padding[:lag] + text)[: len(text)] for text in texts), np.uint8
        )
    return ngrams


def _iter_ngram_chunks(
    texts: list[bytes], order: int, limit: int = 1 << 21
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``_byte_ngrams`` in chunks of bounded size, each with its offset in the concatenated texts."""
    *leading_texts, last_text = texts
    yield 0, _byte_ngrams([*leading_texts, last_text[:limit]], order)
    base_offset = sum(map(len, leading_texts))
    for start in range(limit, len(last_text), limit):
        yield base_offset + start, _byte_ngrams(
            [last_text[start - order : start + limit]], order
        )[order:]


def _suffix_key(ngrams, num_bytes):
    """Return the packed key of the last ``num_bytes`` bytes of each n-gram."""
    marker = 1 << (8 * num_bytes)
    return marker | (ngrams & (marker - 1))


def _search_sorted_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys


class ContextTree:
    """PPM counts for one language, stored as sorted arrays. Every suffix of a context is also stored."""

    def __init__(self, entries: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = np.argsort(entries)
        self.order = order
        self.entries = entries[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, starts, self.distinct = np.unique(
            self.entries >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, starts)
        # After an escape, bytes seen in this context are excluded from the next shorter one.
        depths = np.searchsorted(
            1 << (8 * np.arange(2, order + 2)), self.entries, side="right"
        )
        suffix_idx, found = _search_sorted_keys(
            self.entries, _suffix_key(self.entries, depths)
        )
        self.excluded = np.add.reduceat(self.counts[suffix_idx] * found, starts)

    def extended(
        self, ngrams: np.ndarray, entries: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Return a tree restricted to the contexts of ``ngrams`` and extended with the given entries."""
        context_keys = np.unique(
            [_suffix_key(ngrams >> 8, depth) for depth in range(self.order + 1)]
        )
        indices, found = _search_sorted_keys(self.contexts, context_keys)
        context_idx = np.repeat(indices[found], self.distinct[indices[found]])
        entry_idx = np.searchsorted(
            self.entries, self.contexts[context_idx] << 8
        ) + offset_in_run(run_starts(context_idx))
        entries, first_idx = np.unique(entries, return_index=True)
        counts = np.append(self.counts[entry_idx], counts[first_idx])
        return ContextTree(
            np.append(self.entries[entry_idx], entries), counts, self.order
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending_idx = np.arange(len(ngrams))
        for depth in range(self.order, -1, -1):
            keys = _suffix_key(ngrams[pending_idx], depth + 1)
            context_idx, has_context = _search_sorted_keys(self.contexts, keys >> 8)
            entry_idx, has_entry = _search_sorted_keys(self.entries, keys)
            counts = np.where(
                has_entry, self.counts[entry_idx], self.distinct[context_idx]
            )[has_context]
            context_idx = context_idx[has_context]
            active_idx = pending_idx[has_context]
            bits[active_idx] += np.log2(
                (
                    self.totals[context_idx]
                    - excluded[active_idx]
                    + self.distinct[context_idx]
                )
                / counts
            )
            excluded[active_idx] = self.excluded[context_idx]
            pending_idx = pending_idx[~has_entry]
        bits[pending_idx] += np.log2(max(1, 256 - self.distinct[0]))
        return bits


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))


@dataclass(frozen=True)
class Coder:
    """Context trees sent to the executors. A context is included for every language that has it, or for none."""

    trees: dict[str, ContextTree]
    order: int
    contexts: np.ndarray | None
    """Sorted contexts of all trees, or None if no rare contexts were left out."""

    @property
    def is_whole(self) -> bool:
        return self.contexts is None

    def code(self, texts: list[bytes]) -> tuple[np.ndarray, list[Counter[int]]]:
        """Return a text-by-language matrix of code lengths and each text's counts of unscored rare n-grams."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        bits = np.zeros((len(texts), len(self.trees)))
        rare_counts = [Counter() for _ in texts]
        for offset, ngrams in _iter_ngram_chunks(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse_idx = encoded.indices.to_numpy()
            is_common = (
                np.ones(len(unique_ngrams), bool)
                if self.is_whole
                else self._knows(unique_ngrams)
            )
            common_idx = np.flatnonzero(is_common)[np.argsort(unique_ngrams[is_common])]
            bounds = np.clip(text_offsets - offset, 0, len(ngrams))
            text_idx = np.flatnonzero(np.diff(bounds))
            ngram_bits = np.zeros(len(unique_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits[common_idx] = tree.code_lengths(unique_ngrams[common_idx])
                bits[text_idx, lang_idx] += np.add.reduceat(
                    ngram_bits.take(inverse_idx), bounds[text_idx]
                )
            rare_idx = np.flatnonzero(~is_common.take(inverse_idx))
            for counts, rare_ngrams in zip(
                rare_counts,
                np.split(ngrams[rare_idx], np.searchsorted(rare_idx, bounds[1:-1])),
            ):
                counts.update(rare_ngrams.tolist())
        return bits, rare_counts

    def _knows(self, ngrams: np.ndarray) -> np.ndarray:
        return _search_sorted_keys(self.contexts, _suffix_key(ngrams >> 8, self.order))[
            1
        ]

    def code_rare(self, ngrams: pa.Array, entries: pa.Array) -> pa.Array:
        """Return each n-gram's code length per language, given the ``entries`` of its rare contexts."""
        ngram_values, (langs, keys, counts) = (
            ngrams.to_numpy(),
            entries.flatten().flatten(),
        )
        bits = np.empty((len(ngram_values), len(self.trees)))
        for lang_idx, (lang, tree) in enumerate(self.trees.items()):
            lang_arrays = (
                values.filter(pc.equal(langs, lang)).to_numpy()
                for values in (keys, counts)
            )
            bits[:, lang_idx] = tree.extended(ngram_values, *lang_arrays).code_lengths(
                ngram_values
            )
        return pa.FixedSizeListArray.from_arrays(bits.ravel(), len(self.trees)).cast(
            pa.list_(pa.float64())
        )

    @property
    def training_bytes(self) -> dict[str, int]:
        return {lang: int(tree.totals[0]) for lang, tree in self.trees.items()}


@dataclass(frozen=True)
class LanguageModel:
    coder: Coder
    rare_contexts: DataFrame
    """Staged contexts that are not included in the coder."""


def _predict_languages(
    bits: np.ndarray, has_letter_flags: Iterable[bool], training_bytes: dict[str, int]
) -> list[tuple[str, float]]:
    """Return the most likely language of each text and its posterior probability."""
    langs, bits = list(training_bytes), bits - np.log2(list(training_bytes.values()))
    scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    return [
        (langs[best_idx], score) if has_letter else (UNDETERMINED, 0.0)
        for has_letter, best_idx, score in zip(
            has_letter_flags, bits.argmin(axis=1).tolist(), scores.tolist()
        )
    ]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["data"].filter(pc.equal(batch["lang"], lang))
            for batch_slice in slice_by_bytes(texts):
                for _, ngrams in _iter_ngram_chunks(
                    texts[batch_slice].to_pylist(), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        [pa.repeat(lang, len(ngrams)), ngrams, counts],
                        ["lang", "gram", "n"],
                    )


def _count_contexts(labelled_df: DataFrame, order: int) -> DataFrame:
    """Return one row per context, with up to 256 entries per language and its magnitude, floor(log2(count))."""
    ngrams_df = labelled_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    markers = (1 << (8 * num_bytes) for num_bytes in range(1, order + 2))
    suffix_exprs = ", ".join(
        f"{marker}L | (gram & {marker - 1}L)" for marker in markers
    )
    return (
        ngrams_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .selectExpr("lang", f"explode(array({suffix_exprs})) AS entry", "n")
        .groupBy("lang", "entry")
        .agg(F.sum("n").alias("n"))
        .groupBy(shiftright("entry", 8).alias("context"))
        .agg(
            collect_list(struct("lang", "entry", "n")).alias("entries"),
            floor(log2(F.sum("n"))).alias("magnitude"),
        )
    )


def _min_context_magnitude(contexts_df: DataFrame, max_entries: int) -> int:
    """Return the lowest magnitude cutoff that keeps at most ``max_entries`` entries, or 0 if all fit."""
    magnitude = expr(f"IF(context = {_ROOT_CONTEXT}, 64, magnitude)").alias("magnitude")
    levels = sorted(
        contexts_df.groupBy(magnitude).agg(F.sum(size("entries"))).collect(),
        reverse=True,
    )
    cutoff_idx = int(
        np.searchsorted(
            np.cumsum([num_entries for _, num_entries in levels]),
            max_entries,
            side="right",
        )
    )
    if levels and not cutoff_idx:
        raise ValueError(
            f"max_entries = {max_entries} does not even hold the single bytes of all languages"
        )
    return levels[cutoff_idx][0] + 1 if cutoff_idx < len(levels) else 0


def train_languages(
    docs_df: DataFrame, order: int = 4, max_entries: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in all texts that have a ``lang``.

    At most ``max_entries`` counts are collected and sent to every task. The rest are staged and joined,
    so the limit does not affect results. Rows with a null language or no text are ignored, duplicate
    rows are counted each time, and an empty input produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled_df = docs_df.where("lang IS NOT NULL").select(
        col("lang").cast("string").alias("lang"), utf8("text").alias("data")
    )
    contexts_df = stage(_count_contexts(labelled_df, order))
    min_magnitude = _min_context_magnitude(contexts_df, max_entries)
    is_common = (col("magnitude") >= min_magnitude) | (col("context") == _ROOT_CONTEXT)
    table = contexts_df.where(is_common).select(inline("entries")).toArrow()
    entries_by_lang = {
        lang: table.filter(pc.equal(table["lang"], lang))
        for lang in sorted(table["lang"].unique().to_pylist())
    }
    trees = {
        lang: ContextTree(entries["entry"].to_numpy(), entries["n"].to_numpy(), order)
        for lang, entries in entries_by_lang.items()
    }
    common_contexts = (
        np.unique(table["entry"].to_numpy() >> 8) if min_magnitude else None
    )
    return LanguageModel(
        Coder(trees, order, common_contexts),
        contexts_df.where(~is_common).drop("magnitude"),
    )


def _score_rare_ngrams(ngrams_df: DataFrame, model: LanguageModel) -> DataFrame:
    coder = model.coder
    markers = (1 << (8 * depth) for depth in range(1, coder.order + 1))
    context_exprs = ", ".join(
        f"{marker}L | (shiftright(gram, 8) & {marker - 1}L)" for marker in markers
    )
    context_keys_df = stage(ngrams_df.distinct()).selectExpr(
        "gram", f"explode(array({context_exprs})) AS context"
    )
    entries_by_ngram = skew_aware_lookup(
        context_keys_df, model.rare_contexts, ["context"]
    ).groupBy("gram")
    entries_by_ngram = entries_by_ngram.agg(
        flatten(collect_list("entries")).alias("entries")
    )

    def score_batch(ngrams: pa.Array, entries: pa.Array) -> pa.Array:
        return coder.code_rare(ngrams, entries)

    return stage(
        entries_by_ngram.select(
            "gram",
            arrow_udf(score_batch, "array<double>")("gram", "entries").alias("bits"),
        )
    )


def code_lengths(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per distinct text with its SHA-256 ``digest``, ``has_letter`` flag and ``bits`` per language."""
    coder = model.coder

    def score_batch(texts: list[bytes]) -> list[tuple]:
        bits, rare_counts = coder.code(texts)
        return list(
            zip(
                map(_has_letter, texts),
                bits.tolist(),
                (list(counts.items()) for counts in rare_counts),
            )
        )

    scored_df = docs_df.select(
        _text_digest().alias("digest"),
        map_texts("text", lambda: score_batch, _CODE_LENGTHS_TYPE).alias("coded"),
    )
    scored_df = stage(
        keep_first(scored_df, ["digest"], ["digest"]).select("digest", "coded.*")
    )
    rare_counts_df = scored_df.select("digest", inline("rare"))
    rare_scores_df = skew_aware_lookup(
        rare_counts_df,
        _score_rare_ngrams(rare_counts_df.select("gram"), model),
        ["gram"],
        "inner",
    ).drop("gram")
    partial_scores_df = (
        scored_df.drop("rare")
        .withColumn("n", lit(1))
        .unionByName(rare_scores_df, allowMissingColumns=True)
    )
    sum_exprs = (
        F.sum(col("n") * col("bits")[lang_idx]) for lang_idx in range(len(coder.trees))
    )
    return partial_scores_df.groupBy("digest").agg(
        bool_or("has_letter").alias("has_letter"), array(*sum_exprs).alias("bits")
    )


def _text_digest() -> Column:
    return unhex(sha2(utf8("text"), 256))


def _predict_by_join(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``row`` struct, joined with its prediction in ``guess``."""
    training_bytes = model.coder.training_bytes
    arrow_type = to_arrow_type(DataType.fromDDL(_PREDICTION_TYPE))

    def predict_batch(bits: pa.Array, has_letter_flags: pa.Array) -> pa.Array:
        bits_matrix = bits.flatten().to_numpy().reshape(-1, len(training_bytes))
        return pa.array(
            _predict_languages(
                bits_matrix, has_letter_flags.to_pylist(), training_bytes
            ),
            arrow_type,
        )

    prediction_col = arrow_udf(predict_batch, _PREDICTION_TYPE)(
        "bits", "has_letter"
    ).alias("guess")
    predictions_df = stage(
        code_lengths(docs_df, model).select("digest", prediction_col)
    )
    return skew_aware_lookup(
        docs_df.select(struct("*").alias("row"), _text_digest().alias("digest")),
        predictions_df,
        ["digest"],
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on each row's full text.

    Each language's prior is its share of the training bytes, and ties are broken by language name.
    Null texts, texts with no letters, and all texts under a model with no languages get ``und``
    with score 0. Existing ``lang_pred`` and ``score`` columns are replaced. Duplicate rows get the
    same prediction, and an empty input returns no rows.
    """
    coder = model.coder

    def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
        return _predict_languages(
            coder.code(texts)[0], map(_has_letter, texts), coder.training_bytes
        )

    if not coder.trees:
        return docs_df.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    if coder.is_whole:
        predictions_df = docs_df.select(
            struct("*").alias("row"),
            map_texts("text", lambda: predict_batch, _PREDICTION_TYPE).alias("guess"),
        )
    else:
        predictions_df = _predict_by_join(docs_df, model)
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in ("lang_pred", "score")
    ]
    return predictions_df.select(
        *passthrough_cols, col("guess.lang").alias("lang_pred"), "guess.score"
    )
