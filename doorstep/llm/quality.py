"""Language-agnostic quality classifier using boosted trees over full-text statistics."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log1p
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from doorstep.llm.batches import map_texts
from doorstep.llm.boosting import BoostingParams, Forest, grow_forest

# Bytes counted by each character ratio feature. Non-ASCII characters are counted by their lead byte.
_CHARACTER_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "bars": b"|",
    "symbols": b"!#$%&*+/=@\\^_`|~",
}

FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "doubled_bytes",
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "words_per_line",
    "repeated_lines",
    "sentence_lines",
)

_CHARACTER_CLASS_MATRIX = np.array(
    [
        [byte in members for byte in range(256)]
        for members in _CHARACTER_CLASSES.values()
    ],
    float,
)


def document_statistics(text: bytes) -> list[float]:
    """Compute the features of a UTF-8 text in ``FEATURE_NAMES`` order. All are 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    data = np.frombuffer(text, np.uint8)
    frequencies = np.bincount(data, minlength=256) / len(data)
    nonzero_frequencies = frequencies[frequencies > 0]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    bigrams = set(pairwise(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return [
        *(_CHARACTER_CLASS_MATRIX @ frequencies).tolist(),
        float(-nonzero_frequencies @ np.log2(nonzero_frequencies)),
        np.count_nonzero(data[1:] == data[:-1]) / len(data),
        log1p(len(words)),
        float(lengths.mean()),
        float(lengths.std()),
        np.count_nonzero(lengths <= 3) / len(words),
        np.count_nonzero(lengths >= 20) / len(words),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        (len(words) - 1 - len(bigrams)) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]


def _extract_features(texts: list[bytes]) -> list[list[float]]:
    return list(map(document_statistics, texts))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to the texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labelled rows are sampled by id hash, which bounds both the broadcast labels
    and the features collected to the driver. Null ids and labels are ignored, and an id with
    multiple labels counts once per distinct label. If either input is empty, the model scores
    every text 0.5.
    """
    sample_key = xxhash64("doc_id", lit(params.seed))
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", col("quality").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(sample_key, "label")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts("text", lambda: _extract_features, "array<double>").alias("row"),
        )
        .orderBy(sample_key, "label", "row")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return grow_forest(features, examples["label"].to_numpy(), params)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add or replace ``score``, the probability that a text is high quality.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as an empty string. Empty input gives empty output.
    """
    return docs.withColumn("score", _quality_score_column(forest))


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_quality`` score is at least ``threshold``."""
    return docs.filter(_quality_score_column(forest) >= threshold)


def _quality_score_column(forest: Forest) -> Column:
    return map_texts(
        "text",
        lambda: lambda texts: forest.probabilities(np.array(_extract_features(texts))),
        "double",
    )
