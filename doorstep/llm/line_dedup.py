"""Deduplicate lines shared by many documents, such as cookie notices and licence lines.

1. Two Bloom filters find candidate lines that may occur in at least two documents (see ``bloom``).
2. A second pass shuffles only those candidates, to compute exact document counts and select
   each line's first occurrence.
3. If the confirmed keys are small enough to broadcast, the lines are dropped map-side. Otherwise
   the line numbers to drop are joined to the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from doorstep.llm.batches import slice_by_bytes, utf8
from doorstep.llm.bloom import FilterLayout, DuplicateFilter, build_duplicate_filter
from doorstep.llm.staging import stage
from doorstep.operators.keyed import lookup, skew_aware_lookup

_TEXT_KEY = ["doc_id", "text_hash"]
_CANDIDATES_SCHEMA = "doc_id long, text_hash long, key binary, lines array<int>"
_DIGEST_BYTES = 32

# Estimated memory for a confirmed key and its first document's key as Python objects.
_BYTES_PER_KEY = 256

_LineEntry = tuple[int, bytes, list[int]]
"""A row index within a batch, a line key, and the row's line numbers with that key."""

# DuckDB reference query: per-document results of dropping every line found in at least ten documents.
COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
common AS (SELECT key, true AS goes FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. Lines are compared by *key*: ASCII whitespace trimmed and A-Z lowercased."""

    min_docs: int = 2
    """Minimum number of documents that must contain a key. Repeats within a document count once."""
    min_chars: int = 1
    """Minimum key length in code points. Shorter keys, such as those of empty lines, are never duplicates."""
    keep_first: bool = True
    """Whether to keep a key's first occurrence in the document with the smallest id."""

    def __post_init__(self) -> None:
        if self.min_docs < 2:
            raise ValueError("min_docs must be at least 2")

    def keys(self, text: bytes) -> Iterator[tuple[bytes, list[int]]]:
        """Return a text's distinct keys of at least ``min_chars`` code points, each with its line numbers."""
        line_numbers_by_key = defaultdict(list)
        for line_number, line in enumerate(text.lower().split(b"\n")):
            line_numbers_by_key[line.strip()].append(line_number)
        return (
            entry
            for entry in line_numbers_by_key.items()
            if len(entry[0].decode(errors="replace")) >= self.min_chars
        )


def _compact_key(key: bytes) -> bytes:
    return key if len(key) < _DIGEST_BYTES else sha256(key).digest()


def _read_keys(
    batches: Iterable[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[tuple[pa.RecordBatch, list[_LineEntry], np.ndarray]]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["data"]):
            texts = batch["data"][batch_slice].to_pylist()
            entries = [
                (row_idx, *entry)
                for row_idx, text in enumerate(texts)
                for entry in rule.keys(text)
            ]
            hashes = np.fromiter(
                (xxh3_64_intdigest(key) for _, key, _ in entries),
                np.uint64,
                len(entries),
            )
            yield batch[batch_slice], entries, hashes.view(np.int64)


def _hash_keys(
    batches: Iterable[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"hash": hashes}) for _, _, hashes in _read_keys(batches, rule)
    )


def _select_candidates(
    batches: Iterable[pa.RecordBatch],
    rule: LineDedupRule,
    layout: FilterLayout,
    words: Broadcast,
) -> Iterator[pa.RecordBatch]:
    duplicate_filter = DuplicateFilter(layout, words.value)
    for batch, entries, hashes in _read_keys(batches, rule):
        if candidates := list(compress(entries, duplicate_filter.suspects(hashes))):
            row_indices, keys, line_numbers = zip(*candidates)
            doc_keys = batch.select(_TEXT_KEY).take(list(row_indices))
            yield pa.record_batch(
                [
                    *doc_keys.columns,
                    pa.array(map(_compact_key, keys), pa.binary()),
                    pa.array(line_numbers, pa.list_(pa.int32())),
                ],
                [*_TEXT_KEY, "key", "lines"],
            )


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8("text")).alias("text_hash"),
        utf8("text").alias("data"),
    )


def find_candidate_lines(
    docs_df: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per document and line key that may also occur in another document.

    A ``key`` of 32 bytes or more is replaced by its SHA-256 digest. ``lines`` holds 0-based line numbers.
    """
    texts_df = _prepare_texts(docs_df)
    hashes_df = texts_df.select("data").mapInArrow(
        partial(_hash_keys, rule=rule), "hash long"
    )
    layout, words = build_duplicate_filter(stage(hashes_df), filter_bytes)
    broadcast_words = docs_df.sparkSession.sparkContext.broadcast(words)
    candidates_df = stage(
        texts_df.mapInArrow(
            partial(
                _select_candidates, rule=rule, layout=layout, words=broadcast_words
            ),
            _CANDIDATES_SCHEMA,
        )
    )
    broadcast_words.unpersist()
    return candidates_df


def _confirm_repeated_keys(candidates_df: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the keys found in at least ``rule.min_docs`` documents, each with its ``first`` document."""
    counts_df = candidates_df.groupBy("key").agg(
        count("*").alias("docs"), F.min(struct(*_TEXT_KEY)).alias("first")
    )
    return counts_df.filter(col("docs") >= rule.min_docs).drop("docs")


def _mark_in_place(
    texts_df: DataFrame, confirmed_df: DataFrame, rule: LineDedupRule
) -> DataFrame:
    broadcast_first_docs = texts_df.sparkSession.sparkContext.broadcast(
        {bytes(key): tuple(first_doc) for key, first_doc in confirmed_df.collect()}
    )

    def find_lines_to_drop(
        doc_id: int | None, text_hash: int, text: bytes
    ) -> list[int]:
        lines_to_drop = []
        for key, line_numbers in rule.keys(text):
            if first_doc := broadcast_first_docs.value.get(_compact_key(key)):
                lines_to_drop += (
                    line_numbers[1:]
                    if rule.keep_first and first_doc == (doc_id, text_hash)
                    else line_numbers
                )
        return sorted(lines_to_drop)

    def mark_batch(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> pa.Array:
        rows = zip(
            doc_ids.to_pylist(),
            text_hashes.to_pylist(),
            (text.as_py() for text in texts),
        )
        return pa.array(
            [find_lines_to_drop(*row) or None for row in rows], pa.list_(pa.int32())
        )

    return texts_df.withColumn(
        "dropped", arrow_udf(mark_batch, "array<int>")(*_TEXT_KEY, "data")
    )


def _mark_by_join(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    confirmed_df: DataFrame,
    rule: LineDedupRule,
) -> DataFrame:
    keep_first_occurrence = lit(rule.keep_first) & (struct(*_TEXT_KEY) == col("first"))
    lines_to_drop = when(
        keep_first_occurrence, expr("slice(lines, 2, size(lines))")
    ).otherwise(col("lines"))
    dropped_lines_df = (
        skew_aware_lookup(candidates_df, confirmed_df, ["key"], "inner")
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(flatten(collect_set(lines_to_drop))).alias("dropped"))
    )
    return lookup(texts_df, stage(dropped_lines_df), _TEXT_KEY)


def drop_repeated_lines(
    docs_df: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``rule.min_docs`` documents. Lines are split on ``\\n``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines`` and
    the 0-based ``dropped`` line numbers. ``filter_bytes`` limits the broadcast size of both the filter
    and the confirmed keys. It affects shuffle volume but never the result.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Texts are never truncated, and other columns are ignored. Null ids sort first. Duplicate rows
    count as separate documents; since they tie for first occurrence, each keeps the same lines.
    An empty input returns no rows.
    """
    texts_df = _prepare_texts(docs_df)
    candidates_df = find_candidate_lines(docs_df, rule, filter_bytes)
    confirmed_df = stage(_confirm_repeated_keys(candidates_df, rule))
    if confirmed_df.count() * _BYTES_PER_KEY <= filter_bytes:
        marked_df = _mark_in_place(texts_df, confirmed_df, rule)
    else:
        marked_df = _mark_by_join(texts_df, candidates_df, confirmed_df, rule)
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return marked_df.withColumn(
        "lines", split(col("data").cast("string"), "\n")
    ).selectExpr(
        "doc_id",
        f"IF(dropped IS NULL, string(data), array_join({retained_lines_expr}, chr(10))) AS text",
        "bigint(size(lines)) AS n_lines",
        "coalesce(dropped, array()) AS dropped",
    )
