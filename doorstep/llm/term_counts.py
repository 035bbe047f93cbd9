"""Term frequencies by language and source."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from doorstep.llm.batches import slice_by_bytes, utf8

GROUP_KEYS = ["lang", "source"]

# A term is a run of ASCII letters and non-ASCII characters. Only A-Z is lower-cased.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 500_000


def _iter_term_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield all terms of a text in chunks to limit memory use."""
    normalized = text.translate(_TERM_TRANSLATION_TABLE)
    start = 0
    while (end := normalized.find(b" ", start + _CHUNK_BYTES)) >= 0:
        yield normalized[start:end].split()
        start = end
    yield normalized[start:].split()


class _TermCounter:
    """Accumulates term and document frequencies for one group."""

    def __init__(self) -> None:
        self.uses: Counter[bytes] = Counter()
        self.docs: Counter[bytes] = Counter()

    def add(self, text: bytes) -> int:
        """Count a document's terms and return the number of previously unseen terms."""
        initial_size = len(self.uses)
        distinct_terms = set()
        for terms in _iter_term_chunks(text):
            self.uses.update(terms)
            distinct_terms.update(terms)
        self.docs.update(distinct_terms)
        return len(self.uses) - initial_size

    def rows(self, group: tuple[str, str]) -> pa.RecordBatch:
        terms = list(self.uses)
        counts = (
            pa.array(map(counter.get, terms), pa.int64())
            for counter in (self.uses, self.docs)
        )
        columns = [
            *(pa.repeat(name, len(terms)) for name in group),
            pa.array(terms, pa.binary()),
            *counts,
        ]
        return pa.record_batch(columns, [*GROUP_KEYS, "term", "uses", "docs"])


def _count_terms_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counters, num_buffered = defaultdict(_TermCounter), 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            for lang, source, text in zip(*batch[row_slice].to_pydict().values()):
                num_buffered += counters[lang, source].add(text)
            if num_buffered >= _MAX_BUFFERED_COUNTS:
                yield from (counter.rows(group) for group, counter in counters.items())
                counters, num_buffered = defaultdict(_TermCounter), 0
    yield from (counter.rows(group) for group, counter in counters.items())


def select_group_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and the text as ``data``, replacing nulls with empty values."""
    group_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP_KEYS
    )
    return docs.select(*group_cols, utf8("text").alias("data"))


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Count terms by language and source, keeping those in at least ``min_docs`` documents of the language.

    ``uses`` counts the occurrences in the source and ``lang_uses`` those in the language. Exactly
    one row per language and term is flagged ``leading``, so counting those gives the vocabulary size.
    """
    partial_counts = select_group_texts(docs).mapInArrow(
        _count_terms_in_batches,
        "lang string, source string, term binary, uses long, docs long",
    )
    counts = partial_counts.groupBy(*GROUP_KEYS, "term").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs")
    )
    term_window = Window.partitionBy("lang", "term")
    return counts.select(
        *GROUP_KEYS,
        "term",
        "uses",
        F.sum("uses").over(term_window).alias("lang_uses"),
        F.sum("docs").over(term_window).alias("lang_docs"),
        (col("source") == F.min("source").over(term_window)).alias("leading"),
    ).filter(col("lang_docs") >= min_docs)
