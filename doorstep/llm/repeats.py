"""Removal of long repeated substrings with a distributed suffix array.

Shuffling every suffix would move hundreds of times the corpus size. Suffixes are therefore grouped
into segments and partitioned by the core substring around their anchor (see ``suffix_order``), so
identical windows always land in the same partition.

1. Shuffle only the core hashes and drop segments with a unique core, whose windows cannot repeat.
2. Extract the bytes of the remaining segments. If too many distinct segments share a core, as at
   the boundary of a licence text, split them into shorter segments with longer cores.
3. Deduplicate and count segments by content hash (``kind``), then build a suffix array per bucket.
   Its longest previous factors identify the windows that have an earlier occurrence.
4. Join the marked windows back to all segments with the same content hash, and then to the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from doorstep.llm.batches import slice_by_bytes, utf8
from doorstep.llm.staging import compute_max_group_size, map_groups, stage
from doorstep.llm.suffix_order import (
    Segmenter,
    count_anchor_offsets,
    longest_previous_factors,
    iter_suffix_arrays,
)
from doorstep.operators.keyed import find_hot_keys, lookup
from doorstep.runtime.scratch import IterativeCheckpointer, scratch_scope

_TEXT_KEY = ["doc_id", "text_hash"]
_SEGMENT_COLUMNS = ["start", "windows", "lead", "echo", "core"]
_SEGMENTS_SCHEMA = ", ".join(f"{name} long" for name in _TEXT_KEY + _SEGMENT_COLUMNS)
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_ARROW_TYPE = pa.struct([("removed", _SPANS_ARROW_TYPE), ("kept", pa.binary())])
_SPLIT_FACTOR = 16
_SMALL_BUCKET_SIZE = 256


def _find_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    segmenter = Segmenter(length)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            if segment_chunks := list(
                segmenter.cut(batch["data"][row_slice].to_pylist())
            ):
                text_indices, *fields = map(np.concatenate, zip(*segment_chunks))
                keys = batch[row_slice].select(_TEXT_KEY).take(text_indices)
                yield pa.record_batch(
                    [*keys.columns, *fields], _TEXT_KEY + _SEGMENT_COLUMNS
                )


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            texts, candidates = (
                batch["data"][row_slice].to_pylist(),
                batch["wanted"][row_slice],
            )
            text_indices = np.repeat(np.arange(len(texts)), candidates.value_lengths())
            fields = candidates.flatten().flatten()
            starts = fields[0].to_numpy()
            ends = starts + fields[1].to_numpy() + length - 1
            spans = zip(text_indices.tolist(), starts.tolist(), ends.tolist())
            data = pa.array(
                [texts[text_index][start:end] for text_index, start, end in spans],
                pa.binary(),
            )
            keys = batch[row_slice].select(_TEXT_KEY).take(text_indices)
            yield pa.record_batch(
                [*keys.columns, *fields, data], [*_TEXT_KEY, *_SEGMENT_COLUMNS, "data"]
            )


def _with_content_hash(segments: DataFrame) -> DataFrame:
    return segments.withColumn("kind", substring(unhex(sha2("data", 256)), 1, 16))


def _salted_join(
    segments: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Join staged segments on ``core`` or ``kind``, salting hot keys by document and offset."""
    return lookup(
        segments,
        table,
        [key],
        how,
        find_hot_keys(segments, **{key: table}),
        spread_by="doc_id, start",
    )


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose core occurs more than once, with their bytes."""
    segments = stage(
        texts.mapInArrow(partial(_find_segments, length=length), _SEGMENTS_SCHEMA)
    )
    repeated_cores = segments.groupBy("core").count().filter("count > 1").select("core")
    candidates = stage(
        _salted_join(segments, repeated_cores, "core", "left_semi")
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(struct(*_SEGMENT_COLUMNS)).alias("wanted"))
    )
    joined = lookup(texts, candidates, _TEXT_KEY, "inner").withColumn(
        "wanted", sort_array("wanted")
    )
    extracted = joined.mapInArrow(
        partial(_extract_segment_bytes, length=length),
        f"{_SEGMENTS_SCHEMA}, data binary",
    )
    return stage(_with_content_hash(extracted))


def _split_segments(segments: DataFrame, num_offsets: int, length: int) -> DataFrame:
    """Split segments so that each spans at most ``num_offsets`` anchor offsets.

    The windows of a shorter segment overlap more, which gives it a longer core.
    """
    last_offset = "lead - windows + 1"
    exploded = segments.selectExpr(
        "*",
        f"explode(sequence(({last_offset}) div {num_offsets} * {num_offsets}, lead, {num_offsets})) AS base",
    ).selectExpr(
        "*",
        f"least(lead, base + {num_offsets - 1}) AS high",
        f"greatest({last_offset}, base) AS low",
    )
    subsegments = exploded.selectExpr(
        *_TEXT_KEY,
        "start + lead - high AS start",
        "high - low + 1 AS windows",
        "high - base AS lead",
        f"IF(low = {last_offset}, echo, 0) AS echo",
        f"xxhash64(core, base, substring(data, int(lead - base) + 1, {length - num_offsets + 1})) AS core",
        f"substring(data, int(lead - high) + 1, int(high - low) + {length}) AS data",
    )
    return _with_content_hash(subsegments)


def _spread(segments: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Split segments until no core has more than ``bucket_size`` distinct segments.

    This always terminates: a core that covers a whole window has only one distinct segment.
    """
    completed = []
    num_offsets = count_anchor_offsets(length)
    while num_offsets > 1:
        distinct_counts = segments.groupBy("core").agg(
            count_distinct("kind").alias("kinds")
        )
        hot_cores = stage(
            distinct_counts.filter(col("kinds") > bucket_size).select("core")
        )
        if hot_cores.isEmpty():
            break
        num_offsets = max(1, num_offsets // _SPLIT_FACTOR)
        completed.append(_salted_join(segments, hot_cores, "core", "left_anti"))
        segments = stage(
            _split_segments(
                _salted_join(segments, hot_cores, "core", "left_semi"),
                num_offsets,
                length,
            )
        )
    return reduce(DataFrame.unionByName, completed, segments)


def _mark_repeated_windows(
    kinds: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the runs of windows to remove from the first occurrence of each distinct segment with repeats."""
    sort_keys = [(name, "ascending") for name in (*_TEXT_KEY, "start")]
    sorted_indices = pc.sort_indices(
        kinds["first"], sort_keys=sort_keys, null_placement="at_start"
    )
    ranks = np.argsort(sorted_indices.to_numpy())
    leads = kinds["lead"].to_numpy()

    removal_mask = np.zeros((len(kinds), int(leads.max()) + 3), bool)
    suffix_arrays = iter_suffix_arrays(
        kinds["data"].to_pylist(), leads, kinds["core"].to_numpy(), length
    )
    for segment_indices, window_indices, lcp in suffix_arrays:
        factor_lengths, source_indices = longest_previous_factors(
            ranks[segment_indices], lcp, length
        )
        to_remove = np.flatnonzero(factor_lengths >= length)
        if not keep_first:
            to_remove = np.concatenate([to_remove, source_indices[to_remove]])
        removal_mask[segment_indices[to_remove], window_indices[to_remove] + 1] = True

    row_indices, boundaries = np.nonzero(removal_mask[:, 1:] != removal_mask[:, :-1])
    run_counts = np.bincount(row_indices[::2], minlength=len(kinds))
    runs = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(run_counts)).astype(np.int32),
        pa.StructArray.from_arrays(
            [boundaries[::2], boundaries[1::2]], ["start", "end"]
        ),
    )
    marked = kinds.select(["kind", "first", "copies"]).append_column("runs", runs)
    return marked.filter((run_counts > 0) | (kinds["copies"].to_numpy() > 1))


def _find_repeated_ranges(
    segments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return the repeated byte ranges of each text that has any. Ranges may overlap."""
    position = struct(*_TEXT_KEY, "start")
    distinct_segments = stage(
        segments.groupBy("kind", "core", "lead").agg(
            first("data").alias("data"),
            F.min(position).alias("first"),
            count("*").alias("copies"),
        )
    )
    position_type = distinct_segments.schema["first"].dataType.simpleString()
    marked = map_groups(
        distinct_segments,
        "core",
        partial(_mark_repeated_windows, length=length, keep_first=keep_first),
        f"kind binary, first {position_type}, copies long, runs {_SPANS_TYPE}",
    )
    is_duplicate = position != col("first") if keep_first else col("copies") > 1
    all_windows = expr("array(named_struct('start', 0L, 'end', windows + echo))")
    byte_range_expr = f"named_struct('start', start + run.start, 'end', start + run.end + {length - 1})"
    return (
        _salted_join(segments.drop("data"), marked, "kind", "inner")
        .select(
            *_TEXT_KEY,
            "start",
            explode(when(is_duplicate, all_windows).otherwise(col("runs"))).alias(
                "run"
            ),
        )
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_set(expr(byte_range_expr))).alias("ranges"))
    )


def _merge_and_remove_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted ranges that overlap or are adjacent, and return them with the remaining bytes."""
    if not len(starts):
        return [], text
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, gaps)].tolist(),
        ends[np.append(gaps, True)].tolist(),
    )
    remaining_parts = (
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), b"".join(remaining_parts)


def _remove_ranges(data: pa.Array, ranges: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in slice_by_bytes(data):
        split_indices = np.cumsum(ranges[row_slice].value_lengths().fill_null(0))[:-1]
        starts, ends = (
            np.split(field.to_numpy(), split_indices)
            for field in ranges[row_slice].flatten().flatten()
        )
        chunks.append(
            pa.array(
                map(
                    _merge_and_remove_ranges, data[row_slice].to_pylist(), starts, ends
                ),
                _REMOVAL_ARROW_TYPE,
            )
        )
    return pa.chunked_array(chunks, _REMOVAL_ARROW_TYPE).combine_chunks()


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8("text")).alias("text_hash"),
        utf8("text").alias("data"),
    )


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    bucket_size: int = 20_000,
) -> DataFrame:
    """Materialize the byte ranges that ``remove_repeats`` would remove, and clean up intermediate tables."""
    if not 1 <= length <= 1 << 16:
        raise ValueError("length must be between 1 and 65,536 bytes")
    checkpointer = IterativeCheckpointer(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        candidates = _find_candidate_segments(_prepare_texts(docs), length)
        segments = _spread(
            candidates,
            length,
            compute_max_group_size(candidates, _SMALL_BUCKET_SIZE, bucket_size),
        )
        return checkpointer.materialize(
            stage(_find_repeated_ranges(segments, length, keep_first))
        )


def apply_repeat_removals(docs: DataFrame, **repeats: DataFrame) -> DataFrame:
    """Apply several ``find_repeats`` results independently, in one pass over the texts.

    Returns ``doc_id`` and one struct column per keyword, with its ``removed`` spans and ``kept`` bytes.
    """
    texts = _prepare_texts(docs)
    remove_udf = arrow_udf(
        _remove_ranges, f"struct<removed: {_SPANS_TYPE}, kept: binary>"
    )
    for name, ranges in repeats.items():
        texts = lookup(
            texts, ranges.withColumnRenamed("ranges", f"{name}_ranges"), _TEXT_KEY
        )
    return texts.select(
        "doc_id",
        *(remove_udf("data", f"{name}_ranges").alias(name) for name in repeats),
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing truncated characters with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string"))


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    bucket_size: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``length`` UTF-8 bytes.

    Occurrences may overlap and may be in the same text, but never span two texts. They are detected
    on the original input. With ``keep_first``, the one with the smallest ``doc_id`` and offset is
    retained. No task holds more than ``bucket_size`` segments of one core.

    Returns one row per input row: ``doc_id``, the maximal ``removed`` byte spans, the ``kept``
    bytes, and their decoded ``text``, in which truncated characters become U+FFFD.

    Null text is treated as empty, long texts are read in full, and other columns are ignored. Null
    ids sort first. Duplicate rows count as repeats of each other; since they tie on position,
    ``keep_first`` treats each as it would a single row. Empty input returns no rows.
    """
    cleaned = apply_repeat_removals(
        docs, cut=find_repeats(docs, length, keep_first, bucket_size)
    )
    return cleaned.select("doc_id", "cut.*", decode_utf8("cut.kept").alias("text"))
