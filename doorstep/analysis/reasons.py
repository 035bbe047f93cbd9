"""Analyze failure reasons under the catch-all code: fuzzy-match known phrases and cluster new ones."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from doorstep.functions.text import normalize_text
from doorstep.model.features import match_phrases
from doorstep.operators.components import connected_components
from doorstep.operators.distinct import DistinctMeasure, aggregate_distinct
from doorstep.operators.keyed import keep_first, lookup, skew_aware_lookup
from doorstep.operators.sampling import number_rows
from doorstep.rules import OTHER_REASON_CODE
from doorstep.runtime.scratch import materialize
from doorstep.runtime.session import SHUFFLE_PARTITIONS

MAX_EDIT_DISTANCE = 3

# Texts are compared as sets of five-character shingles. Each LSH band sorts them by a different
# sample of MinHash values, the first two of which form the bucket key.
_SHINGLE_LENGTH = 5
_NUM_MINHASHES = 128
_NUM_BANDS = 32
_BAND_DEPTH = 12
_NEIGHBOURS = 2
# Bits kept from each of a band's remaining MinHash values to pack them into one 64-bit sort key.
_PATH_BITS = 64 // (_BAND_DEPTH - 2)

# Target block size when comparing texts that share a shingle.
_BLOCK_TEXTS = 512
# Each shingle sets one bit in this bitmap sketch. Texts above the shingle limit would saturate it.
_SKETCH_COLUMNS = tuple(f"sketch_{n}" for n in range(4))
_SHORT_TEXT_MAX_SHINGLES = 160
# Number of distinct shingles per matrix multiplication when counting overlaps.
_MATRIX_PIECES = 8192
# Filters lower the similarity threshold by this much so that rounding cannot drop a borderline pair.
_EPSILON = 1e-9


def _find_unknown_reasons(cleaned: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Return the distinct (``clean_reason``, ``waypoint_id``) pairs whose reason matches no known phrase."""
    matched = match_phrases(cleaned.filter("reason IS NOT NULL"), reason_codes)
    return (
        matched.filter("reason_code IS NULL")
        .select("clean_reason", "waypoint_id")
        .distinct()
    )


def _find_nearest_phrases(
    unknown_reasons: DataFrame, reason_codes: DataFrame, max_distance: int
) -> DataFrame:
    texts = materialize(
        unknown_reasons.groupBy("clean_reason")
        .agg(F.count("*").alias("attempts"))
        .withColumn("folded", normalize_text("clean_reason"))
    )
    # Each edit changes the length by at most one, so only phrases of similar length can match.
    lengths_expr = (
        f"sequence(length(phrase) - {max_distance}, length(phrase) + {max_distance})"
    )
    phrases = reason_codes.withColumn("phrase", normalize_text("phrase")).selectExpr(
        "reason_code AS suggested_code", "phrase", f"explode({lengths_expr}) AS length"
    )
    matches = (
        texts.join(phrases, length("folded") == col("length"))
        .selectExpr(
            "clean_reason", "suggested_code", "levenshtein(folded, phrase) AS distance"
        )
        .filter(col("distance") <= max_distance)
    )
    best_matches = keep_first(matches, ["clean_reason"], ["distance", "suggested_code"])
    return lookup(texts, best_matches, ["clean_reason"])


def match_unknown_reasons(
    cleaned: DataFrame, reason_codes: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each unknown reason with its attempt count and nearest known phrase within ``max_distance``, if any.

    Case and Unicode composition do not count toward the edit ``distance``.
    """
    unknown_reasons = _find_unknown_reasons(cleaned, reason_codes)
    return _find_nearest_phrases(unknown_reasons, reason_codes, max_distance).drop(
        "folded"
    )


def _pieces(words: str) -> Column:
    """Return the distinct shingles of a text. A text shorter than the shingle length is a single shingle."""
    shingles_expr = f"array_distinct(regexp_extract_all({words}, '(?=(.{{{_SHINGLE_LENGTH}}})).', 1))"
    return expr(
        f"IF(length({words}) < {_SHINGLE_LENGTH}, array({words}), {shingles_expr})"
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the (``text_id``, ``other_id``) pairs whose Jaccard similarity is at least ``min_similarity``.

    Shingles are many times larger than their text, so they are computed only after the joins.
    """
    text_lookup = texts.select("text_id", "words", "size")
    pairs = lookup(pairs, text_lookup, ["text_id"], "inner")
    pairs = lookup(
        pairs,
        text_lookup.toDF("other_id", "other_words", "other_size"),
        ["other_id"],
        "inner",
    )
    overlap = F.size(array_intersect(_pieces("words"), _pieces("other_words")))
    is_similar = exists(
        array(overlap),
        lambda count: count >= min_similarity * (expr("size + other_size") - count),
    )
    return pairs.filter(is_similar).select("text_id", "other_id")


def _neighbour_pairs(texts: DataFrame) -> DataFrame:
    """Generate MinHash LSH candidate pairs (``text_id``, ``other_id``) that link most variants of a text.

    Sorting a bucket by the band's remaining MinHash values is equivalent to splitting it recursively.
    Each text is paired with the next few in its bucket, which share the longest signature prefix. This
    keeps the work linear and still pairs variants when a common text prefix skews most rows into one bucket.
    """

    def pair_adjacent_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            ids = batch["text_id"].to_numpy()
            for offset in range(1, _NEIGHBOURS + 1):
                indices = np.flatnonzero(buckets[offset:] == buckets[:-offset])
                yield pa.record_batch(
                    list(np.sort([ids[indices], ids[indices + offset]], axis=0)),
                    ["text_id", "other_id"],
                )

    signature_expr = f"transform(sequence(1, {_NUM_MINHASHES}), n -> array_min(transform(pieces, piece -> hash(n, piece))))"
    pack_bits_expr = (
        f"shiftleft(path, {_PATH_BITS}) | (minima[n] & {(1 << _PATH_BITS) - 1})"
    )
    rng = Random(0)
    band_hash_indices = lit(
        [rng.sample(range(_NUM_MINHASHES), _BAND_DEPTH) for _ in range(_NUM_BANDS)]
    )
    return (
        materialize(texts.selectExpr("text_id", f"{signature_expr} AS minima"))
        .select("*", posexplode(band_hash_indices).alias("band", "choice"))
        .selectExpr(
            "hash(band, minima[choice[0]], minima[choice[1]]) AS bucket",
            f"aggregate(slice(choice, 3, {_BAND_DEPTH}), 0L, (path, n) -> {pack_bits_expr}) AS path",
            "text_id",
        )
        .repartitionByRange("bucket", "path", "text_id")
        .sortWithinPartitions("bucket", "path", "text_id")
        .mapInArrow(pair_adjacent_rows, "text_id bigint, other_id bigint")
        .distinct()
    )


def _min_overlap_ratio(min_similarity: float) -> float:
    """Return the minimum shingle overlap of two similar texts, as a fraction of their combined size."""
    return (min_similarity - _EPSILON) / (1 + min_similarity - _EPSILON)


def _prefix_blocking_keys(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Generate blocking keys (``meeting``) for pairs of short texts using prefix filtering.

    A text gets a key for each shingle that could be the rarest one it shares with a similar text.
    ``rest`` counts that shingle and the text's more frequent ones, an upper bound on the overlap.
    ``as_shorter`` and ``as_longer`` indicate which side of a pair the text can be on.
    """
    short_texts = texts.filter(col("size") <= _SHORT_TEXT_MAX_SHINGLES)
    shingles = short_texts.selectExpr("text_id", "explode(pieces) AS piece").withColumn(
        "piece", xxhash64("piece")
    )
    shingle_counts = materialize(shingles.groupBy("piece").count().filter("count > 1"))
    sketch_exprs = (
        expr(
            f"bit_or(IF(pmod(piece >> 6, {len(_SKETCH_COLUMNS)}) = {i}, shiftleft(1L, int(piece & 63)), 0L)) AS {name}"
        )
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    return (
        skew_aware_lookup(shingles, shingle_counts, ["piece"], "inner")
        .repartition("text_id")
        .groupBy("text_id")
        .agg(
            sort_array(collect_list(struct("count", "piece")), asc=False).alias(
                "commonest"
            ),
            *sketch_exprs,
        )
        .join(short_texts.select("text_id", "component", "size"), "text_id")
        .selectExpr(
            "text_id",
            "component",
            "size",
            *_SKETCH_COLUMNS,
            "posexplode(commonest.piece) AS (rest, meeting)",
        )
        .withColumn("rest", col("rest") + 1)
        .filter(col("rest") >= (min_similarity - _EPSILON) * col("size"))
        .withColumn(
            "as_shorter",
            col("rest") >= 2 * _min_overlap_ratio(min_similarity) * col("size"),
        )
        .withColumn("as_longer", lit(True))
    )


def _length_blocking_keys(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Generate blocking keys for pairs with a long text, with the same columns as ``_prefix_blocking_keys``.

    Each pair is compared once, in the size bucket of the longer text. Long texts share many rare
    shingles by chance, so prefix filtering would compare them again for each one.
    """

    def get_size_bucket(size: Column) -> Column:
        return floor(log2(size))

    size = col("size")
    max_match_size = size / min_similarity + 1
    size_buckets = sequence(
        get_size_bucket(greatest(size, lit(_SHORT_TEXT_MAX_SHINGLES))),
        get_size_bucket(max_match_size),
    )
    return (
        texts.filter(max_match_size > greatest(size, lit(_SHORT_TEXT_MAX_SHINGLES)))
        .select("text_id", "component", "size", explode(size_buckets).alias("meeting"))
        .withColumns(
            {
                "rest": size,
                "as_shorter": lit(True),
                **dict.fromkeys(_SKETCH_COLUMNS, lit(0)),
            }
        )
        .withColumn(
            "as_longer",
            (size > _SHORT_TEXT_MAX_SHINGLES)
            & (col("meeting") == get_size_bucket(size)),
        )
    )


def _find_oversized_blocks(blocking_keys: DataFrame) -> DataFrame:
    """Count ``shorter`` and ``longer`` texts per oversized block, overall and in its largest (``main``) component."""
    sides = ("shorter", "longer")
    component_counts = blocking_keys.groupBy("meeting", "component").agg(
        *(count_if(f"as_{side}").alias(side) for side in sides)
    )
    largest_component = expr("max(struct(longer, shorter, component)) AS main")
    block_counts = component_counts.groupBy("meeting").agg(
        largest_component, *(F.sum(side).alias(side) for side in sides)
    )
    return block_counts.filter(greatest(*sides) > _BLOCK_TEXTS)


def _build_candidate_cells(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Assign texts to bounded-size cells so that any similar pair with different ``component`` shares a cell.

    Positional filtering requires enough more frequent shingles in both texts after the rarest shared one
    (Xiao et al., 2008). Oversized blocks are split into a grid, skipping pairs within the largest component.
    A text is kept in a ``cell`` only if it has a candidate match there. The Hamming distance between two
    sketches is a lower bound on their unshared shingles, so pruning on it causes no false negatives.
    """
    overlap_ratio = _min_overlap_ratio(min_similarity)
    blocking_keys = materialize(
        _prefix_blocking_keys(texts, min_similarity).unionByName(
            _length_blocking_keys(texts, min_similarity)
        )
    )
    keys_with_counts = skew_aware_lookup(
        blocking_keys, materialize(_find_oversized_blocks(blocking_keys)), ["meeting"]
    )
    shorter_texts = keys_with_counts.filter("as_shorter").selectExpr(
        "*", "component <=> main.component AS of_main"
    )
    target_groups_expr = "explode(IF(component != main.component, array(false, true), array(false))) AS of_main"
    longer_texts = keys_with_counts.filter("as_longer").selectExpr(
        "*", target_groups_expr
    )
    axis_counts = {
        "x": "IF(of_main, main.shorter, shorter - main.shorter)",
        "y": "longer - IF(of_main, main.longer, 0)",
    }
    grid_dims = {
        f"{axis}_blocks": expr(f"coalesce(ceil(({count_expr}) / {_BLOCK_TEXTS}), 1)")
        for axis, count_expr in axis_counts.items()
    }

    # Comparisons are expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def assign_cells(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        replicated = (
            df.withColumns(grid_dims)
            .filter("x_blocks > 0 AND y_blocks > 0")
            .selectExpr(
                "*",
                f"pmod(xxhash64(text_id), {hash_axis}_blocks) AS {hash_axis}",
                f"explode(sequence(0L, {replicate_axis}_blocks - 1)) AS {replicate_axis}",
            )
        )
        cell_id = xxhash64("meeting", "of_main", "x", "y").alias("cell")
        return replicated.select(
            cell_id, "text_id", "component", "size", "rest", *_SKETCH_COLUMNS
        ).repartition(num_partitions, "cell")

    left = assign_cells(shorter_texts, "x", "y").alias("one")
    right = assign_cells(longer_texts, "y", "x").alias("other")
    is_candidate = expr("one.cell = other.cell AND one.component != other.component")
    is_ordered = expr(
        "one.size < other.size OR (one.size = other.size AND one.text_id < other.text_id)"
    )
    combined_size = expr("one.size + other.size")
    hamming_distance = expr(
        " + ".join(f"bit_count(one.{name} ^ other.{name})" for name in _SKETCH_COLUMNS)
    )
    within_bounds = (
        least("one.rest", "other.rest") >= overlap_ratio * combined_size
    ) & (hamming_distance <= (1 - 2 * overlap_ratio) * combined_size)
    join_condition = is_candidate & within_bounds & is_ordered
    return (
        left.join(right.hint("merge"), join_condition, "left_semi")
        .withColumn("is_shorter", lit(True))
        .unionByName(
            right.join(left.hint("merge"), join_condition, "left_semi").withColumn(
                "is_shorter", lit(False)
            )
        )
        .drop(*_SKETCH_COLUMNS)
    )


def _build_star_edges(
    cells: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Build an edge from each component to the smallest component id reachable via similar texts in its cell.

    Texts are compared within each cell, which emits fewer edges than it has texts instead of every matching pair.
    """

    def encode_shingles(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and dictionary-encoded id of every shingle in ``strings``."""
        padded = [words.ljust(_SHINGLE_LENGTH, "\0") for words in strings]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32),
            [len(words) - _SHINGLE_LENGTH + 1 for words in padded],
        )
        starts = np.arange(len(text_indices)) + (_SHINGLE_LENGTH - 1) * text_indices
        shingle_ids = code_points[starts]
        for offset in range(1, _SHINGLE_LENGTH):
            prefixes = pa.array(
                shingle_ids.astype(np.int64) << 32 | code_points[offset:][starts]
            )
            shingle_ids = prefixes.dictionary_encode().indices.to_numpy()
        return text_indices, shingle_ids

    def count_overlaps(strings: list[str], is_shorter: np.ndarray) -> np.ndarray:
        """Return a matrix of shared shingle counts between each shorter text and each longer text."""
        text_indices, shingle_ids = encode_shingles(strings)
        seen_by_side = np.zeros((2, shingle_ids.max() + 1), bool)
        seen_by_side[is_shorter.astype(np.int8)[text_indices], shingle_ids] = True
        on_both_sides = seen_by_side.all(axis=0)
        column_indices = np.where(
            on_both_sides, np.cumsum(on_both_sides, dtype=np.int32) - 1, -1
        )[shingle_ids]
        overlaps = np.zeros((is_shorter.sum(), (~is_shorter).sum()))
        num_columns = on_both_sides.sum()
        for chunk_start in range(0, num_columns, _MATRIX_PIECES):
            incidence = np.zeros(
                (len(strings), min(_MATRIX_PIECES, num_columns - chunk_start)),
                np.float32,
            )
            in_chunk = (column_indices >= chunk_start) & (
                column_indices < chunk_start + _MATRIX_PIECES
            )
            incidence[
                text_indices[in_chunk], column_indices[in_chunk] - chunk_start
            ] = 1
            overlaps += incidence[is_shorter] @ incidence[~is_shorter].T
        return overlaps

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        component_ids, component_indices = np.unique(
            cell["component"].to_pylist(), return_inverse=True
        )
        sizes, is_shorter = (cell[name].to_numpy() for name in ("size", "is_shorter"))
        overlaps = count_overlaps(cell["words"].to_pylist(), is_shorter)
        is_similar = overlaps >= min_similarity * (
            sizes[is_shorter, None] + sizes[~is_shorter] - overlaps
        )
        left_components = component_indices[is_shorter]
        right_components = component_indices[~is_shorter]
        roots = np.arange(len(component_ids))
        for i in np.flatnonzero(is_similar.any(axis=1)):
            matched_roots = roots[
                np.append(right_components[is_similar[i]], left_components[i])
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        return pa.table(
            {"text_id": component_ids, "other_id": component_ids[roots]}
        ).filter(component_ids != component_ids[roots])

    cell_texts = lookup(cells, texts.select("text_id", "words"), ["text_id"], "inner")
    num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    id_type = texts.schema["text_id"].dataType.simpleString()
    return (
        cell_texts.repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(build_cell_edges, f"text_id {id_type}, other_id {id_type}")
    )


def _cluster_texts(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``component``, the smallest ``text_id`` in each text's connected component of the similarity graph."""

    def assign_components(components: DataFrame) -> DataFrame:
        joined = lookup(texts, components.toDF("text_id", "component"), ["text_id"])
        return joined.withColumn("component", coalesce("component", "text_id"))

    lsh_components = connected_components(
        _filter_similar_pairs(_neighbour_pairs(texts), texts, min_similarity),
        "text_id",
        "other_id",
    )
    missed_edges = _build_star_edges(
        _build_candidate_cells(assign_components(lsh_components), min_similarity),
        texts,
        min_similarity,
    )
    return assign_components(
        connected_components(missed_edges.union(lsh_components), "text_id", "other_id")
    )


def discover_reason_groups(
    cleaned: DataFrame, reason_codes: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster reasons with no exact or fuzzy match to a known phrase, and propose a code for each group.

    Returns one row per text. Similar texts are grouped transitively, ignoring case, Unicode
    composition and punctuation. Each group is named after its most frequent text, and the
    groups with the most attempts get the lowest unused codes. No similar pair is missed.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be positive")
    unknown_reasons = materialize(_find_unknown_reasons(cleaned, reason_codes))
    words = (
        r"concat(' ', trim(regexp_replace(folded, r'[^\p{L}\p{M}\p{N}]+', ' ')), ' ')"
    )
    texts = materialize(
        _find_nearest_phrases(unknown_reasons, reason_codes, MAX_EDIT_DISTANCE)
        .filter("suggested_code IS NULL")
        .withColumn("words", expr(words))
        .select(
            "clean_reason",
            "attempts",
            "words",
            monotonically_increasing_id().alias("text_id"),
        )
        .withColumn("pieces", _pieces("words"))
        .withColumn("size", F.size("pieces"))
    )
    clustered = _cluster_texts(texts, min_similarity)
    members = materialize(
        clustered.selectExpr("clean_reason", "attempts", "component AS group_id")
    )

    group_sizes = aggregate_distinct(
        skew_aware_lookup(unknown_reasons, members, ["clean_reason"], "inner"),
        ["group_id"],
        {
            "group_texts": DistinctMeasure("clean_reason"),
            "group_attempts": DistinctMeasure("waypoint_id"),
        },
    )
    group_phrases = members.groupBy("group_id").agg(
        expr("min_by(clean_reason, struct(-attempts, clean_reason)) AS proposed_phrase")
    )
    groups = group_sizes.join(group_phrases, "group_id").withColumn(
        "rarity", -col("group_attempts")
    )
    max_code = reason_codes.selectExpr(
        f"greatest(max(reason_code), {OTHER_REASON_CODE})"
    ).scalar()
    ranked_groups = number_rows(groups, ["rarity", "proposed_phrase"])
    return skew_aware_lookup(members, ranked_groups, ["group_id"], "inner").select(
        "clean_reason",
        "attempts",
        (col("position") + max_code).alias("proposed_code"),
        "proposed_phrase",
        "group_texts",
        "group_attempts",
    )
