"""Near-duplicate clustering with MinHash LSH, with every edge verified on the full shingle sets.

No step materializes all pairs in a group. Comparisons run inside *cells* of bounded size, and each
cell emits only a star graph for each component it finds.

1. Deduplicate texts with identical shingle sets to one representative.
2. Form candidate groups from representatives that share an LSH band and have similar signatures.
3. If a group fits in one cell, compare its full shingle sets there.
4. Partition larger groups into blocks, replicating the most central members (*landmarks*) to each.
   This links most true duplicates in linear time.
5. Find any remaining edges between a group's components exactly, using prefix filtering.

Candidate groups and final clusters are connected components; see ``stars``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    first,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.batches import run_slices, map_texts
from doorstep.llm.minhash import (
    SimilarityConfig,
    MinHashSketcher,
    agreeing_signatures,
    label_components,
    shingle_set,
    similar_sets,
)
from doorstep.llm.staging import map_groups, stage
from doorstep.llm.stars import connected_components
from doorstep.operators.keyed import find_hot_keys, lookup, skew_aware_lookup
from doorstep.runtime.session import SHUFFLE_PARTITIONS

# Cell capacity in slots. A slot holds one signature or ``_SHINGLES_PER_SLOT`` shingles.
CELL_SIZE = 512
_SHINGLES_PER_SLOT = 512
_NUM_LANDMARKS = 8
_MAX_SALTS = 4096


def _build_cell_edges(
    rows: pa.RecordBatch, compare: Callable[[list[bytes]], np.ndarray]
) -> pa.RecordBatch:
    rows = rows.sort_by(
        [("cell", "ascending"), ("is_landmark", "descending"), ("node", "ascending")]
    )
    ids = rows["node"].to_numpy()
    roots = ids.copy()
    for cell in run_slices(rows["cell"].to_numpy()):
        roots[cell] = ids[cell][
            label_components(compare(rows["value"][cell].to_pylist()))
        ]
    return pa.record_batch([ids, roots], ["node", "other"]).filter(ids != roots)


def _build_edges(
    rows: DataFrame, value: str, compare: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Link each ``node`` to the smallest reachable landmark in its ``cell``, or else the smallest reachable node."""
    is_landmark = col("is_landmark") if "is_landmark" in rows.columns else lit(False)
    cells = rows.select(
        "cell", "node", is_landmark.alias("is_landmark"), col(value).alias("value")
    )
    return map_groups(
        cells,
        "cell",
        partial(_build_cell_edges, compare=compare),
        "node long, other long",
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join staged rows on a bucket, group or shingle key, salting hot keys by ``node``."""
    return lookup(
        rows,
        lookup_df,
        [join_key],
        how,
        find_hot_keys(rows, **{join_key: lookup_df}),
        spread_by="node",
    )


def _with_component(
    rows: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    joined = lookup(
        rows, components.withColumnRenamed("component", output_col), ["node"]
    )
    return joined.withColumn(output_col, coalesce(output_col, "node"))


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Return (``node``, ``group``, ``centrality``) for nodes that may have a near duplicate."""
    banded = nodes.select("node", explode("buckets").alias("cell"))
    buckets = banded.groupBy("cell").agg(
        count("*").alias("members"), F.min("node").alias("other")
    )
    members = stage(_salted_join(banded, buckets.filter("members > 1"), "cell"))

    # Skip the signature check for oversized buckets: this can only enlarge a candidate group.
    is_oversized = col("members") > max(2, cell_size // 4)
    signatures = members.filter(~is_oversized).join(
        nodes.select("node", "signature"), "node"
    )
    verified = _build_edges(
        signatures,
        "signature",
        partial(agreeing_signatures, least=similarity.least_agreement()),
    )
    edges = verified.unionByName(members.filter(is_oversized).select("node", "other"))

    grouped = connected_components(edges).selectExpr(
        "explode(array(node, component)) AS node", "component"
    )
    return (
        grouped.unionByName(members.select("node", "members"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("component").alias("group"), F.sum("members").alias("centrality"))
        .filter("group IS NOT NULL")
    )


def _with_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each candidate's shingle set and the number of cell slots it occupies."""

    def encode_shingles(texts: list[bytes]) -> list[bytes]:
        return [shingle_set(text, similarity.shingle_words).tobytes() for text in texts]

    texts = docs.select(col("doc_id").cast("long").alias("node"), "text").join(
        stage(candidates), "node"
    )
    shingle_sets = (
        texts.withColumn(
            "shingles", map_texts("text", lambda: encode_shingles, "binary")
        )
        .drop("text")
        .distinct()
    )
    sized = shingle_sets.selectExpr(
        "*", "length(shingles) div 8 AS size", "xxhash64(shingles) AS set_hash"
    )
    return stage(
        sized.withColumn("places", ceil(col("size") / _SHINGLES_PER_SLOT))
    ).filter("size > 0")


def _blocks(shingle_sets: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each group a ``cell``, partitioning large groups into several with landmarks replicated to each."""
    partitioned = _salted_join(shingle_sets, large_groups, "group", "left").selectExpr(
        "node",
        "shingles",
        "group",
        "pmod(xxhash64(node), coalesce(blocks, 1)) AS block",
        "false AS is_landmark",
    )
    landmarks = (
        _salted_join(shingle_sets, large_groups, "group")
        .groupBy("group", "blocks", pmod(F.hash("node"), lit(_NUM_LANDMARKS)))
        .agg(
            max_by(struct("node", "shingles"), struct("centrality", "node")).alias(
                "landmark"
            )
        )
        .selectExpr(
            "landmark.*",
            "group",
            "explode(sequence(0L, blocks - 1)) AS block",
            "true AS is_landmark",
        )
    )
    return partitioned.unionByName(landmarks).withColumn(
        "cell", xxhash64("group", "block")
    )


def _cross_component_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the (set, ``shingle``) rows that could still link different components.

    Uses prefix and positional filtering (Xiao et al., 2008). With shingles sorted rarest first, the
    first one shared by two near duplicates must be followed by enough others in both sets. So only
    prefix shingles matter, and only if the smallest set with that shingle in its prefix could match.
    """

    def decode_shingles(encoded_sets: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(shingles, np.int64) for shingles in encoded_sets]

    set_columns = ["node", "set_hash", "size", "places", "component"]
    shingles = map_texts("shingles", lambda: decode_shingles, "array<long>")
    exploded = stage(
        shingle_sets.select(*set_columns, explode_outer(shingles).alias("shingle"))
    )
    ranked = (
        _salted_join(exploded, exploded.groupBy("shingle").count(), "shingle")
        .groupBy(*set_columns)
        .agg(sort_array(collect_set(struct("count", "shingle"))).alias("rarest"))
    )
    prefix_expr = f"slice(rarest.shingle, 1, int(size * {100 - percent} div 100) + 1)"
    prefixes = stage(
        ranked.selectExpr(
            *set_columns, f"posexplode({prefix_expr}) AS (passed, shingle)"
        )
    )

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    can_match = f"(size - passed) * {100 + percent} >= (size + smallest) * {percent}"
    return (
        _salted_join(prefixes, shingle_stats.filter("is_mixed"), "shingle")
        .filter(can_match)
        .select(*set_columns, "shingle")
    )


def _build_candidate_cells(prefixes: DataFrame, cell_size: int) -> DataFrame:
    """Assign cells so that any two sets from different components with a common prefix shingle are compared.

    Each shingle's sets are split into its largest (``main``) component and the rest. Both sides are
    hash-partitioned into blocks, and each non-main block is paired with every block. Shingles that
    occur in exactly the same sets are deduplicated.
    """
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.sum("places").alias("places"),
        bit_xor(xxhash64("node", "set_hash")).alias("roll"),
    )
    block_counts = (
        component_stats.groupBy("shingle")
        .agg(
            F.max(struct("places", "component")).alias("main"),
            F.sum("places").alias("total"),
            bit_xor("roll").alias("roll"),
        )
        .filter("total > main.places")
        .groupBy("roll", "main", "total")
        .agg(F.min("shingle").alias("shingle"))
        .selectExpr(
            "shingle",
            "main.component AS main",
            f"ceil((total - main.places) / {cell_size}) AS stray_blocks",
            f"IF(total <= {cell_size}, 0, ceil(main.places / {cell_size})) AS main_blocks",
        )
    )
    partitioned = _salted_join(prefixes, block_counts, "shingle").selectExpr(
        "*",
        "IF(component = main AND main_blocks > 0, stray_blocks + pmod(xxhash64(node), main_blocks),"
        " pmod(xxhash64(node), stray_blocks)) AS block",
    )
    block_pairs = partitioned.selectExpr(
        "*",
        "explode(sequence(0L, stray_blocks + IF(block < stray_blocks, main_blocks, 0) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "node",
        "set_hash",
        "xxhash64(shingle, least(block, partner), greatest(block, partner)) AS cell",
    )


def _build_verified_edges(
    shingle_sets: DataFrame, percent: int, cell_size: int
) -> DataFrame:
    """Build edges that give the same components as an all-pairs comparison within each candidate group."""
    verify = partial(
        _build_edges, value="shingles", compare=partial(similar_sets, percent=percent)
    )
    num_blocks = expr(
        f"least(ceil(sum(places) / {cell_size}), count(*) div 2) AS blocks"
    )
    large_groups = stage(
        shingle_sets.groupBy("group").agg(num_blocks).filter("blocks > 1")
    )
    if not large_groups.count():
        return verify(shingle_sets.withColumnRenamed("group", "cell"))

    # Sets with the same root are connected, which is enough for pruning without computing full components.
    edges = stage(verify(_blocks(shingle_sets, large_groups)))
    roots = edges.groupBy("node").agg(F.min("other").alias("component"))
    large_group_sets = _salted_join(shingle_sets, large_groups, "group", "left_semi")
    prefixes = stage(
        _cross_component_prefixes(
            _with_component(large_group_sets, roots, "component"), percent
        )
    )
    cells = _build_candidate_cells(prefixes, cell_size).join(
        large_group_sets.select("node", "set_hash", "shingles"), ["node", "set_hash"]
    )
    return edges.unionByName(verify(cells))


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component of near duplicates,
    including its own. ``cell_size`` bounds task memory and does not affect the result.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null id
    also match nothing and get a null component. Rows that share an id are treated as one document
    with the edges of all their texts. Other columns are ignored. Empty input gives empty output.
    """
    sketch = map_texts(
        "text", partial(MinHashSketcher, similarity), MinHashSketcher.RETURNS
    )
    sketches = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sketch.alias("sketch")
    )
    sketches = stage(sketches.select("doc_id", "sketch.*"))

    # Salt identical sets to avoid skew when joining them to their representative.
    num_salts = min(int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS)), _MAX_SALTS)
    salt = pmod(F.hash("doc_id"), lit(num_salts))
    valid_sketches = sketches.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).withColumn("salt", salt)
    nodes = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            first("buckets").alias("buckets"),
            first("signature").alias("signature"),
            when(count("*") > 1, collect_set("salt")).alias("salts"),
        )
    )
    shingle_sets = _with_shingle_sets(
        docs, _find_candidates(nodes, similarity, cell_size), similarity
    )
    near_edges = _build_verified_edges(shingle_sets, similarity.percent, cell_size)
    representatives = nodes.select("digest", "node", explode("salts").alias("salt"))
    exact_edges = valid_sketches.selectExpr("doc_id AS other", "digest", "salt").join(
        representatives, ["digest", "salt"]
    )
    components = connected_components(
        near_edges.unionByName(exact_edges.select("node", "other"))
    )
    rows = sketches.selectExpr("doc_id", "doc_id AS node", "n_shingles")
    return _with_component(rows, components, "component_id").drop("node")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each cluster from ``near_duplicate_classes``.

    Retained rows are unchanged. Rows with the same id and text are reduced to one; text is compared
    only for duplicate ids.
    """
    id_stats = (
        near_duplicate_classes(docs, similarity)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id != component_id) IS TRUE AS is_later"),
            count("*").alias("rows"),
        )
    )
    affected_ids = stage(id_stats.filter("is_later OR rows > 1"))
    rows = docs.select(struct("*").alias("row"), "doc_id")
    duplicate_ids = affected_ids.filter("NOT is_later")
    unique_rows = skew_aware_lookup(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_id_rows = skew_aware_lookup(
        rows, stage(duplicate_ids.select("doc_id")), ["doc_id"], "left_semi"
    ).select("row.*")
    return unique_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))
