"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent sampling would add variance to the total. Instead, pairs of undecided
documents randomly reallocate their expected word counts until one has all or none, preserving both
the sum and each inclusion probability. Rounding runs as a tree reduction, so a source of any size
is distributed: each leaf handles about 100 documents and passes its undecided one to its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from doorstep.llm.batches import offset_in_run, run_starts, mix64
from doorstep.llm.staging import map_groups, stage
from doorstep.operators.keyed import find_hot_keys, lookup, skew_aware_lookup
from doorstep.operators.sampling import number_rows

# Fixed-point scale for expected word counts, so that reallocating them is exact.
_PARTS = 1 << 20

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
        weight = lit(list(map(float, cycle)))[cycle_index]
        return (
            number_rows(sources, ["source"])
            .withColumn("weight", weight)
            .drop("position")
        )

    return add_weights


def allocate_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column that allocates ``scale`` times the total size by ``weight``.

    Targets are capped at ``max_copies`` times ``source_size``, and the excess is redistributed until
    no source exceeds its cap. If every source is capped, the mix is smaller than requested.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), None
    while True:
        is_capped = allocation >= cap
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return sources.withColumn("target", least(cap, allocation))
        allocation = (scale * total_size - capped_size) * weight / uncapped_weight
        prev_num_capped = num_capped


def pivotal_round(
    groups: np.ndarray,
    keys: np.ndarray,
    mass: np.ndarray,
    capacity: np.ndarray,
    level: int,
) -> np.ndarray:
    """Round all but one mass per group to 0 or ``capacity``, preserving sums and expected values.

    Each round pairs undecided rows that are adjacent in key order. The keys also seed the random
    draws, so the result is independent of row order.
    """
    mass, keys = mass.copy(), keys.view(np.uint64)
    active = np.lexsort((capacity, mass, keys, groups))
    round_id = level << 8
    while True:
        active = active[(mass[active] > 0) & (mass[active] < capacity[active])]
        offsets = offset_in_run(run_starts(groups[active]))
        pair_ends = np.flatnonzero(offsets % 2)
        if not len(pair_ends):
            return mass
        left = active[pair_ends - 1]
        right = active[pair_ends]
        pair_mass = mass[left] + mass[right]
        upper = np.minimum(capacity[left], pair_mass)
        lower = np.maximum(0, pair_mass - capacity[right])
        round_id += 1
        pair_id = offsets[pair_ends].astype(np.uint64) << 16 | np.uint64(round_id)
        uniform = mix64(mix64(keys[left] + pair_id) ^ keys[right]) / 2.0**64
        mass[left] = np.where(
            uniform * (upper - lower) < mass[left] - lower, upper, lower
        )
        mass[right] = pair_mass - mass[left]


def _round_within_nodes(rows: pa.RecordBatch, level: int) -> pa.RecordBatch:
    mass = pivotal_round(
        *(rows[name].to_numpy() for name in ("group", "key", "mass", "room")), level
    )
    mass_index = rows.schema.get_field_index("mass")
    return rows.set_column(mass_index, rows.schema.field(mass_index), pa.array(mass))


def _round_in_tree(rows: DataFrame, num_leaves: int, fan_in: int) -> DataFrame:
    """Round within each node and pass undecided rows up the tree until each source has at most one."""
    is_undecided = (col("mass") > 0) & (col("mass") < col("room"))
    decided_dfs = []
    while True:
        grouped = rows.withColumn("group", xxhash64(isnull("source"), "source", "node"))
        rows = map_groups(
            grouped,
            "group",
            partial(_round_within_nodes, level=len(decided_dfs)),
            grouped.schema,
        )
        if num_leaves <= 1:
            return reduce(DataFrame.unionByName, decided_dfs, rows)
        rows = stage(rows)
        decided_dfs.append(rows.filter(~is_undecided))
        rows = rows.filter(is_undecided).withColumn("node", expr(f"node div {fan_in}"))
        num_leaves = -(-num_leaves // fan_in)


def draw_copies(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    Targets come from ``allocate_targets``. Each source's last undecided document is rounded to the
    nearest whole copy, with ties broken by the seed, so a source misses its target by at most half a
    document. The result is deterministic for a given seed and input, regardless of partitioning.

    A null source is treated as a regular source. A null size counts as 0, and such a document gets
    only its source's guaranteed copies. Duplicate rows and rows with null ids are separate documents.
    Other columns are passed through unless an added column replaces them. Empty input gives
    empty output.
    """
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("scale must be at least 0, max_copies 1 and fan_in 2")
    rows = docs.select(
        struct("*").alias("doc"),
        col("source").alias("source"),
        coalesce(col("size").cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", "size").alias("key"),
    )
    sources = stage(
        rows.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
    )
    targets = allocate_targets(weigh(sources), scale, max_copies)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    fractions = lookup(
        rows, targets, ["source"], "inner", find_hot_keys(rows, source=targets), "key"
    ).select(
        "doc",
        "source",
        "source_size",
        "target",
        "key",
        pmod("key", "leaves").alias("node"),
        floor(rate).alias("certain"),
        F.round(rate % 1 * col("size") * _PARTS).cast("long").alias("mass"),
        (col("size") * _PARTS).alias("room"),
    )
    rounded = _round_in_tree(
        fractions, sources.agg(F.max("leaves")).first()[0] or 1, fan_in
    )
    added_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": expr(
            "int(certain) + int(2 * mass + IF(mass > 0, xxhash64(key, source) & 1, 0) > room)"
        ),
    }
    passthrough_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return rounded.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in added_columns.items()),
    )


def _sample_by_id(
    rows: DataFrame, sample_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``row`` selected by ``sample_fn``, with its number of ``copies``.

    Sampling runs on ids, sources and sizes only, and the results are joined back on ``doc_id``. That
    join key is ambiguous for duplicate ids, so only those rows carry their full payload through the tree.
    """
    duplicate_ids = stage(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    full_rows = (
        rows.limit(0)
        if duplicate_ids.isEmpty()
        else skew_aware_lookup(rows, duplicate_ids, ["doc_id"], "left_semi")
    )
    narrow_rows = skew_aware_lookup(
        rows.drop("row"), duplicate_ids, ["doc_id"], "left_anti"
    )
    with_copies = sample_fn(
        stage(full_rows.unionByName(narrow_rows, allowMissingColumns=True))
    )
    sampled = stage(with_copies.filter("copies > 0").select("doc_id", "copies", "row"))
    copy_counts = sampled.filter("row IS NULL").drop("row")
    joined = skew_aware_lookup(
        rows.select("doc_id", "row"), copy_counts, ["doc_id"], "inner"
    )
    return joined.unionByName(sampled.filter("row IS NOT NULL"))


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus with ``draw_copies``, using word count as size, and return one row per copy.

    Copies are numbered from 1 in ``copy_no``, which replaces any column of that name. Text is not
    shuffled if the copy counts are small enough to broadcast; otherwise it is shuffled once.
    """
    sized = docs.select(
        struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    sampled = _sample_by_id(
        sized,
        partial(
            draw_copies, weigh=weigh, scale=scale, max_copies=max_copies, seed=seed
        ),
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "copy_no"
    ]
    return sampled.select(
        *passthrough_columns, explode(sequence(lit(1), "copies")).alias("copy_no")
    )
