"""Chi-square divergence between the term distributions of sources in the same language.

The divergence of two groups is a sum over all terms, so the computation spans a group x group x term
grid. Each axis is partitioned into blocks, and each cell is handled by one task. Every (group block,
term block) slice is replicated to the cells that need it. Cells compute partial sums, which are then
aggregated along the term axis. No task loads a whole vocabulary, however large a source is.

Probabilities are fixed-point integers scaled by 1e9, so results do not depend on summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    row_number,
)

from doorstep.llm.staging import stage
from doorstep.llm.term_counts import GROUP_KEYS, count_terms, select_group_texts
from doorstep.operators.keyed import skew_aware_lookup

_CELL_KEY = ["lang", "low_block", "high_block", "term_block"]
_VALUES_SCHEMA = "lang string, source string, item string, value long"

# DuckDB reference query for the audit with default parameters, using the dense group-by-term table.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
of_lang AS (SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
of_group AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * coalesce(n + 1, 1) // sum(coalesce(n + 1, 1)) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN of_lang USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM of_group a JOIN of_group b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM of_group WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 200
"""


def _smoothed_probability_sql(count_sql: str, total_sql: str) -> str:
    """Build SQL for an add-one smoothed probability scaled by 1e9, plus one. The product can overflow a ``long``."""
    return f"1 + (1000000000 * cast({count_sql} + 1 AS decimal(20))) div greatest(1, {total_sql} + vocabulary)"


def _chi_square(p, q):
    return (p - q) ** 2 // q


def _compute_group_stats(
    docs: DataFrame, term_counts: DataFrame, block_groups: int, block_terms: int
) -> DataFrame:
    """Return the totals, block index and grid dimensions for each group, including groups with no terms."""
    zero_counts = select_group_texts(docs).select(
        *GROUP_KEYS, lit(0).alias("uses"), lit(False).alias("leading")
    )
    totals = (
        zero_counts.unionByName(term_counts.select(zero_counts.columns))
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("uses").alias("total"), count_if("leading").alias("led"))
    )
    lang_window = Window.partitionBy("lang")
    return totals.select(
        *GROUP_KEYS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("led").over(lang_window).alias("vocabulary"),
        floor(
            (row_number().over(lang_window.orderBy("source")) - 1) / block_groups
        ).alias("block"),
        ceil(count("*").over(lang_window) / block_groups).alias("blocks"),
    ).withColumn("term_blocks", expr(f"1 + vocabulary div {block_terms}"))


def _replicate_to_cells(term_probs: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Replicate each slice to the cells that need it. One cell covers both orderings of its two group blocks.

    Slices are sparse: they list only the terms a group uses. A null-term row holds its ``p`` for unseen terms.
    """
    term_rows = term_probs.selectExpr(
        *GROUP_KEYS,
        "block",
        "blocks",
        "pmod(xxhash64(term), term_blocks) AS term_block",
        "term",
        "p",
    )
    default_rows = group_stats.selectExpr(
        *GROUP_KEYS,
        "block",
        "blocks",
        "explode(sequence(0L, term_blocks - 1)) AS term_block",
        f"{_smoothed_probability_sql('0', 'total')} AS p",
        "vocabulary",
    )
    slices = term_rows.unionByName(default_rows, allowMissingColumns=True)
    return slices.withColumn(
        "facing", expr("explode(sequence(0L, blocks - 1))")
    ).selectExpr(
        "* EXCEPT (blocks, facing)",
        "least(block, facing) AS low_block",
        "greatest(block, facing) AS high_block",
    )


def _partial_divergences(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Compute one cell's contribution to the divergence of each of its group pairs.

    A term unseen in both groups contributes a constant. The first term block adds that baseline for the
    whole vocabulary, and each cell adds only the difference from it, so terms absent from a cell are skipped.
    """
    lang, low_block, high_block, term_block = (field.as_py() for field in key)
    group_rows = cell.filter(cell["term"].is_null())
    term_rows = cell.filter(cell["term"].is_valid())
    sources = group_rows["source"].combine_chunks()
    blocks = group_rows["block"].to_numpy()
    default_probs = group_rows["p"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(default_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["p"].to_numpy()

    pair_mask = (
        ~np.eye(len(group_rows), dtype=bool)
        if low_block == high_block
        else blocks[:, None] != blocks
    )
    sums = np.concatenate(
        [
            _chi_square(p, probs[row_mask]).sum(axis=1)
            for p, row_mask in zip(probs, pair_mask)
        ]
    )
    left_idx, right_idx = np.nonzero(pair_mask)
    num_baseline_terms = group_rows["vocabulary"][0].as_py() if term_block == 0 else 0
    values = sums + (num_baseline_terms - probs.shape[1]) * _chi_square(
        default_probs[left_idx], default_probs[right_idx]
    )
    columns = [
        pa.repeat(lang, len(values)),
        sources.take(left_idx),
        sources.take(right_idx),
        values,
    ]
    return pa.table(columns, [*GROUP_KEYS, "item", "value"])


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return df.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    block_groups: int = 32,
    block_terms: int = 8192,
) -> DataFrame:
    """Compare the term distribution of each (``lang``, ``source``) group with the rest of its language.

    A language's vocabulary is the terms found in at least ``min_docs`` of its documents. Each term contributes
    ``(p - q)^2 div q``, where ``p`` and ``q`` are its smoothed probabilities in the group and in the reference.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and its ``rank`` within the group and part:

    * ``pair``: one row per other source in the language, with the divergence summed over the vocabulary.
    * ``term``: the ``top_terms`` terms most overrepresented in the group relative to its language.

    Each task holds two blocks of ``block_groups`` groups by about ``block_terms`` terms.

    Null texts, languages and sources are treated as empty. Groups with no terms are still compared, and
    a language with an empty vocabulary has divergences of 0. Ties are broken by item in UTF-8 byte order.
    Duplicate rows count as separate documents, texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    if min(block_groups, block_terms) < 1:
        raise ValueError("block_groups and block_terms must be at least 1")
    term_counts = stage(count_terms(docs, min_docs))
    group_stats = stage(
        _compute_group_stats(docs, term_counts, block_groups, block_terms)
    )
    term_probs = skew_aware_lookup(
        term_counts, group_stats, GROUP_KEYS, "inner"
    ).withColumns(
        {
            "p": expr(_smoothed_probability_sql("uses", "total")),
            "q": expr(_smoothed_probability_sql("lang_uses", "lang_total")),
        }
    )
    partial_sums = (
        _replicate_to_cells(term_probs, group_stats)
        .groupBy(*_CELL_KEY)
        .applyInArrow(_partial_divergences, _VALUES_SCHEMA)
    )
    pairs = partial_sums.groupBy(*GROUP_KEYS, "item").agg(F.sum("value").alias("value"))
    overrepresented = term_probs.filter("p > q").selectExpr(
        *GROUP_KEYS, "string(term) AS item", "(p - q) * (p - q) div q AS value"
    )
    return _rank_values(pairs, "pair").unionByName(
        _rank_values(overrepresented, "term").filter(col("rank") <= top_terms)
    )
