"""Queries that run each operator with production settings on its full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, crc32, sort_array

from doorstep.llm.boosting import Forest
from doorstep.llm.decontamination import find_leaks
from doorstep.llm.divergence import audit_sources
from doorstep.llm.extraction import extract_main_text
from doorstep.llm.language import identify_languages, train_languages
from doorstep.llm.line_dedup import LineDedupRule, drop_repeated_lines
from doorstep.llm.mixing import draw_copies, cyclic_weights, word_count
from doorstep.llm.near_duplicates import near_duplicate_classes
from doorstep.llm.quality import score_quality, train_quality_model
from doorstep.llm.repeats import decode_utf8, apply_repeat_removals, find_repeats
from doorstep.llm.search import quantize, top_k_inner_product
from doorstep.llm.secret_scan import ENTROPY_KIND, SecretRules, scan_secrets
from doorstep.llm.staging import stage
from doorstep.llm.tokens import count_tokens
from doorstep.operators.keyed import lookup

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Fifty three-letter words, including spaces.
PASSAGE_BYTES = 200

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2

BOILERPLATE_RULE = LineDedupRule(min_docs=10, keep_first=False)

# Brute-force DuckDB reference implementations of ``nearest_vectors`` and ``near_duplicates``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 10
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(1, n - 4)
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def quality_forest(spark: SparkSession, docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier, holding out a third of the labels."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, along with the id of the nearest page it was compared with."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_shared_lines",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all occurrences of duplicate 400-byte substrings.

    Many 50-word passages are shorter than that, and training data should keep one copy of each, so
    ``text`` is deduplicated at ``PASSAGE_BYTES`` instead, keeping the first occurrence.
    """

    def sum_span_lengths(spans: str) -> str:
        return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"

    docs = read_table(spark, data_dir, "documents")
    all_repeats = find_repeats(docs, 400, keep_first=False)
    later_repeats = find_repeats(docs, PASSAGE_BYTES)
    return (
        apply_repeat_removals(docs, everywhere=all_repeats, later=later_repeats)
        .withColumn("text", decode_utf8("later.kept"))
        .selectExpr(
            "doc_id",
            f"length(everywhere.kept) + {sum_span_lengths('everywhere.removed')} AS n_bytes",
            f"{sum_span_lengths('everywhere.removed')} AS n_removed",
            "bigint(size(everywhere.removed)) AS n_spans",
            "sha2(everywhere.kept, 256) AS kept_sha256",
            "size(later.removed) > 0 AS repeats_passage",
            f"{sum_span_lengths('later.removed')} AS n_passage_bytes_removed",
            "text",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched items, minimum distance and longest match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        bool_or("telling").alias("telling"),
        count("*").alias("n_items"),
        sort_array(collect_list("item_id")).alias("items"),
        F.min("distance").alias("min_distance"),
        F.max("match_chars").alias("max_match_chars"),
    )
    return lookup(docs.select("doc_id"), leak_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "telling IS TRUE AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "concat_ws(',', cast(items AS array<string>)) AS item_ids",
        "min_distance",
        "max_match_chars",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, spans, and a digest of the pattern-matched spans."""

    def count_kind(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"

    pattern_spans = format_spans(
        f"filter(secrets, span -> span.kind != '{ENTROPY_KIND}')"
    )
    return scan_secrets(
        read_table(spark, data_dir, "documents"), SecretRules(whole_matches=True)
    ).selectExpr(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_kind(ENTROPY_KIND),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_forest(spark, docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    sized = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    with_copies = draw_copies(
        sized, cyclic_weights(SOURCE_WEIGHTS), MIX_SCALE, MAX_COPIES
    )
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each one whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_inner_product(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 85% Jaccard similarity and flag the document to keep in each cluster."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, each source's divergence from the others and its 200 most overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all occurrences of lines found in at least ten documents."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents"), BOILERPLATE_RULE
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )
