"""Turn a table of documents into a training mix: filter, de-duplicate, decontaminate, redact, mix.

Each stage consumes the full output of the previous one, and its result is written as Parquet to the
shared checkpoint directory before the next starts. Its intermediate tables and input checkpoint are
then deleted. Every stage processes texts without truncation, returns empty output for empty input,
and passes through extra columns regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.minhash import SimilarityConfig
from doorstep.llm.mixing import mix_sources, cyclic_weights
from doorstep.llm.near_duplicates import drop_near_duplicates
from doorstep.llm.quality import drop_low_quality
from doorstep.llm.queries import (
    MAX_COPIES,
    MIX_SCALE,
    SOURCE_WEIGHTS,
    quality_forest,
    read_table,
)
from doorstep.llm.secret_scan import redact_secrets
from doorstep.runtime.scratch import IterativeCheckpointer, scratch_scope
from doorstep.runtime.session import build_session

# With 40 LSH bands, the false negative rate at the similarity threshold is about 1 in 8 million.
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=80, bands=40)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all documents are kept.

    Null text is scored as an empty string, duplicate rows are kept or dropped together, and a score
    of exactly 0.5 passes.
    """
    return drop_low_quality(docs, quality_forest(spark, docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Documents with no words or no id are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long excerpt of one.

    An item of only a few bytes, such as "Yes.", must match the entire text. Matching uses only the text,
    so null and empty texts are kept and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, if present, for modified texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows are each redacted.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    redacted = redact_secrets(docs.withColumn("n_chars", struct("n_chars", "text")))
    return redacted.withColumn(
        "n_chars", expr("IF(text <=> n_chars.text, n_chars.n_chars, length(text))")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights; ``copy_no`` numbers the copies.

    The null source sorts last. Documents with no words get only their source's base number of copies.
    Duplicate rows are sampled individually, ties are broken randomly, and any existing ``copy_no`` is overwritten.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SCALE, MAX_COPIES)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterativeCheckpointer(spark)
    for _, stage_fn in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.materialize(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
