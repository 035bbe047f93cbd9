"""Text file digests that depend on line content and order, but not on split boundaries.

A digest combines the sum of the line hashes with the sum of a second hash weighted by line number.
Each block computes its weighted sum before its line offset is known, so large files are read in
parallel and only one row per block is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, regexp_replace

from doorstep.runtime.files import escape_glob_path
from doorstep.sources.lines import shorten_file_names, read_physical_lines

_EXCLUDE_HEADER_EXPRS = {
    "lines": "lines - 1",
    "first": "first + 1",
    "plain": "plain - first_plain",
    "weight": "weight - first_weight",
    "weighted": "weighted - first * first_weight",
}


def _compute_block_checksums(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = read_physical_lines(spark, paths).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "cast(monotonically_increasing_id() AS decimal(20)) AS place",
        "cast(xxhash64(value) AS decimal(20)) AS plain",
        "cast(hash(value) AS decimal(10)) AS weight",
    )
    return lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"),
        F.min("place").alias("first"),
        *(F.sum(name).alias(name) for name in ("plain", "weight")),
        *(min_by(name, "place").alias(f"first_{name}") for name in ("plain", "weight")),
        F.sum(col("place") * col("weight")).alias("weighted"),
    )


def _digests(blocks: DataFrame, per: str) -> DataFrame:
    block_window = Window.partitionBy(per).orderBy("file_name", "block")
    line_offset = F.sum("lines").over(block_window) - col("lines") - col("first")
    digest = F.expr(
        "md5(concat_ws(':', sum(lines), sum(plain), sum(weighted + shift * weight))) AS digest"
    )
    return blocks.withColumn("shift", line_offset).groupBy(per).agg(digest)


def content_digests(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return each file's digest, keyed by file name. Empty files are omitted."""
    return dict(
        shorten_file_names(
            _digests(_compute_block_checksums(spark, paths), per="file_name")
        ).collect()
    )


def have_same_records(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Check whether two folders of CSV files contain the same records in the same order.

    Files are ordered by name and headers are excluded. The number of files does not affect the result.
    """
    header_adjustments = {
        name: F.expr(f"IF(block = 0, {expr}, {name})")
        for name, expr in _EXCLUDE_HEADER_EXPRS.items()
    }
    blocks = _compute_block_checksums(
        spark, [escape_glob_path(left_path), escape_glob_path(right_path)]
    ).withColumns(header_adjustments)
    digests_df = _digests(
        blocks.withColumn("folder", regexp_replace("file_name", "/[^/]*$", "")),
        per="folder",
    )
    digests = [row["digest"] for row in digests_df.collect()]
    return len(digests) == 2 and digests[0] == digests[1]
