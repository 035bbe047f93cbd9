"""Read CSV files as numbered records, in parallel even within a single large file.

Spark's built-in CSV reader needs a single task per file when fields may contain line breaks,
and it preserves neither the raw text nor the number of a malformed record. This module reads
files as blocks of physical lines instead. A block depends on the preceding blocks only for
their record count and whether they end inside a quoted field. Each block is therefore evaluated
for both initial quote states, and a window over per-block summaries selects the correct one.

A *line group* is a line plus any continuation lines of a quoted field it leaves open. The group forms
one record if the field is properly closed, however many lines later. Otherwise the opening quote is
treated as a stray character, and each line becomes a separate record.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
)

from doorstep.functions.cells import continues_quotes, ends_in_quotes
from doorstep.operators.keyed import lookup
from doorstep.operators.sampling import number_rows
from doorstep.period import Period
from doorstep.runtime.files import Folder, escape_glob_path
from doorstep.runtime.frames import create_empty_df
from doorstep.runtime.scratch import materialize
from doorstep.runtime.session import listing_in_bulk
from doorstep.schemas import TABLES, to_ddl
from doorstep.sources.csv import DAILY_FILE_PATTERN, is_file_in_period


def read_physical_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files into a ``value`` column, with one row per LF-delimited line."""
    with listing_in_bulk(spark):
        return spark.read.text(list(paths), lineSep="\n")


def _propagate_quote_state(segments: DataFrame, order: WindowSpec) -> DataFrame:
    """Propagate quote state through an ordered sequence of segments (lines or blocks).

    ``opens`` is true if a segment ends inside quotes when it starts outside them, and ``stays_open``
    if it does so when it starts inside. ``run_opens`` and ``run_stays_open`` are the cumulative
    equivalents, up to and including the segment. If both flags are equal, the segment resets the
    state; otherwise it preserves or toggles it.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggles_before_reset = expr("IF(opens = stays_open, flips - int(opens), NULL)")
    return (
        segments.withColumn("flips", count_if("opens").over(running_window))
        .withColumn(
            "wiped", last(toggles_before_reset, ignorenulls=True).over(running_window)
        )
        .withColumn("run_opens", expr("(flips - coalesce(wiped, 0)) & 1 = 1"))
        .withColumn("run_stays_open", expr("run_opens = (wiped IS NOT NULL)"))
        .withColumn("starts_open", lag("run_opens", 1, False).over(order))
        .drop("flips", "wiped")
    )


def _number_records_within_blocks(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Return physical lines with per-block running counts of line groups for both initial quote states."""
    lines = read_physical_lines(spark, paths).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        "value",
        ends_in_quotes("value", starts_in_quotes=False).alias("opens"),
        ends_in_quotes("value", starts_in_quotes=True).alias("stays_open"),
        continues_quotes("value").alias("fits"),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("place")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _propagate_quote_state(lines, block_window)
        .withColumn("joins_if_closed", col("fits") & col("starts_open"))
        .withColumn(
            "joins_if_open",
            col("fits") & lag("run_stays_open", 1, True).over(block_window),
        )
        .withColumn("if_closed", count_if(~col("joins_if_closed")).over(running_window))
        .withColumn("if_open", count_if(~col("joins_if_open")).over(running_window))
        .drop("opens", "stays_open", "starts_open", "fits")
    )


def _assign_record_numbers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return physical lines with their line group's number within the file as ``line_no``."""
    lines = materialize(_number_records_within_blocks(spark, paths))
    block_summaries = lines.groupBy("file_name", "block").agg(
        max_by("run_opens", "place").alias("opens"),
        max_by("run_stays_open", "place").alias("stays_open"),
        F.max("if_closed").alias("if_closed"),
        F.max("if_open").alias("if_open"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    record_count = expr("IF(starts_open, if_open, if_closed)")
    block_offsets = _propagate_quote_state(block_summaries, file_window).select(
        "file_name",
        "block",
        "starts_open",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )
    return lookup(
        lines, materialize(block_offsets), ["file_name", "block"], "inner"
    ).select(
        "file_name",
        (col("records_before") + record_count).alias("line_no"),
        "block",
        "place",
        "value",
        expr("IF(starts_open, joins_if_open, joins_if_closed) AS joins"),
        expr("IF(starts_open, run_stays_open, run_opens) AS ends_open"),
    )


def _renumber_records(records: DataFrame) -> DataFrame:
    numbered_df = number_rows(records, ["file_name", "line_no", "block", "place"])
    offsets_df = materialize(
        numbered_df.groupBy("file_name").agg(F.min("position").alias("first"))
    )
    return lookup(numbered_df, offsets_df, ["file_name"], "inner").withColumn(
        "line_no", expr("position - first + 1")
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per CSV record: the URI as ``file_name``, a 1-based ``line_no`` and the raw ``line``."""
    keys = ["file_name", "line_no"]
    lines = _assign_record_numbers(spark, paths)
    multiline = lines.filter("joins OR ends_open")
    unclosed = materialize(
        multiline.groupBy(*keys)
        .agg(bool_and("ends_open").alias("unclosed"))
        .filter("unclosed")
    )
    sorted_lines = sort_array(collect_list(struct("block", "place", "value")))
    closed_groups = lookup(multiline, unclosed, keys, "left_anti").groupBy(*keys)
    records = lines.filter("NOT (joins OR ends_open)").unionByName(
        closed_groups.agg(array_join(sorted_lines["value"], "\n").alias("value")),
        allowMissingColumns=True,
    )
    if not unclosed.isEmpty():
        records = _renumber_records(
            records.unionByName(lookup(multiline, unclosed, keys, "left_semi"))
        )
    return records.select(*keys, regexp_replace("value", "\r\\z", "").alias("line"))


def shorten_file_names(df: DataFrame, below: Folder | None = None) -> DataFrame:
    """Shorten the URI in ``file_name`` to its base name, or to its path relative to ``below``."""
    quantifier = (
        "*"
        if below is None
        else f"{{{urlsplit(below.uri).path.rstrip('/').count('/')}}}"
    )
    relative_path = regexp_replace(
        "file_name", f"^[^/]*(//[^/]*)?(/[^/]+){quantifier}/", ""
    )
    return df.withColumn(
        "file_name", url_decode(replace(relative_path, lit("+"), lit("%2B")))
    )


def read_feed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read feed records from files, directories or glob patterns.

    A feed is identified by its file name, so names must be unique across directories.
    """
    paths = sorted(
        {
            escape_glob_path(path)
            for pattern in paths
            for path in Folder(spark, pattern).matches()
        }
    )
    name_counts = Counter(
        uri.rsplit("/", 1)[-1] for uri in read_physical_lines(spark, paths).inputFiles()
    )
    duplicate_names = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_names:
        raise ValueError(
            f"Different feed files have the same name: {', '.join(duplicate_names)}"
        )
    return shorten_file_names(read_lines(spark, paths))


def read_daily_files(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Read records from the files in a directory whose date suffix falls within the period.

    No other files are opened. A day may also be a directory of part files, each with its own header.
    Part file names often repeat across days, so they are identified as ``<day directory>/<part file>``.
    """
    folder = Folder(spark, path)
    names = [
        name
        for name in folder.names()
        if is_file_in_period(name, period, f"(?s:.*){DAILY_FILE_PATTERN}")
    ]
    if not names:
        return create_empty_df(spark, to_ddl(TABLES["feed_lines"]))
    return shorten_file_names(
        read_lines(spark, [escape_glob_path(folder / name) for name in names]),
        below=folder,
    )
