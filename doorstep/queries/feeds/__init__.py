"""Queries for reading feeds and maintaining the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.analysis import reconciliation
from doorstep.operators import feeds
from doorstep.plans import ingest
from doorstep.plans.workspace import Workspace
from doorstep.runtime.scratch import materialize
from doorstep.sources.inputs import InputTables


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the route statistics with a fixed schema."""
    return InputTables(spark, data_dir)["route_stats"]


def scan_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feed records into a fixed set of string columns, regardless of file layout."""
    return feeds.parse_records(InputTables(spark, data_dir)["feed_lines"]).drop("line")


def feed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's populated, empty and missing columns, and its unused headers."""
    return feeds.feed_layouts(InputTables(spark, data_dir)["feed_lines"])


def migrate_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the two criteria missing on legacy dates, returning them and their inputs for all feed records."""
    migrated = feeds.migrate_legacy(feeds.cast_columns(scan_feeds(spark, data_dir)))
    source_columns = ("attempt_date", "count_call_log", "pod_photo")
    return migrated.select(
        "file_name", "line_no", *source_columns, "no_standard_call", "no_pod_photo"
    )


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed feed records, with a rejection reason for quarantined ones."""
    return ingest.validate_feeds(
        InputTables(spark, data_dir)["feed_lines"], Workspace.temporary(spark)
    ).drop("feed_day")


def feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's accepted record count and feed date, which distinguishes files with the same name."""
    lines = InputTables(spark, data_dir)["feed_lines"]
    return feeds.summarize_deliveries(feeds.validate_records(lines), lines)


def write_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all attempts to a date-partitioned store and read them back."""
    store = Workspace.temporary(spark).attempts
    store.replace_days(InputTables(spark, data_dir)["attempts"])
    return store.read()


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, overwriting their date partitions, and return the raw store with each row's origin."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace.temporary(spark)
    ingest.ingest_lines(inputs["feed_lines"], workspace, start_from=inputs["attempts"])
    return (
        workspace.attempts.read()
        .drop("feed_day")
        .withColumnRenamed("row_id", "origin_row")
    )


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the photo rows that ingestion would add, remove or give a different result."""
    inputs = InputTables(spark, data_dir)
    incoming = feeds.deduplicate_feed_attempts(
        materialize(feeds.validate_records(inputs["feed_lines"]))
    )
    return reconciliation.ingest_changes(inputs["attempts"], incoming)
