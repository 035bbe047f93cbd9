"""Ingest daily CSV feeds into the raw store."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from doorstep.operators.feeds import (
    FEED_ORIGIN,
    get_accepted_records,
    delivery_id,
    summarize_deliveries,
    deduplicate_feed_attempts,
    feed_name,
    get_rejected_records,
    to_store_rows,
    validate_records,
)
from doorstep.operators.keyed import skew_aware_lookup
from doorstep.operators.shaping import filter_date_range, union_by_name
from doorstep.period import ALL_DATES, Period
from doorstep.plans.workspace import Workspace
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.concurrent import run_concurrently
from doorstep.runtime.scratch import materialize
from doorstep.runtime.session import changed_settings
from doorstep.schemas import ATTEMPT_FIELDS
from doorstep.sources.lines import read_daily_files, read_feed_files

# Each delivery writes a file regardless of size, so stop AQE from coalescing many into one task.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


class Deliveries(NamedTuple):
    """Parsed feed files: typed records with ``feed_day``, and a delivery ID for each file."""

    records: DataFrame
    ids: frozenset[str]

    @classmethod
    def from_lines(cls, lines: DataFrame, rules: Rules = DEFAULT_RULES) -> Deliveries:
        """Parse and validate the lines of complete files without failing on malformed values."""
        return cls.from_records(materialize(validate_records(lines, rules)), lines)

    @classmethod
    def from_records(cls, validated: DataFrame, files: DataFrame) -> Deliveries:
        """Build deliveries from materialized records. ``files`` lists all files, including empty ones."""
        feed_days = materialize(
            summarize_deliveries(validated, files).select("file_name", "feed_day")
        )
        ids = frozenset(
            file_id
            for (file_id,) in feed_days.select(delivery_id("file_name")).collect()
        )
        return cls(skew_aware_lookup(validated, feed_days, ["file_name"], "inner"), ids)

    def quarantine(self, workspace: Workspace) -> None:
        """Quarantine rejected records, replacing those from earlier versions of the same deliveries."""
        workspace.quarantine.add_sources(
            get_rejected_records(self.records),
            delivery_id("file_name"),
            withdrawn=self.ids,
        )

    def store(self, workspace: Workspace, *, whole_days: bool = False) -> None:
        """Idempotently write the records to the raw store and the quarantine table.

        Removes initial-load rows on the ingested days, and rows from earlier versions of these
        deliveries on any day. With ``whole_days``, overwrites exactly the ingested days instead.
        """
        attempts = deduplicate_feed_attempts(self.records)
        source_id = delivery_id(feed_name("origin"))
        withdrawn_ids = () if whole_days else self.ids
        with changed_settings(attempts.sparkSession, _MAX_PARALLELISM_CONF):
            run_concurrently(
                workspace.spark,
                lambda: self.quarantine(workspace),
                lambda: workspace.attempts.add_sources(
                    attempts, source_id, withdrawn=withdrawn_ids, whole_days=whole_days
                ),
            )


def initialize_store(attempts: DataFrame, workspace: Workspace) -> None:
    """Initialize the raw store from an attempts table. Does nothing if the store already exists."""
    store = workspace.attempts
    if not store.exists():
        store.replace_days(
            to_store_rows(attempts), rebalance=not store.fills_files(attempts)
        )


def validate_feeds(
    lines: DataFrame, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast and validate all feed records and quarantine rejected ones, without modifying the raw store."""
    deliveries = Deliveries.from_lines(lines, rules)
    deliveries.quarantine(workspace)
    return deliveries.records.drop("line")


def ingest_lines(
    lines: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    *,
    start_from: DataFrame | None = None,
) -> None:
    """Overwrite each date partition for which the feeds contain an accepted record.

    The write is idempotent and atomic across partitions. ``start_from`` provides the initial
    attempts if the store does not exist yet.
    """
    steps = [lambda: Deliveries.from_lines(lines, rules)]
    if start_from is not None:
        steps.append(lambda: initialize_store(start_from, workspace))
    deliveries, *_ = run_concurrently(workspace.spark, *steps)
    deliveries.store(workspace, whole_days=True)


def ingest_files(
    paths: Sequence[str], workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> None:
    """Ingest CSV feeds given as files, folders or glob patterns."""
    ingest_lines(read_feed_files(workspace.spark, paths), workspace, rules)


def read_daily_attempts(
    folder: str,
    workspace: Workspace,
    period: Period = ALL_DATES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read the attempts for a period from a folder of CSV files named by date.

    Each file is parsed using its own header, and rejected records are quarantined. Unlike
    ingestion, this does not deduplicate records or modify the raw store.
    """
    validated = validate_feeds(
        read_daily_files(workspace.spark, folder, period), workspace, rules
    )
    return filter_date_range(get_accepted_records(validated), period)


def read_stored_and_rejected(workspace: Workspace) -> DataFrame:
    """Union the raw store with quarantined records, which carry only their identifiers and ``rejection``."""
    tables = [
        workspace.attempts.read().withColumn("rejection", lit(None).cast("string"))
    ]
    if workspace.quarantine.exists():
        id_exprs = (
            f"concat('{FEED_ORIGIN}', file_name) AS origin",
            "feed_day",
            "line_no AS row_id",
        )
        tables.append(workspace.quarantine.read().selectExpr(*id_exprs, "rejection"))
    return union_by_name(tables).selectExpr(
        "origin", "feed_day", "row_id AS origin_row", "rejection", *ATTEMPT_FIELDS
    )
