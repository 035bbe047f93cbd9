"""Queries for hub volume, published reports and the report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from doorstep.functions import ratios
from doorstep.operators import scorecards, volume
from doorstep.operators.cleaning import aggregate_parcel_dates
from doorstep.plans import report
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    load_cleaned_attempts,
    decided,
    load_latest_volume,
    load_prepared_attempts,
)
from doorstep.runtime.scratch import materialize
from doorstep.sources import exports
from doorstep.sources.inputs import InputTables

_FIRST_DATE_COLUMN = "first_attempt_date"


def _publish_to_temp_workspace(rows: DataFrame, subject: str) -> DataFrame:
    return report.publish_report(
        rows, subject, Workspace.temporary(rows.sparkSession).exports
    ).rows


def _load_period_volume(inputs: InputTables) -> DataFrame:
    return volume.slice_volume(
        load_latest_volume(inputs),
        aggregate_parcel_dates(load_cleaned_attempts(inputs)),
    )


def upsert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all extracts into the volume history and return the latest record for each hub-day."""
    history = Workspace.temporary(spark).volume
    return report.merge_volume(
        InputTables(spark, data_dir)["hub_volume"], history
    ).drop("row_seq")


def slice_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume for the period covered by the attempts, with its export label."""
    period_volume = _load_period_volume(InputTables(spark, data_dir))
    export_store = Workspace.temporary(spark).exports
    df, exported = report.publish_span(period_volume, "slice_volume", export_store)
    return df.withColumn("label", lit(exported["slice_volume"].label).cast("string"))


def write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the volume history, export the period's volume to CSV, and read both back."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace.temporary(spark)
    history = report.merge_volume(inputs["hub_volume"], workspace.volume)
    period_volume = volume.slice_volume(
        history, aggregate_parcel_dates(load_cleaned_attempts(inputs))
    )
    _, exported = report.publish_span(period_volume, "slice_volume", workspace.exports)
    saved_history = history.selectExpr("'history' AS output", *period_volume.columns)
    return saved_history.union(
        exported["slice_volume"].read().selectExpr("'period'", "*")
    )


def hub_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scorecard metrics by hub and first attempt date."""
    return scorecards.hub_metrics(decided(InputTables(spark, data_dir)))


def driver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scorecard metrics by driver, hub and day."""
    return scorecards.driver_metrics(
        decided(InputTables(spark, data_dir), first_dates=False)
    )


def channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scorecard metrics by hub, sales channel and first attempt date."""
    return scorecards.channel_metrics(decided(InputTables(spark, data_dir)))


def reason_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, excuses and rule violations by day, hub and failure reason."""
    return scorecards.reason_metrics(
        decided(InputTables(spark, data_dir), first_dates=False)
    )


def evidence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the waypoints and parcels with fake fails for each hub-day."""
    return scorecards.evidence_lists(
        decided(InputTables(spark, data_dir)), scorecards.HUB_KEYS
    )


def evidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all evidence IDs, one per row, for groups too large to collect into a list."""
    return scorecards.evidence_rows(decided(InputTables(spark, data_dir)))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly scorecard metrics at hub, region and network level."""
    return scorecards.monthly_rollup(decided(InputTables(spark, data_dir)))


def join_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hub report keys to their volume."""
    inputs = InputTables(spark, data_dir)
    report_keys = scorecards.get_hub_report_keys(load_prepared_attempts(inputs))
    return volume.join_volume(
        report_keys, load_latest_volume(inputs), _FIRST_DATE_COLUMN
    )


def join_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the hub report keys with each hub's province and type."""
    inputs = InputTables(spark, data_dir)
    return scorecards.join_hubs(
        scorecards.get_hub_report_keys(load_prepared_attempts(inputs)), inputs["hubs"]
    )


def _build_hub_report(inputs: InputTables) -> DataFrame:
    return scorecards.hub_report(
        decided(inputs), load_latest_volume(inputs), inputs["hubs"]
    )


def _build_driver_report(inputs: InputTables) -> DataFrame:
    attempts = decided(inputs, first_dates=False)
    return scorecards.driver_report(
        attempts, load_latest_volume(inputs), inputs["hubs"]
    )


def hub_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily hub report and export it with its dashboard copy."""
    return _publish_to_temp_workspace(
        _build_hub_report(InputTables(spark, data_dir)), "hub"
    )


def driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily driver report and export it with its dashboard copy."""
    return _publish_to_temp_workspace(
        _build_driver_report(InputTables(spark, data_dir)), "driver"
    )


def reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily failure reason report and export it with its dashboard copy."""
    return _publish_to_temp_workspace(reason_metrics(spark, data_dir), "reason")


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report by hub and sales channel and export it with its dashboard copy."""
    inputs = InputTables(spark, data_dir)
    channel_volume = volume.latest_channel_volume(inputs["channel_volume"])
    df = scorecards.channel_report(decided(inputs), channel_volume, inputs["hubs"])
    return _publish_to_temp_workspace(df, "channel")


def channel_fake_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fake-fail parcel counts by first attempt date, region and channel, labelled with their month range."""
    counts = scorecards.channel_fake_fails(
        load_prepared_attempts(InputTables(spark, data_dir))
    )
    export_store = Workspace.temporary(spark).exports
    return report.publish_span(counts, "channel_fake_fails", export_store).rows


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hub report to CSV, including evidence lists, and read it back."""
    df = materialize(_build_hub_report(InputTables(spark, data_dir)))
    export_store = Workspace.temporary(spark).exports
    return exports.export_report(
        df, "hub_report", _FIRST_DATE_COLUMN, export_store
    ).read()


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard copy of the driver report to CSV and read it back."""
    df = materialize(_build_driver_report(InputTables(spark, data_dir)))
    export_store = Workspace.temporary(spark).exports
    return exports.export_dashboard(
        df, "driver_dashboard", "attempt_date", export_store
    ).read()


def volume_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the period's volume the hub report omits or double-counts."""
    return volume.volume_gap(
        _load_period_volume(InputTables(spark, data_dir)), join_volume(spark, data_dir)
    )


def volume_gap_by_hub_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub-days that contribute to the volume gap, each with its discrepancy type."""
    inputs = InputTables(spark, data_dir)
    report_keys = scorecards.get_hub_report_keys(load_prepared_attempts(inputs))
    return volume.volume_gap_by_hub_day(_load_period_volume(inputs), report_keys)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job over all dates, then read back and summarize each output."""
    outputs = report.run_report(
        InputTables(spark, data_dir), Workspace.temporary(spark)
    )
    return report.summarize_outputs(outputs)
