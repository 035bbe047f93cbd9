"""Report job: adjudicate stored attempts and publish the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from doorstep.operators import scorecards
from doorstep.operators.profile import run_profile
from doorstep.operators.shaping import filter_date_range, union_by_name
from doorstep.operators.volume import (
    latest_channel_volume,
    slice_volume,
    upsert_volume,
    volume_gap,
)
from doorstep.period import ALL_DATES, Period
from doorstep.plans.decide import decide_period
from doorstep.plans.workspace import Workspace
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.concurrent import run_concurrently
from doorstep.runtime.scratch import materialize
from doorstep.sources.exports import (
    Export,
    ExportStore,
    export_date_range,
    export_with_dashboard,
)
from doorstep.sources.inputs import InputTables
from doorstep.sources.tables import SnapshotTable

# Candidate columns for an output's total and row date, in order of preference.
_TOTAL_COLUMNS = ("final_result", "confirmed_attempts", "parcels", "volume")
_DATE_COLUMNS = ("attempt_date", "first_attempt_date", "volume_date")


class PublishedReport(NamedTuple):
    """A materialized report and its exports, keyed by name."""

    rows: DataFrame
    exports: dict[str, Export]


class RunOutput(NamedTuple):
    """A run output read back from storage, with the label used in its export name, if any."""

    rows: DataFrame
    label: str | None = None


def _find_first_column(columns: Sequence[str], rows: DataFrame) -> str:
    return next((column for column in columns if column in rows.columns), "NULL")


def get_total_and_date_sql(rows: DataFrame) -> tuple[str, str]:
    """Return SQL expressions for an output's total and date columns, using ``NULL`` for a missing one."""
    return _find_first_column(_TOTAL_COLUMNS, rows), _find_first_column(
        _DATE_COLUMNS, rows
    )


def merge_volume(extract: DataFrame, history: SnapshotTable) -> DataFrame:
    """Upsert extracts into the stored volume history and return the updated history.

    Rows with a null ``source_seq``, e.g. from a plain CSV extract, count as newer than all existing rows.
    """
    history.create_if_missing(extract.schema)
    existing = history.read()
    next_source_seq = existing.selectExpr("coalesce(max(source_seq) + 1, 0)").scalar()
    updates = extract.withColumn("source_seq", coalesce("source_seq", next_source_seq))
    return history.replace(upsert_volume(existing, updates))


def publish_report(
    report: DataFrame, subject: str, exports: ExportStore, label: str | None = None
) -> PublishedReport:
    """Materialize a report and export it as ``<subject>_report`` and ``<subject>_dashboard``."""
    materialized = materialize(report)
    date_col = _find_first_column(_DATE_COLUMNS, report)
    return PublishedReport(
        materialized,
        export_with_dashboard(materialized, subject, date_col, exports, label),
    )


def publish_span(
    rows: DataFrame, name: str, exports: ExportStore, label: str | None = None
) -> PublishedReport:
    """Materialize a DataFrame and export it, labelled with its month range."""
    materialized = materialize(rows)
    date_col = _find_first_column(_DATE_COLUMNS, rows)
    return PublishedReport(
        materialized,
        {name: export_date_range(materialized, name, date_col, exports, label)},
    )


def publish_all(
    decided: DataFrame,
    volume: DataFrame,
    hubs: DataFrame,
    exports: ExportStore,
    *,
    channel_volume: DataFrame | None = None,
    lists: bool = True,
    month: str | None = None,
) -> dict[str, PublishedReport]:
    """Publish all reports from stored adjudicated attempts. ``month`` sets the label, even for empty reports."""
    reports = {
        "driver": scorecards.driver_report(decided, volume, hubs, lists=lists),
        "hub": scorecards.hub_report(decided, volume, hubs, lists=lists),
        "reason": scorecards.reason_metrics(decided),
    }
    range_reports = {
        "slice_volume": slice_volume(volume, decided),
        "channel_fake_fails": scorecards.channel_fake_fails(decided),
    }
    if channel_volume is not None:
        reports["channel"] = scorecards.channel_report(
            decided, channel_volume, hubs, lists=lists
        )
    if not lists:
        range_reports["evidence"] = scorecards.evidence_rows(decided)
    range_label = month and f"{month}_to_{month}"
    results = run_concurrently(
        decided.sparkSession,
        *(
            partial(publish_report, df, subject, exports, month)
            for subject, df in reports.items()
        ),
        *(
            partial(publish_span, df, name, exports, range_label)
            for name, df in range_reports.items()
        ),
    )
    return dict(zip([*reports, *range_reports], results))


def run_report(
    inputs: InputTables,
    workspace: Workspace,
    read_period: Period = ALL_DATES,
    write_period: Period = ALL_DATES,
    volume_extract: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    by_channel: bool = False,
    lists: bool = True,
) -> dict[str, RunOutput]:
    """Adjudicate a period's attempts, update the volume history and publish all reports.

    Attempts are adjudicated and stored once, so each report reads only the columns it needs.
    The volume extract defaults to the ``hub_volume`` input. The profile and the volume gap are
    saved to the workspace. A rerun overwrites every output.

    ``by_channel`` adds the sales channel report. With ``lists=False``, fake-fail evidence IDs are
    exported one per row, for hubs that have too many to fit in a single cell.
    """
    spark = workspace.spark
    exports = workspace.exports
    attempts = inputs["attempts"]
    hubs = inputs["hubs"]
    evidence = inputs.evidence()
    extract = inputs["hub_volume"] if volume_extract is None else volume_extract

    def update_volume_and_profile() -> DataFrame:
        merged = merge_volume(extract, workspace.volume)
        workspace.profile.replace(
            run_profile(filter_date_range(attempts, read_period), merged, rules)
        )
        return merged

    decided, volume = run_concurrently(
        spark,
        lambda: decide_period(
            attempts, evidence, workspace.decided, read_period, write_period, rules
        ),
        update_volume_and_profile,
    )

    channel_volume = (
        latest_channel_volume(inputs["channel_volume"], rules) if by_channel else None
    )
    published = publish_all(
        decided, volume, hubs, exports, channel_volume=channel_volume, lists=lists
    )
    workspace.volume_gap.replace(
        volume_gap(published["slice_volume"].rows, published["hub"].rows)
    )

    exported = {
        name: export
        for result in published.values()
        for name, export in result.exports.items()
    }
    return {
        "adjudicate_attempts": RunOutput(filter_date_range(decided, write_period)),
        "upsert_volume": RunOutput(volume),
        **{
            name: RunOutput(export.read(), export.label)
            for name, export in exported.items()
        },
    }


def summarize_outputs(outputs: Mapping[str, RunOutput]) -> DataFrame:
    """Return one row per output with its row count, main metric total, date range and label."""

    def summarize_output(name: str, output: RunOutput) -> DataFrame:
        total_sql, date_sql = get_total_and_date_sql(output.rows)
        return output.rows.selectExpr(
            f"'{name}' AS output",
            "count(*) AS row_count",
            f"double(coalesce(sum({total_sql}), 0)) AS total",
            f"min({date_sql}) AS first_date",
            f"max({date_sql}) AS last_date",
        ).withColumn("label", lit(output.label).cast("string"))

    return union_by_name(
        [summarize_output(name, output) for name, output in outputs.items()]
    )
