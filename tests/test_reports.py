import csv
from datetime import date
from pathlib import Path

from doorstep.operators.scorecards import EVIDENCE_LISTS, hub_metrics
from doorstep.plans.archive import publish_months
from doorstep.plans.report import (
    summarize_outputs,
    merge_volume,
    publish_report,
    run_report,
)
from doorstep.plans.restate import publish_hub_metrics, restate_hub_metrics
from doorstep.queries.common import decided
from doorstep.sources.exports import export_report
from doorstep.sources.inputs import InputTables, scan_table
from doorstep.sources.tables import KeyedTable
from tests.rows import DAY, MANIFEST, attempt, create_df, unordered, values


def csv_rows(export):
    rows = []
    for part_file in sorted(Path(export.path).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_hub_metrics_deduplicates_photos_and_attributes_retries_to_first_attempt_date(
    given,
):
    rows = [
        attempt(1, waypoint_photo_id=1, late_attempt="1"),
        attempt(1, waypoint_photo_id=2),
        attempt(2, order_id=1, tracking_id="P1", attempt_date=date(2022, 12, 14)),
        attempt(3, region=None),
    ]
    (metrics,) = hub_metrics(decided(given(attempts=rows))).collect()
    assert metrics.first_attempt_date == DAY
    assert (metrics.total_attempts, metrics.total_orders, metrics.late_attempt) == (
        2,
        1,
        1,
    )
    assert (metrics.fake_fail_waypoints, metrics.confirmed_tracking_ids) == (
        [1, 2],
        ["P1"],
    )


def test_csv_extract_overrides_history_even_with_null_volume(
    spark, given, workspace, tmp_path
):
    history = [
        {"volume_date": DAY, "hub_id": hub_id, "volume": 10.0, "source_seq": 4}
        for hub_id in (1, 2, 3)
    ]
    merge_volume(given(hub_volume=history)["hub_volume"], workspace.volume)
    path = tmp_path / "extract.csv"
    path.write_text(
        f"dest_hub_id,dest_hub_date,volume_of_ontime_KPI\n2,{DAY},\n3,{DAY},7\n3,{DAY},8\n"
    )
    extract_df = scan_table(spark, str(path), "hub_volume")
    for _ in range(2):
        assert values(
            merge_volume(extract_df, workspace.volume), "volume", by="hub_id"
        ) == [10, None, 8]


def test_exports_are_sorted_and_named_by_month_and_dashboard_omits_evidence_lists(
    spark, awkward_dir, workspace
):
    metrics_df = hub_metrics(decided(InputTables(spark, awkward_dir)))
    report_df, exports = publish_report(metrics_df, "hub", workspace.exports)
    assert [Path(export.path).name for export in exports.values()] == [
        "hub_report_2023_01.csv",
        "hub_dashboard_2023_01.csv",
    ]
    report_rows, dashboard_rows = map(csv_rows, exports.values())
    dates = [row["first_attempt_date"] for row in report_rows]
    assert dates == sorted(dates) and len(dates) == report_df.count()
    assert dashboard_rows == [
        {k: v for k, v in row.items() if k not in EVIDENCE_LISTS} for row in report_rows
    ]


def test_export_report_overwrites_only_matching_month(spark, workspace):
    for day, count in [(date(2022, 11, 1), 1), (DAY, 2), (DAY, 3)]:
        export_report(
            create_df(spark, "day date, n int", [(day, count)]),
            "r",
            "day",
            workspace.exports,
        )
    assert unordered(workspace.exports.find("r").read()) == [(DAY, 3)]
    assert workspace.exports.find("r", "2022_11").read().first().n == 1
    assert [Path(path).name for path in workspace.exports.paths()] == [
        "r_2022_11.csv",
        "r_2022_12.csv",
    ]


def test_run_report_exports_evidence_as_rows_and_is_idempotent(given, workspace):
    inputs = given(attempts=[attempt(n, sales_channel="Direct") for n in (1, 1, 2)])
    first_summary = unordered(
        summarize_outputs(run_report(inputs, workspace, by_channel=True, lists=False))
    )
    paths = workspace.exports.paths()
    rerun_outputs = run_report(inputs, workspace, by_channel=True, lists=False)
    assert (unordered(summarize_outputs(rerun_outputs)), workspace.exports.paths()) == (
        first_summary,
        paths,
    )
    expected_ids = [(1, None), (2, None), (None, "P1"), (None, "P2")]
    evidence_rows = unordered(
        rerun_outputs["evidence"].rows.select("report", "waypoint_id", "tracking_id")
    )
    assert evidence_rows == [
        (report, *pair)
        for report in ("channel", "driver", "hub")
        for pair in expected_ids
    ]
    assert not EVIDENCE_LISTS.keys() & rerun_outputs["channel_report"].rows.columns
    assert workspace.decided.read().count() == 3

    paths_on_disk = {
        str(file.parent) for file in Path(workspace.root.path).rglob("part-*.csv")
    }
    assert (
        len(paths) == 11
        and paths_on_disk == set(paths)
        and workspace.superseded() == []
    )


def test_restatement_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, workspace
):
    inputs = InputTables(spark, awkward_dir)
    disputes_df = inputs.evidence().disputes
    table = workspace.hub_figures
    published_df = decided(
        inputs.using(disputes=inputs["disputes"].filter("sheet_url = 'c'"))
    )
    publish_hub_metrics(published_df, table)
    original_rows = set(unordered(table.read()))
    recomputed_table = KeyedTable(spark, workspace.root / "recount", table.keys)
    publish_hub_metrics(decided(inputs), recomputed_table)
    expected_rows = unordered(recomputed_table.read())

    changes_df = restate_hub_metrics(published_df, disputes_df, 1, table)
    assert changes_df.count() == len(set(expected_rows) - original_rows) > 0
    assert unordered(table.read()) == expected_rows
    assert restate_hub_metrics(published_df, disputes_df, 1, table).count() == 0
    assert unordered(table.read()) == expected_rows


def test_months_are_computed_independently_and_overwritten_in_place(given, workspace):
    rows = [
        attempt(1, attempt_date=date(2022, 11, 30)),
        attempt(2, order_id=1, tracking_id="P1"),
    ]
    exports = workspace.exports
    assert publish_months(given(attempts=rows), exports) == ["2022_11", "2022_12"]
    paths = exports.paths()
    november_files = set(Path(exports.path("hub_dashboard", "2022_11")).iterdir())
    assert len(paths) == 2 * 8

    dispute = {"waypoint_id": 2, "status": "Corrected", "sheet_url": "disputes"}
    disputed_inputs = given(attempts=rows, disputes=[dispute], sheet_manifest=MANIFEST)
    assert publish_months(disputed_inputs, exports, first=date(2022, 12, 31)) == [
        "2022_12"
    ]
    assert (
        exports.paths() == paths
        and set(Path(exports.path("hub_dashboard", "2022_11")).iterdir())
        == november_files
    )
    (row,) = csv_rows(exports.find("hub_dashboard", "2022_12"))
    assert (
        row["first_attempt_date"],
        row["fake_fail_orders"],
        row["confirmed_orders"],
    ) == (str(DAY), "1", "0")
