import pytest

from doorstep.cli import main
from doorstep.sources.exports import SAMPLE_EXPORT
from tests.comparison import assert_matches_sql
from tests.rows import unordered
from tests.stops import simulate_restart

FEED_HEADER = "order_id,waypoint_id,hub_id,tracking_id,attempt_date"

TOTALS_AFTER_INGEST_SQL = """
WITH ingested AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY origin, origin_row) AS row_id, * EXCLUDE (origin, origin_row)
    FROM ({{ingest_feeds}})
)
SELECT * FROM (
    WITH attempts AS (SELECT * FROM ingested)
    SELECT attempt_date, count(*) AS decided_rows, count(DISTINCT waypoint_id) AS total_attempts,
           count(DISTINCT waypoint_id) FILTER (final_result = 1) AS confirmed_attempts,
           count(label) AS training_rows, count(*) FILTER (role = 'candidate') AS candidates,
           count(*) FILTER (prediction = 1) AS suspects
    FROM ({{attempt_roles}}) LEFT JOIN ({{score_candidates}}) USING (row_id, waypoint_id)
    GROUP BY attempt_date
)
"""


def test_cli_runs_pipeline_from_ingestion_to_sample_export(
    awkward_dir, workspace, tmp_path, capsys
):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(f"{FEED_HEADER}\n1,1,1,P1,2022-10-07\n")
    path_args = ["--workspace", workspace.root.path, "--data", awkward_dir]
    assert (
        main(
            [
                "ingest",
                str(feed_path),
                "--start-from",
                f"{awkward_dir}/attempts.parquet",
                *path_args[:2],
            ]
        )
        == 0
    )
    assert (
        main(["report", *path_args, "--to", "2022-10-31", "--write-to", "2022-10-07"])
        == 0
    )
    assert main(["train", *path_args]) == 0
    assert main(["sample", *path_args, "--seed", "7"]) == 0
    assert main(["train", *path_args, "--from", "2030-01-01"]) == 1

    last_day_df = workspace.decided.read().filter("attempt_date >= '2022-10-07'")
    assert unordered(last_day_df.select("origin", "tracking_id")) == [
        ("feed:feed.csv", "P1")
    ]
    assert workspace.exports.find(SAMPLE_EXPORT).read().count() > 0
    assert (
        workspace.profile.read().count() > 0
        and workspace.volume_gap.read().count() == 1
    )
    capsys.readouterr()
    main(["exports", *path_args[:2]])
    export_paths = capsys.readouterr().out.splitlines()
    assert len(export_paths) == 9 and any(
        path.endswith("/hub_report_2022_10.csv") for path in export_paths
    )


def test_cli_incremental_and_maintenance_commands_work_from_empty_workspace(
    data_dir, workspace, tmp_path, capsys
):
    for waypoint_id, feed_name in enumerate(("north", "south")):
        (tmp_path / feed_name).mkdir()
        (tmp_path / feed_name / f"{feed_name}.csv").write_text(
            f"{FEED_HEADER}\n1,{waypoint_id},1,P1,2022-10-07\n"
        )
    path_args = ["--workspace", workspace.root.path, "--data", data_dir()]
    main(
        [
            "daily",
            *path_args,
            "--run-id",
            "1",
            "--feeds",
            f"{tmp_path}/north/*.csv",
            "--stop-after",
            "ingest",
        ]
    )
    main(["rerun", *path_args])
    simulate_restart()
    main(["watch", str(tmp_path / "south"), *path_args[:2]])
    main(["rerun", *path_args])
    assert unordered(workspace.decided.read().select("waypoint_id")) == [(0,), (1,)]

    capsys.readouterr()
    main(["superseded", *path_args[:2]])
    assert capsys.readouterr().out.count("decided/write=") == 1
    main(["recover", *path_args[:2]])
    main(["stock", *path_args[:2]])
    assert "|adjudicate_attempts|2|3|" in capsys.readouterr().out.replace(" ", "")
    main(["query", "period_label", *path_args[2:]])
    assert "month_span" in capsys.readouterr().out
