"""Tests for feed file ingestion. All feeds, including their malformed records, are synthetic."""

from datetime import date

import pytest

from doorstep.period import Period
from doorstep.plans.ingest import read_daily_attempts, ingest_files, initialize_store
from doorstep.sources.lines import read_feed_files
from tests.rows import attempt, unordered

FEEDS = {
    "friday.csv": (
        "\ufefforder_id,waypoint_id,hub_id,tracking_id,attempt_date,count_call_log,No Record\n"
        "1,1,5,P1,2022-11-11,3,0\n"
        "1.0,1,5,P1,2022-11-11,0,1\n"
        "2,2,5,P2,2022-11-11,,-\n"
        "3,3,#REF!,P3,2022-11-10,0,0\n"
    ),
    "saturday.csv": (
        "attempt_date,Unnamed: 0,tracking_id,hub_id,waypoint_id,order_id,count_call_log\n"
        '2022-11-12,0,"P,\n4",5,4,4,0\n'
        ",,,,,,\n"
        "2022-11-11,1,P1,5,1,1,2\n"
        "2022-11-12,2,P5\n"
    ),
}
EXPECTED_RAW_STORE = [
    ("feed:friday.csv", 3, "P1", "1", "1"),
    ("feed:friday.csv", 4, "P2", "0", "-"),
    ("feed:saturday.csv", 2, "P,\n4", None, None),
    ("feed:saturday.csv", 4, "P1", "0", None),
    ("store", 1, "P7", "0", "0"),
    ("store", 3, None, None, None),
]
EXPECTED_QUARANTINE = [
    ("friday.csv", date(2022, 11, 11), 5, "hub_id", "3,3,#REF!,P3,2022-11-10,0,0"),
    ("saturday.csv", date(2022, 11, 12), 3, "blank", ",,,,,,"),
    ("saturday.csv", date(2022, 11, 12), 5, "malformed", "2022-11-12,2,P5"),
]


@pytest.fixture
def landing(tmp_path, given, workspace):
    existing_rows = [attempt(7, attempt_date=date(2022, 11, day)) for day in (10, 11)]
    initialize_store(given(attempts=[*existing_rows, {}])["attempts"], workspace)
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


def assert_ingested(workspace):
    columns = (
        "origin",
        "row_id",
        "tracking_id",
        "no_standard_call",
        "no_connected_call",
    )
    assert unordered(workspace.attempts.read().select(*columns)) == EXPECTED_RAW_STORE
    assert unordered(workspace.quarantine.read()) == EXPECTED_QUARANTINE


def test_ingest_overwrites_date_partitions_and_is_idempotent(landing, workspace):
    for name, text in FEEDS.items():
        (landing / name).write_text(text, encoding="utf-8")
    for _ in range(2):
        ingest_files([str(landing / name) for name in FEEDS], workspace)
        assert_ingested(workspace)


def test_unclosed_quote_quarantines_one_record_until_file_is_corrected(
    tmp_path, workspace
):
    header = "order_id,waypoint_id,hub_id,tracking_id,attempt_date,reason\n"
    valid_csv = header + "".join(
        f"{n},{n},1,P{n},2022-12-12,reason {n}\n" for n in range(1000)
    )
    path = tmp_path / "feed.csv"
    path.write_text(valid_csv.replace("reason 2\n", '"reason 2\n'))
    ingest_files([str(path)], workspace)
    attempts_df = workspace.attempts.read()
    assert (
        attempts_df.filter("row_id = order_id + 2").count()
        == attempts_df.count()
        == 999
    )
    rejected_row = (
        "feed.csv",
        date(2022, 12, 12),
        4,
        "malformed",
        '2,2,1,P2,2022-12-12,"reason 2',
    )
    assert unordered(workspace.quarantine.read()) == [rejected_row]

    path.write_text(valid_csv)
    ingest_files([str(path)], workspace)
    assert (workspace.attempts.read().count(), workspace.quarantine.read().count()) == (
        1000,
        0,
    )


def test_daily_files_are_filtered_by_name_and_parsed_with_per_file_headers(
    tmp_path, workspace
):
    current_header = "Không có cuộc gọi thành công,order_id,waypoint_id,hub_id,tracking_id,attempt_date\n"
    files = {
        "2022-11-11.csv": FEEDS["friday.csv"],
        "north [2] 2022-11-12.csv": f"{current_header}1,4,4,5,P4,2022-11-12\n0,5,5,5,P5,2022-11-13\n",
        "empty 2022-11-12.csv": current_header,
        **dict.fromkeys(
            ["2022-11-13.csv", "2022-02-30.csv", "backup.csv"], "never\nopened,at all\n"
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    attempts_df = read_daily_attempts(
        str(tmp_path), workspace, Period(last=date(2022, 11, 12))
    )
    assert unordered(
        attempts_df.select("tracking_id", "row_id", "no_connected_call")
    ) == [
        ("P1", 2, "0"),
        ("P1", 3, "1"),
        ("P2", 4, "-"),
        ("P4", 2, "1"),
    ]
    assert unordered(workspace.quarantine.read().drop("line")) == [
        ("2022-11-11.csv", date(2022, 11, 11), 5, "hub_id")
    ]
    assert (
        read_daily_attempts(str(tmp_path), workspace, Period(date(2030, 1, 1))).count()
        == 0
    )


def test_multiline_field_does_not_shift_daily_file_record_numbers(tmp_path, workspace):
    multiline_reason = "9,9,9,P9,2022-12-12,no record\n" * 100_010
    records = [
        f'1,1,1,P1,2022-12-12,"{multiline_reason}"',
        '2,2,1,P2,2022-12-12,"unclosed',
        "3,3,1,P3,2022-12-12,short",
    ]
    header = "order_id,waypoint_id,hub_id,tracking_id,attempt_date,reason"
    (tmp_path / "2022-12-12.csv").write_text("\n".join([header, *records]))
    attempts_df = read_daily_attempts(str(tmp_path), workspace)
    assert unordered(attempts_df.select("row_id", "reason")) == [
        (2, multiline_reason),
        (4, "short"),
    ]
    assert unordered(workspace.quarantine.read().select("line_no", "rejection")) == [
        (3, "malformed")
    ]
