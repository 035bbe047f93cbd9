"""Test ingestion of feed files overwritten in place. All feeds, including malformed records, are synthetic."""

import os
from datetime import date
from threading import Event

import pytest
from pyspark.errors import AnalysisException

from doorstep.operators.keyed import get_row_id_columns
from doorstep.plans.ingest import (
    ingest_files,
    initialize_store,
    read_stored_and_rejected,
)
from doorstep.sources.digests import content_digests
from doorstep.sources.versions import VersionedFolder
from doorstep.streaming import watch
from doorstep.streaming.watch import FeedWatcher
from tests.rows import attempt, unordered
from tests.stops import killed_before, simulate_restart

SUNDAY, WEEK_1, WEEK_2 = (date(2022, 12, day) for day in (11, 12, 19))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "feeds [live]").mkdir()
    return tmp_path / "feeds [live]"


def write_feed_file(path, *records):
    """Write a CSV feed. Each record is either a (waypoint_id, attempt_date) tuple or a raw line."""
    lines = (
        record if isinstance(record, str) else "{0},{0},1,P,{1}".format(*record)
        for record in records
    )
    path.write_text(
        "\n".join(["order_id,waypoint_id,hub_id,tracking_id,attempt_date", *lines, ""])
    )


def content(workspace):
    """Map (feed_day, origin_row) to the waypoint ID for stored rows or the rejection reason for rejected rows."""
    rows = read_stored_and_rejected(workspace).collect()
    outcomes = {
        (row["feed_day"], row["origin_row"]): row["rejection"] or row["waypoint_id"]
        for row in rows
    }
    assert len(outcomes) == len(rows)
    return outcomes


def test_new_week_appends_and_correction_replaces_only_its_feed_day(
    folder, given, workspace
):
    initialize_store(
        given(
            attempts=[attempt(9, attempt_date=SUNDAY), attempt(8, attempt_date=None)]
        )["attempts"],
        workspace,
    )
    watcher = FeedWatcher(str(folder), workspace)
    feed_path = folder / "monday.csv"
    write_feed_file(feed_path, f"1,1,#REF!,P,{WEEK_1}", (2, WEEK_1))
    assert watcher.poll() == ["monday.csv"]
    write_feed_file(feed_path, (3, WEEK_2), (4, WEEK_1), (5, SUNDAY), "short")
    watcher.poll()
    week_1 = {(None, 2): 8, (WEEK_1, 2): "hub_id", (WEEK_1, 3): 2}
    assert content(workspace) == week_1 | {
        (WEEK_2, 2): 3,
        (WEEK_2, 3): 4,
        (WEEK_2, 4): 5,
        (WEEK_2, 5): "malformed",
    }
    stored_df = workspace.attempts.read()
    assert stored_df.select(get_row_id_columns(stored_df)).distinct().count() == 5

    write_feed_file(feed_path, (6, WEEK_2))
    watcher.poll()
    assert (
        content(workspace) == week_1 | {(WEEK_2, 2): 6} and workspace.superseded() == []
    )


def test_batch_ingest_preserves_quarantined_rows_from_previous_week(
    tmp_path, workspace
):
    for records in ([(1, WEEK_1), "lost"], ["mended", (2, WEEK_2)], [(2, WEEK_2)]):
        write_feed_file(tmp_path / "monday.csv", *records)
        ingest_files([str(tmp_path / "monday.csv")], workspace)
    assert unordered(workspace.quarantine.read()) == [
        ("monday.csv", WEEK_1, 3, "malformed", "lost")
    ]


def test_undated_feed_replaces_previous_undated_version(folder, given, workspace):
    initialize_store(given()["attempts"], workspace)
    for records, expected in (
        (["x", ",,,,"], {(None, 2): "malformed", (None, 3): "blank"}),
        ([], {}),
    ):
        write_feed_file(folder / "monday.csv", *records)
        FeedWatcher(str(folder), workspace).poll()
        assert content(workspace) == expected


def test_change_detection_depends_only_on_file_content(folder, workspace):
    watcher = FeedWatcher(str(folder), workspace)
    feed_path = folder / "monday.csv"
    for ignored_name in ("empty.csv", ".hidden.csv", "notes.txt"):
        (folder / ignored_name).write_text(
            "" if ignored_name == "empty.csv" else "order_id\n1\n"
        )
    assert watcher.poll() == []
    write_feed_file(feed_path, (1, WEEK_1), (2, WEEK_1))
    assert FeedWatcher(str(folder), workspace, quiet_seconds=600).poll() == []
    watcher.poll()
    os.utime(feed_path, (1_000, 1_000))
    assert watcher.poll() == []

    write_feed_file(feed_path, (2, WEEK_1), (1, WEEK_1))
    os.utime(feed_path, (1_000, 1_000))
    assert FeedWatcher(str(folder), workspace, trust_times=True).poll() == []
    assert watcher.poll() == ["monday.csv"] and content(workspace) == {
        (WEEK_1, 2): 2,
        (WEEK_1, 3): 1,
    }


def test_digest_is_independent_of_input_splits(spark, tmp_path, configure):
    lines = [f"line {number % 40}" for number in range(200)]
    for name, file_lines in (
        ("a b.csv", lines),
        ("same.csv", lines),
        ("turned.csv", lines[::-1]),
    ):
        (tmp_path / name).write_text("\n".join(file_lines))
    digests = content_digests(spark, [str(tmp_path)])
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    assert content_digests(spark, [str(tmp_path)]) == digests
    assert digests["a b.csv"] == digests["same.csv"] != digests["turned.csv"]


@pytest.mark.parametrize("publication", [2, 3, 4])
def test_crash_loses_no_data_when_file_is_overwritten_before_recovery(
    folder, workspace, publication
):
    write_feed_file(folder / "monday.csv", (1, WEEK_1), "x")
    with killed_before(VersionedFolder, "publish", publication):
        FeedWatcher(str(folder), workspace).poll()
    simulate_restart()
    write_feed_file(folder / "monday.csv", (2, WEEK_2))
    FeedWatcher(str(folder), workspace).poll()
    assert content(workspace) == {
        (WEEK_1, 2): 1,
        (WEEK_1, 3): "malformed",
        (WEEK_2, 2): 2,
    }


def test_file_modified_during_read_is_retried_on_next_poll(
    folder, workspace, monkeypatch
):
    original_reader = watch.read_feed_files
    files_read = []
    done = Event()

    def read_during_upload(spark, paths):
        lines = original_reader(spark, paths)
        files_read.append(os.path.basename(*paths))
        if len(files_read) == 1:
            write_feed_file(folder / "monday.csv", (1, WEEK_1))
        if len(files_read) == 3:
            done.set()
        return lines

    monkeypatch.setattr(watch, "read_feed_files", read_during_upload)
    write_feed_file(folder / "monday.csv", "1,1,1,P,20")
    write_feed_file(folder / "sunday.csv", (2, SUNDAY))
    FeedWatcher(str(folder), workspace, files_per_batch=1).watch(0.01, until=done)
    assert files_read == ["monday.csv", "sunday.csv", "monday.csv"]
    assert content(workspace) == {(WEEK_1, 2): 1, (SUNDAY, 2): 2}


@pytest.mark.parametrize("reader", ["content_digests", "read_feed_files"])
def test_watcher_tolerates_file_deleted_before_reupload(folder, workspace, reader):
    watcher = FeedWatcher(str(folder), workspace)
    feed_path = folder / "monday.csv"
    read_fn = getattr(watch, reader)

    def delete_then_read(spark, paths):
        feed_path.unlink()
        return read_fn(spark, paths)

    write_feed_file(feed_path, (1, WEEK_1))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(watch, reader, delete_then_read)
        assert watcher.poll() == []
    write_feed_file(feed_path, (1, WEEK_1))
    assert watcher.poll() == ["monday.csv"] and content(workspace) == {(WEEK_1, 2): 1}


def test_watcher_propagates_read_error_when_files_are_unchanged(
    folder, workspace, monkeypatch
):
    monkeypatch.setattr(
        watch,
        "content_digests",
        lambda spark, paths: spark.read.text(str(folder / "elsewhere")),
    )
    write_feed_file(folder / "monday.csv", (1, WEEK_1))
    with pytest.raises(AnalysisException):
        FeedWatcher(str(folder), workspace).poll()
