from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from doorstep.period import Period
from doorstep.runtime.concurrent import run_concurrently
from doorstep.runtime.files import Folder
from doorstep.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    IterativeCheckpointer,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_root,
)
from doorstep.sources.tables import DatePartitionedTable, KeyedTable, SnapshotTable
from tests.rows import create_df, unordered

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 12, day) for day in (5, 6, 7))


def create_daily_df(spark, *rows):
    return create_df(spark, "attempt_date date, n int", rows)


def test_replace_days_preserves_other_and_null_date_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_days(
        create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (TUESDAY, 2), (None, 3))
    )
    table.replace_days(create_daily_df(spark, (TUESDAY, 4), (WEDNESDAY, 5)))
    assert unordered(table.read()) == [
        (None, 3),
        (MONDAY, 1),
        (TUESDAY, 4),
        (WEDNESDAY, 5),
    ]


def test_read_prunes_partitions_outside_period(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_days(
        create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    )
    files = table.read(Period(TUESDAY, TUESDAY)).inputFiles()
    assert [Path(file).parent.name for file in files] == [f"attempt_date={TUESDAY}"]
    assert table.read(Period(date(2030, 1, 1))).collect() == []


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), keep=1)
    first_snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert unordered(table.read()) == [(10,), (11,), (12,)]
    assert unordered(first_snapshot_df) == [(0,), (1,), (2,)]
    assert (
        len(SnapshotTable(spark, str(tmp_path)).superseded()) == 1
        and table.superseded() == []
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_days(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    failing_df = table.read().withColumn(
        "n", expr("IF(n = 2, raise_error('disk full'), 9)")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.replace_days(failing_df)
    assert unordered(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_publish_from_stale_version_raises(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    stale_version = table.current()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(stale_version, {})
    assert table.read().count() == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path / "nothing")).read()


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["attempt_date"], max_parts=3)
    table.upsert(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    for _ in range(3):
        table.upsert(
            create_daily_df(spark, (TUESDAY, 0), (None, 4), (WEDNESDAY, 5)),
            removed="n = 0",
        )
        assert unordered(table.read()) == [(None, 4), (MONDAY, 1), (WEDNESDAY, 5)]
        assert len(table.current().parts) < 3


def test_compaction_rewrites_only_partitions_with_accumulated_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["attempt_date"], "attempt_date", max_parts=3
    )
    table.upsert(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_files = table.read(partitions=[MONDAY]).inputFiles()
    for n in (4, 5):
        table.upsert(create_daily_df(spark, (TUESDAY, n), (None, n)))
    assert (
        table.read(partitions=[MONDAY]).inputFiles() == monday_files
        and len(table.current().parts) == 3
    )
    assert unordered(table.read()) == [(None, 5), (MONDAY, 1), (TUESDAY, 5)]


def test_minor_compaction_preserves_base_part_and_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["attempt_date"], max_parts=3)
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        table.upsert(create_daily_df(spark, (day, 1)))
    (base_part,) = table.current().parts.values()

    table.upsert(create_daily_df(spark, (MONDAY, 0)), removed="n = 0")
    table.upsert(create_daily_df(spark, (TUESDAY, 2)))
    assert (
        base_part in table.current().parts.values() and len(table.current().parts) == 2
    )
    assert unordered(table.read()) == [(TUESDAY, 2), (WEDNESDAY, 1)]

    table.upsert(create_daily_df(spark, (TUESDAY, 3)))
    (compacted_part,) = table.current().parts.values()
    assert spark.read.parquet(table.root / compacted_part).count() == 2
    assert unordered(table.read()) == [(TUESDAY, 3), (WEDNESDAY, 1)]


def test_iterative_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterativeCheckpointer(spark)
    first_df = checkpointer.materialize(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.materialize(first_df.selectExpr("id + 1 AS id")).count() == 3
    assert not any(Folder(spark, path).has("") for path in files)


def create_stub_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_root_must_be_configured_on_cluster():
    assert (
        get_checkpoint_root(
            create_stub_session("yarn", **{CHECKPOINT_DIR_KEY: "hdfs:///ck"})
        )
        == "hdfs:///ck"
    )
    assert get_checkpoint_root(create_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(create_stub_session("yarn"))


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_path = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_paths = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Folder(spark, path).has("") for path in scoped_paths)
    assert not any(Folder(spark, path).has("") for path in scoped_paths)
    assert Folder(spark, unscoped_path).has("")
