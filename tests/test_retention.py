"""Tests for retention: which superseded directories are deleted or only listed, and what a storage audit finds."""

from datetime import date
from pathlib import Path
from shutil import copytree

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from doorstep.cli import main
from doorstep.model.bayes import load_model
from doorstep.queries.common import decided
from doorstep.runtime.files import Folder
from doorstep.runtime.scratch import materialize
from doorstep.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    NoRowsError,
    SnapshotTable,
)
from tests.rows import create_df, unordered
from tests.stops import killed_before, simulate_restart

MONDAY = date(2022, 12, 5)
TUESDAY = date(2022, 12, 6)


def create_daily_df(spark, *rows):
    return create_df(spark, "attempt_date date, n int", rows).coalesce(1)


def list_partition_dirs(root, day):
    return sorted(Path(root).glob(f"*/attempt_date={day}"))


@pytest.mark.parametrize("keep", [0, 2])
def test_repeated_overwrites_retain_configured_versions_and_unrelated_files(
    spark, tmp_path, keep
):
    table = DatePartitionedTable(spark, str(tmp_path), keep)
    table.replace_days(create_daily_df(spark, (MONDAY, 0), (TUESDAY, 0)))
    (tmp_path / "write=by-hand").mkdir()
    (tmp_path / "notes.txt").write_text("not the library's")
    monday_files = list(list_partition_dirs(tmp_path, MONDAY)[0].iterdir())
    snapshot_dfs = []
    for n in range(1, 11):
        snapshot_dfs.append(table.read())
        table.replace_days(create_daily_df(spark, (TUESDAY, n)))
    assert (
        len(list_partition_dirs(tmp_path, TUESDAY)) == 1 + keep
        and table.superseded() == []
    )
    assert all(
        path.exists()
        for path in [*monday_files, tmp_path / "write=by-hand", tmp_path / "notes.txt"]
    )
    assert unordered([*snapshot_dfs, table.read()][-1 - keep]) == [
        (MONDAY, 0),
        (TUESDAY, 10 - keep),
    ]


def test_replaced_source_partitions_are_deleted_and_other_sources_are_retained(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.add_sources(
        create_daily_df(spark, (MONDAY, 1), (MONDAY, 2), (TUESDAY, 2)), expr("'s' || n")
    )
    table.add_sources(
        create_daily_df(spark, (MONDAY, 2)), expr("'s' || n"), withdrawn={"s2"}
    )
    assert unordered(table.read()) == [(MONDAY, 1), (MONDAY, 2)]
    assert sorted(path.name for path in tmp_path.glob("*/*/_source=*")) == [
        "_source=s1",
        "_source=s2",
    ]


def test_superseded_partition_from_previous_process_is_listed_but_not_deleted(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_days(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 1)))
    (superseded_dir,) = list_partition_dirs(tmp_path, TUESDAY)
    simulate_restart()
    table.replace_days(create_daily_df(spark, (TUESDAY, 2)))
    table.reclaim()
    assert superseded_dir.exists() and table.superseded() == [str(superseded_dir)]


def test_overwrite_after_restart_stores_only_changed_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    schema = "attempt_date date, a int, b int"
    unchanged_rows = [(MONDAY, 1, 2), (MONDAY, 3, 4), (None, 5, 6)]
    for tuesday_rows in ([(1, None)], [(1, None)], [(None, 1)], [(None, 1), (None, 1)]):
        simulate_restart()
        unchanged_rows.reverse()
        df = create_df(
            spark, schema, [*unchanged_rows, *((TUESDAY, *row) for row in tuesday_rows)]
        )
        assert len(table.replace_days(df)) == 3 and unordered(
            table.read()
        ) == unordered(df)
    assert (
        len(list_partition_dirs(tmp_path, MONDAY)),
        len(list_partition_dirs(tmp_path, TUESDAY)),
        len(table.superseded()),
    ) == (1, 3, 2)


def test_superseded_command_excludes_retained_versions(spark, workspace, capsys):
    version_paths = []
    for n in range(3):
        simulate_restart()
        workspace.volume.replace(create_daily_df(spark, (MONDAY, n)))
        version_paths.append(
            workspace.volume.root / workspace.volume.current().parts["rows"]
        )
    for keep in range(3):
        main(["superseded", "--workspace", workspace.root.path, "--keep", str(keep)])
        assert capsys.readouterr().out.splitlines() == version_paths[: 2 - keep]


def test_failed_or_rejected_write_leaves_no_files(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_paths = set(tmp_path.iterdir())
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.replace(
            spark.range(0, 9, 1, 1).selectExpr(
                "IF(id = 8, raise_error('disk full'), id) AS id"
            )
        )
    with pytest.raises(NoRowsError):
        table.replace(spark.range(0), allow_empty=False)
    assert set(tmp_path.iterdir()) == original_paths


def test_uncommitted_write_is_orphaned_only_after_later_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with killed_before(SnapshotTable, "publish"):
        table.replace(spark.range(2))
    table.reclaim()
    assert len(list(tmp_path.glob("write=*"))) == 2 and table.superseded() == []
    with killed_before(Folder, "remove_own"):
        table.replace(spark.range(3))
    assert table.read().count() == 3 and len(table.superseded()) == 2
    table.reclaim()
    assert len(list(tmp_path.glob("write=*"))) == 1


def test_unowned_paths_cannot_be_deleted_via_metadata_or_argument(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    table = SnapshotTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(1))
    (owned_path,) = table.current().parts.values()
    for path in ("../precious", f"{owned_path}/../../precious", ""):
        table.publish(table.current(), {"stolen": path})
        with pytest.raises(PermissionError):
            table.root.remove_own(path)
    table.replace(spark.range(2))
    assert (tmp_path / "precious").exists()

    copied_table = SnapshotTable(
        spark, str(copytree(tmp_path / "table", tmp_path / "copy"))
    )
    copied_table.replace(spark.range(3))
    assert len(copied_table.superseded()) == 1


def test_compacted_parts_are_eventually_deleted_without_breaking_active_readers(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["attempt_date"], max_parts=2)
    table.upsert(create_daily_df(spark, (MONDAY, 0)))
    for n in range(1, 6):
        snapshot_df = table.read()
        table.upsert(create_daily_df(spark, (MONDAY, n)))
        assert (
            unordered(snapshot_df) == [(MONDAY, n - 1)]
            and len(list(tmp_path.glob("write=*"))) <= 3
        )
