"""Tests for replacing an export at a fixed path, including recovery from a crash at each step."""

from pathlib import Path

import pytest

from doorstep.runtime.files import Folder
from doorstep.sources.exports import (
    SAMPLE_EXPORT,
    ExportStore,
    export_dashboard,
    export_report,
    export_sample,
)
from tests.rows import DAY, create_df, values
from tests.stops import killed_before, simulate_restart

PUBLISHERS = {
    "hub_report": lambda df, exports: export_report(
        df, "hub_report", "attempt_date", exports
    ),
    "hub_dashboard": lambda df, exports: export_dashboard(
        df, "hub_dashboard", "attempt_date", exports
    ),
    SAMPLE_EXPORT: export_sample,
}
OLD, NEW = [1, 2], [3, 4, 5]

# Publish step -> (Folder method, call number, hub IDs a reader sees if the job crashes just before that call).
PUBLISH_STEPS = {
    "drafting the note": ("write_text", 1, OLD),
    "logging the new copy": ("rename", 1, OLD),
    "moving the old copy away": ("rename", 2, OLD),
    "moving the new copy in": ("rename", 3, NEW),
    "freeing the old copy": ("remove_own", 1, NEW),
}


def create_hubs_df(spark, hub_ids):
    df = create_df(
        spark, "attempt_date date, hub_id bigint", [(DAY, hub_id) for hub_id in hub_ids]
    )
    return df.selectExpr("*", "'a further column' AS note") if hub_ids == NEW else df


def read_exported_hub_ids(exports, name):
    return values(exports.find(name).read(), "hub_id", by="hub_id")


def list_data_folders(exports):
    return {str(file.parent) for file in Path(exports.root.path).rglob("part-*.csv")}


@pytest.mark.parametrize("step", PUBLISH_STEPS)
@pytest.mark.parametrize("name", PUBLISHERS)
def test_publish_is_atomic_on_crash_at_any_step(spark, workspace, name, step):
    publish, exports, (method, call, expected) = (
        PUBLISHERS[name],
        workspace.exports,
        PUBLISH_STEPS[step],
    )
    path = publish(create_hubs_df(spark, OLD), exports).path
    with killed_before(Folder, method, call):
        publish(create_hubs_df(spark, NEW), exports)
    assert (read_exported_hub_ids(exports, name), exports.paths()) == (expected, [path])

    publish(create_hubs_df(spark, NEW), exports)
    assert (
        read_exported_hub_ids(exports, name),
        list_data_folders(exports),
        workspace.superseded(),
    ) == (NEW, {path}, [])


@pytest.mark.parametrize("call", [2, 3])
@pytest.mark.parametrize("same_program", [True, False])
def test_recovery_completes_logged_swap_and_deletes_or_lists_old_version(
    spark, workspace, call, same_program
):
    exports = workspace.exports
    path = exports.publish("counts", "2022_12", create_hubs_df(spark, OLD)).path
    with killed_before(Folder, "rename", call):
        exports.publish("counts", "2022_12", create_hubs_df(spark, NEW))
    if not same_program:
        simulate_restart()
    workspace.recover()
    superseded_paths = workspace.superseded()
    assert list_data_folders(exports) == {path, *superseded_paths} and len(
        superseded_paths
    ) == (not same_program)
    assert read_exported_hub_ids(exports, "counts") == NEW


def test_publish_succeeds_when_concurrent_reader_completes_swap_first(spark, workspace):
    class ReadBeforeRenameFolder(Folder):
        def rename(self, name, new_name):
            assert read_exported_hub_ids(workspace.exports, "counts") == (
                NEW if new_name == "counts/counts.csv" else OLD
            )
            super().rename(name, new_name)

    exports = workspace.exports
    path = exports.publish("counts", None, create_hubs_df(spark, OLD)).path
    exports.root = ReadBeforeRenameFolder(spark, exports.root.path)
    exports.publish("counts", None, create_hubs_df(spark, NEW))
    assert (
        read_exported_hub_ids(workspace.exports, "counts"),
        list_data_folders(exports),
    ) == (NEW, {path})


def test_publish_does_not_overwrite_unmanaged_directory(spark, workspace):
    unmanaged_dir = Path(workspace.exports.path("counts"))
    unmanaged_dir.mkdir(parents=True)
    with pytest.raises(FileExistsError):
        workspace.exports.publish("counts", None, create_hubs_df(spark, OLD))
    with pytest.raises(FileNotFoundError):
        workspace.exports.find("counts")
    assert list(unmanaged_dir.parent.rglob("*")) == [unmanaged_dir]


def test_find_returns_latest_export_and_retention_applies_per_label(spark, tmp_path):
    exports = ExportStore(spark, str(tmp_path), keep=1)
    for hub_id, label in enumerate(["2022_11", "2022_11", "2022_12", "2022_11"]):
        exports.publish("counts", label, create_hubs_df(spark, [hub_id]))
    assert (
        read_exported_hub_ids(exports, "counts"),
        len(list_data_folders(exports)),
    ) == ([3], 3)


def counts(spark, num_partitions=1, hub_id="id"):
    return spark.range(0, 60, 1, num_partitions).selectExpr(
        f"{hub_id} AS hub_id", "'two\\nlines' AS note"
    )


def test_republish_after_restart_is_idempotent_regardless_of_partitioning(
    spark, workspace, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    exports = workspace.exports
    path = exports.publish("counts", "2022_11", counts(spark)).path
    december_path = exports.publish(
        "counts", "2022_12", create_hubs_df(spark, OLD)
    ).path
    original_files = sorted(Path(path).iterdir())
    for num_partitions in (1, 3, 7):
        simulate_restart()
        exports.publish("counts", "2022_11", counts(spark, num_partitions))
    assert sorted(Path(path).iterdir()) == original_files
    assert (list_data_folders(exports), workspace.superseded()) == (
        {path, december_path},
        [],
    )
    assert read_exported_hub_ids(exports, "counts") == list(range(60))

    exports.publish("counts", "2022_11", create_hubs_df(spark, NEW))
    assert (read_exported_hub_ids(exports, "counts"), len(workspace.superseded())) == (
        NEW,
        1,
    )


CHANGES = {
    "one cell": lambda spark: counts(spark, hub_id="IF(id = 0, 99, id)"),
    "the order": lambda spark: counts(spark, hub_id="59 - id"),
    "a column name": lambda spark: counts(spark).withColumnRenamed("note", "remark"),
    "all rows gone": lambda spark: counts(spark).limit(0),
}


@pytest.mark.parametrize("change", CHANGES)
def test_changed_data_replaces_export_after_restart(spark, workspace, change):
    workspace.exports.publish("counts", None, counts(spark))
    simulate_restart()
    changed_df = CHANGES[change](spark)
    assert (
        workspace.exports.publish("counts", None, changed_df).read().collect()
        == changed_df.collect()
    )
    assert len(workspace.superseded()) == 1


def test_manually_edited_export_is_replaced(spark, workspace):
    (part_file,) = Path(
        workspace.exports.publish("counts", None, counts(spark)).path
    ).glob("part-*.csv")
    part_file.write_text(part_file.read_text().replace("59", "95"))
    simulate_restart()
    workspace.exports.publish("counts", None, counts(spark))
    assert read_exported_hub_ids(workspace.exports, "counts") == list(range(60))


@pytest.mark.parametrize("method", ["write_text", "rename", "remove_own"])
def test_crash_during_noop_republish_preserves_export(spark, workspace, method):
    exports = workspace.exports
    path = exports.publish("counts", None, counts(spark)).path
    simulate_restart()
    with killed_before(Folder, method):
        exports.publish("counts", None, counts(spark))
    assert read_exported_hub_ids(exports, "counts") == list(range(60))
    exports.publish("counts", None, counts(spark))
    assert list_data_folders(exports) == {path}
