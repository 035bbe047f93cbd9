"""Published CSV exports: reports, their dashboard variants and the audit sample."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from threading import Lock
from time import time_ns

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from doorstep.operators.shaping import period_label, project_columns, sort_by_time
from doorstep.runtime.files import Folder
from doorstep.runtime.session import changed_settings
from doorstep.sources.csv import read_csv, write_csv
from doorstep.sources.digests import have_same_records
from doorstep.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Without this, a cached sort keeps every shuffle partition and writes one file for each.
_COALESCE_CACHED_PARTITIONS_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_config_lock = Lock()

SAMPLE_EXPORT = "audit_sample"

# Columns of the review template that auditors fill in, in template order.
REVIEW_TEMPLATE_COLUMNS = tuple("""
    tracking_id callee attempt_datetime reason pod_photo hub_id hub_name region driver_id
    driver_name driver_contact transaction_id waypoint_id waypoint_photo_id order_id route_id
    attempt_date reason_no late_attempt too_few_calls calls_too_close call_after_fail
    ring_too_short no_connected_call result link_to_search_callee count_call_log fail_pod_reason
    sales_channel driver_type in_outage final_result dispute_upheld bug_reported no_standard_call
    no_pod_photo disputed count_valid_call_log shipper_id shipper_name first_attempt_date
    """.split())


@dataclass(frozen=True)
class Export:
    """A published table, stored as a directory of CSV files ordered by file name."""

    spark: SparkSession
    label: str | None
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return read_csv(self.spark, [self.path], self.schema)


class _ExportLocation:
    """The stable target path of an export, with its version log in a hidden sibling directory.

    A new copy is staged in the log directory and committed once fully written. Two renames then swap it
    with the copy at the target path. The swap is pending while the latest copy is still staged, and
    the next reader or writer can tell which rename remains by checking whether the target path exists.
    """

    def __init__(self, exports: ExportStore, name: str, title: str) -> None:
        self._root = exports.root
        self._fixed = f"{name}/{title}"
        self._hidden = f"{name}/_{title}"
        self.log = VersionedFolder(
            exports.spark, exports.root / self._hidden, exports.keep
        )

    def publish(self, rows: DataFrame, label: str | None) -> Export:
        base = self.finish()
        if not base.number and self._root.has(self._fixed):
            raise FileExistsError(
                f"{self._root / self._fixed} is in the way, and was not published from here"
            )
        with self.log.writing(base) as staging_dir:
            write_csv(rows, self.log.root / staging_dir)
            parts = (
                base.parts
                if self._repeats_inherited(base, staging_dir, rows.schema)
                else {"copy": staging_dir}
            )
            self.log.publish(
                base, parts, label=label, schema=rows.schema.jsonValue(), time=time_ns()
            )
        return self._export(self.finish())

    def finish(self) -> Version:
        """Complete any pending swap and clean up the replaced copy. Only the writer may call this."""
        version = self.log.current()
        if self._holds_former(version):
            self._root.rename(
                self._fixed, self._home(self.log.version(version.number - 1))
            )
        self._move_in(version)
        self.log.reclaim()
        return version

    def find(self) -> Export:
        """Return the complete export at the target path. Readers may promote a staged copy, but never displace one."""
        version = self.log.published()
        if self._holds_former(version):
            return self._export(self.log.version(version.number - 1))
        self._move_in(version)
        return self._export(version)

    def _repeats_inherited(
        self, base: Version, staging_dir: str, schema: StructType
    ) -> bool:
        """Return whether the staged copy matches the one a previous process left at the target path.

        This process can delete only its own copy, so a rerun uses extra storage only for changed data.
        """
        if not self._root.has(self._fixed) or self.log.root.is_own(base.parts["copy"]):
            return False
        existing = self._export(base)
        if existing.schema.simpleString() != schema.simpleString():
            return False
        try:
            return have_same_records(
                self.log.spark, existing.path, self.log.root / staging_dir
            )
        except Py4JJavaError:
            log.warning(
                "%s could not be compared with its new copy, and is replaced",
                existing.path,
            )
            return False

    def _home(self, version: Version) -> str:
        return f"{self._hidden}/{version.parts['copy']}"

    def _is_waiting(self, version: Version) -> bool:
        return version.number > 0 and self._root.has(self._home(version))

    def _holds_former(self, version: Version) -> bool:
        # Check the target path first so that a concurrently promoted copy is not mistaken for the previous one.
        return self._root.has(self._fixed) and self._is_waiting(version)

    def _move_in(self, version: Version) -> None:
        if not self._is_waiting(version):
            return
        try:
            self._root.rename(self._home(version), self._fixed)
        except (OSError, Py4JJavaError):
            # A reader and the writer may race on this rename. Only one needs to succeed.
            if self._is_waiting(version):
                raise

    def _export(self, version: Version) -> Export:
        schema = StructType.fromJson(version.facts["schema"])
        return Export(
            self.log.spark, version.facts["label"], self._root / self._fixed, schema
        )


class ExportStore:
    """The published exports under one root directory.

    An export's path is derived from its name and label, so dashboards can rely on it. Publishing swaps in
    a complete copy and leaves other labels, such as earlier months, untouched. If a job is interrupted,
    ``find`` still returns a complete export, either the previous or the new one. Superseded copies are
    deleted or listed as in ``VersionedFolder``, except for the last ``keep``. An export from a previous
    process stays in place if the new one has the same records in the same order.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 0) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.keep = keep

    def path(self, name: str, label: str | None = None) -> str:
        """Return the export's target path, whether or not it exists yet."""
        return self.root / f"{name}/{_build_export_name(name, label)}"

    def publish(self, name: str, label: str | None, rows: DataFrame) -> Export:
        return _ExportLocation(self, name, _build_export_name(name, label)).publish(
            rows, label
        )

    def find(self, name: str, label: str | None = None) -> Export:
        """Return the export with the given label, defaulting to the most recently published one."""
        locations = [] if label else self._places(name)
        fallback = _ExportLocation(self, name, _build_export_name(name, label))
        return max(
            locations,
            key=lambda location: location.log.current().facts["time"],
            default=fallback,
        ).find()

    def names(self) -> list[str]:
        """Return the names that have at least one published export."""
        return [
            name for name in self.root.names(folders_only=True) if self._places(name)
        ]

    def find_all(self, name: str) -> list[Export]:
        """Return all exports with the given name, ordered by label."""
        return [location.find() for location in self._places(name)]

    def paths(self) -> list[str]:
        """Return the directories of all current exports."""
        return [export.path for name in self.names() for export in self.find_all(name)]

    def finish_swaps(self) -> None:
        """Complete all swaps left pending by an interrupted job."""
        for name in self.root.names(folders_only=True):
            for location in self._places(name):
                location.finish()

    def _places(self, name: str) -> list[_ExportLocation]:
        log_dirs = (
            entry
            for entry in self.root.names(name, folders_only=True)
            if entry.startswith(f"_{name}")
        )
        locations = (
            _ExportLocation(self, name, entry.removeprefix("_")) for entry in log_dirs
        )
        return [location for location in locations if location.log.exists()]


def _build_export_name(name: str, label: str | None) -> str:
    return f"{name}_{label}.csv" if label else f"{name}.csv"


def _sort_by_date(report: DataFrame, date_col: str) -> DataFrame:
    string_cols = [
        field.name
        for field in report.schema
        if field.dataType.simpleString() == "string"
    ]
    id_cols = [name for name in report.columns if name.endswith("_id")]
    return sort_by_time(report, date_col, [*id_cols, *string_cols])


def _drop_array_columns(report: DataFrame) -> DataFrame:
    array_cols = [
        field.name for field in report.schema if isinstance(field.dataType, ArrayType)
    ]
    return project_columns(report, drop=array_cols)


def _get_latest_month(report: DataFrame, date_col: str) -> str | None:
    return period_label(report, date_col).first()["last_month"]


def export_report(
    report: DataFrame, name: str, date_col: str, exports: ExportStore
) -> Export:
    """Publish a report sorted by its date column and labeled with its latest month.

    The report is evaluated more than once, so pass a materialized DataFrame.
    """
    return exports.publish(
        name, _get_latest_month(report, date_col), _sort_by_date(report, date_col)
    )


def export_dashboard(
    report: DataFrame, name: str, date_col: str, exports: ExportStore
) -> Export:
    """Publish a materialized report like ``export_report``, but without its evidence array columns."""
    return export_report(_drop_array_columns(report), name, date_col, exports)


def export_with_dashboard(
    report: DataFrame,
    prefix: str,
    date_col: str,
    exports: ExportStore,
    label: str | None = None,
) -> dict[str, Export]:
    """Publish a materialized report as ``<prefix>_report`` and ``<prefix>_dashboard``, sorting only once."""
    label = label or _get_latest_month(report, date_col)
    with _config_lock, changed_settings(
        report.sparkSession, _COALESCE_CACHED_PARTITIONS_CONFIG
    ):
        sorted_df = _sort_by_date(report, date_col).persist(StorageLevel.DISK_ONLY)
    try:
        outputs = {
            f"{prefix}_report": sorted_df,
            f"{prefix}_dashboard": _drop_array_columns(sorted_df),
        }
        return {name: exports.publish(name, label, df) for name, df in outputs.items()}
    finally:
        sorted_df.unpersist()


def export_date_range(
    rows: DataFrame,
    name: str,
    date_col: str,
    exports: ExportStore,
    label: str | None = None,
) -> Export:
    """Publish a table sorted by its date column, labeled by default with its first and last month."""
    label = label or period_label(rows, date_col).first()["month_span"]
    return exports.publish(name, label, _sort_by_date(rows, date_col))


def export_sample(sample: DataFrame, exports: ExportStore) -> Export:
    """Publish the audit sample with the review template columns first."""
    return exports.publish(
        SAMPLE_EXPORT, None, project_columns(sample, first=REVIEW_TEMPLATE_COLUMNS)
    )
