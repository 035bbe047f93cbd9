"""Storage for audit state that persists between runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from doorstep.runtime.files import Folder
from doorstep.runtime.scratch import create_scratch_folder
from doorstep.sources.exports import ExportStore
from doorstep.sources.tables import DatePartitionedTable, KeyedTable, SnapshotTable
from doorstep.sources.versions import VersionedFolder, find_outputs


class Workspace:
    """The tables and exports of one audit, under a single root directory on shared storage.

    The last ``keep`` superseded versions of each output are retained for in-flight readers.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 0) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.keep = keep

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace scoped to the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def attempts(self) -> DatePartitionedTable:
        """The raw store: attempts as ingested, before cleaning."""
        return DatePartitionedTable(self.spark, self.root / "attempts", self.keep)

    @property
    def quarantine(self) -> DatePartitionedTable:
        """Rejected feed records with their raw text and rejection reason, partitioned by ``feed_day``."""
        return DatePartitionedTable(
            self.spark, self.root / "quarantine", self.keep, day="feed_day"
        )

    @property
    def inbox(self) -> SnapshotTable:
        """Staging table for records from watched files that are not yet confirmed as stored."""
        return SnapshotTable(self.spark, self.root / "inbox")

    @property
    def decided(self) -> DatePartitionedTable:
        """Cleaned attempts with their verdicts."""
        return DatePartitionedTable(self.spark, self.root / "decided", self.keep)

    @property
    def volume(self) -> SnapshotTable:
        """The latest volume for each hub-day."""
        return SnapshotTable(self.spark, self.root / "volume", self.keep)

    @property
    def profile(self) -> SnapshotTable:
        """The data profile from the last report run."""
        return SnapshotTable(self.spark, self.root / "profile", self.keep)

    @property
    def volume_gap(self) -> SnapshotTable:
        """The volume reconciliation from the last report run."""
        return SnapshotTable(self.spark, self.root / "volume_gap", self.keep)

    @property
    def hub_figures(self) -> KeyedTable:
        """Published metrics per hub-day that late-arriving disputes can change."""
        return KeyedTable(
            self.spark, self.root / "hub_figures", ["first_attempt_date", "hub_id"]
        )

    @property
    def summaries(self) -> DatePartitionedTable:
        """Sketches of the distinct IDs per day and hub."""
        return DatePartitionedTable(self.spark, self.root / "summaries", self.keep)

    @property
    def model(self) -> SnapshotTable:
        """The parameters and categories of the naive Bayes classifier."""
        return SnapshotTable(self.spark, self.root / "model", self.keep)

    def rival(self, name: str) -> VersionedFolder:
        """Return the versioned folder for the named challenger model."""
        return VersionedFolder(self.spark, self.root / f"rivals/{name}", self.keep)

    @property
    def suspects(self) -> SnapshotTable:
        """Undecided attempts classified as fake fails in the last scoring run."""
        return SnapshotTable(self.spark, self.root / "suspects", self.keep)

    @property
    def exports(self) -> ExportStore:
        """CSV exports of the reports, dashboard copies and audit sample."""
        return ExportStore(self.spark, self.root / "exports", self.keep)

    def recover(self) -> None:
        """Complete an interrupted job's pending swaps and reclaim storage this application no longer needs."""
        self.exports.finish_swaps()
        for output in find_outputs(self.spark, self.root.path, self.keep):
            output.reclaim()

    def superseded(self) -> list[str]:
        """List superseded and orphaned folders from earlier applications. The workspace never deletes them."""
        outputs = find_outputs(self.spark, self.root.path, self.keep)
        return [path for output in outputs for path in output.superseded()]
