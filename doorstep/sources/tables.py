"""Parquet tables that support full overwrite, date partition overwrite or upsert by key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, spark_partition_id
from pyspark.sql.types import StructType

from doorstep.operators.shaping import filter_date_range, union_by_name
from doorstep.operators.sieve import split_duplicate_candidates
from doorstep.period import ALL_DATES, Period
from doorstep.runtime.frames import fits_broadcast_threshold, create_empty_df
from doorstep.runtime.scratch import create_parquet_writer
from doorstep.runtime.session import listing_in_bulk, limit_split_size
from doorstep.sources.versions import Version, VersionedFolder, get_write_dirs

# Skip the shuffle by date if output files would average at least this many rows without it.
_MIN_FILE_ROWS = 5000
# Without the shuffle, each task sorts its entire input by date, so cap the input split size.
_MAX_SPLIT_BYTES = 48 << 20

DEFAULT_PARTITION = "0"
"""The ``partition_by`` expression for an unpartitioned keyed table."""


class NoRowsError(ValueError):
    """Raised when an overwrite would empty a table that requires rows. The table is left unchanged."""


def _get_partition_name(name: str) -> str:
    """Extract the partition from a part name: ``<partition>``, or ``<partition>/<suffix>`` if it can have several."""
    return name.partition("/")[0]


def _get_partition_parts(version: Version, partitions: Iterable[object]) -> list[str]:
    partition_names = set(map(str, partitions))
    return [
        part
        for name, part in version.parts.items()
        if _get_partition_name(name) in partition_names
    ]


def _exclude_partitions(
    version: Version, partitions: Collection[str]
) -> dict[str, str]:
    return {
        name: part
        for name, part in version.parts.items()
        if _get_partition_name(name) not in partitions
    }


class _ParquetTable(VersionedFolder):
    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before the first write."""
        base = self.current()
        if base.number == 0:
            self.publish(base, {}, schema=schema.jsonValue())

    def _scan(
        self, parts: Iterable[str], schema: StructType, *extra_exprs: str
    ) -> DataFrame:
        # A single scan can only read directories with the same partition layout.
        paths_by_depth = defaultdict(list)
        for part in parts:
            paths_by_depth[part.count("/")].append(self.root / part)
        if not paths_by_depth:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        with listing_in_bulk(self.spark):
            scans = [reader.parquet(*paths) for paths in paths_by_depth.values()]
        return union_by_name(
            [scan.selectExpr(*schema.names, *extra_exprs) for scan in scans]
        )

    def _digests(self, parts: Iterable[str], schema: StructType) -> dict[str, tuple]:
        """Return the row count and two sums of row hashes for each non-empty part."""
        hash_args = ", ".join(f"{name}, {name} IS NULL" for name in schema.names)
        checksums = (
            expr(f"sum(cast(xxhash64({seed}, {hash_args}) AS decimal(20)))")
            for seed in (1, 2)
        )
        df = self._scan(
            parts,
            schema,
            "regexp_extract(_metadata.file_path, '.*/(write=.*)/', 1) AS _part",
        )
        return {
            part: tuple(digest)
            for part, *digest in df.groupBy("_part")
            .agg(count("*"), *checksums)
            .collect()
        }

    def _unless_unchanged(
        self, base: Version, new_parts: Mapping[str, str], schema: StructType
    ) -> dict[str, str]:
        """Return the parts to commit, reusing those from a previous process where the rows are unchanged.

        This process can delete only its own parts, so a rerun uses extra storage only for changed data.
        """
        existing = {
            name: part
            for name, part in base.parts.items()
            if name in new_parts and not self.root.is_own(part)
        }
        if not existing or self._schema(base).simpleString() != schema.simpleString():
            return dict(new_parts)
        digests = self._digests(
            [*existing.values(), *map(new_parts.get, existing)], schema
        )
        unchanged = {
            name: part
            for name, part in existing.items()
            if digests.get(part, ()) == digests.get(new_parts[name])
        }
        return {**new_parts, **unchanged}

    def _folders(self, parent_dir: str, partition_col: str) -> dict[str, str]:
        """Map each partition value to its directory under ``parent_dir``."""
        prefix = f"{partition_col}="
        partition_dirs = (
            name for name in self.root.names(parent_dir) if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): f"{parent_dir}/{name}" for name in partition_dirs
        }

    @staticmethod
    def _schema(version: Version) -> StructType:
        return StructType.fromJson(version.facts["schema"])


class SnapshotTable(_ParquetTable):
    """A table that is fully overwritten on every write."""

    def read(self) -> DataFrame:
        version = self.published()
        return self._scan(version.parts.values(), self._schema(version))

    def replace(
        self, rows: DataFrame, *, allow_empty: bool = True, **metadata: Any
    ) -> DataFrame:
        """Overwrite the table, record any metadata and return the stored rows. ``rows`` may derive from this table."""
        base = self.current()
        with self.writing(base) as write_dir:
            create_parquet_writer(rows).parquet(self.root / write_dir)
            if not allow_empty and self._scan([write_dir], rows.schema).isEmpty():
                raise NoRowsError(f"There are no rows to replace {self.root.path} with")
            parts = self._unless_unchanged(base, {"rows": write_dir}, rows.schema)
            self.publish(base, parts, **metadata, schema=rows.schema.jsonValue())
        return self._scan(parts.values(), rows.schema)


class DatePartitionedTable(_ParquetTable):
    """A table partitioned by the date column ``day``, whose partitions are overwritten independently."""

    def __init__(
        self, spark: SparkSession, root: str, keep: int = 0, day: str = "attempt_date"
    ) -> None:
        super().__init__(spark, root, keep)
        self.day = day

    def read(self, period: Period = ALL_DATES) -> DataFrame:
        """Read the rows in a period. Other date partitions are pruned before file listing."""
        version = self.published()
        parts = [
            part
            for name, part in version.parts.items()
            if _may_be_in_period(_get_partition_name(name), period)
        ]
        return filter_date_range(
            self._scan(parts, self._schema(version)), period, self.day
        )

    def read_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the partitions for the given dates."""
        version = self.published()
        return self._scan(_get_partition_parts(version, days), self._schema(version))

    def fills_files(self, rows: DataFrame) -> bool:
        """Return whether tasks hold enough rows per date, on average, to avoid small files without a shuffle."""
        if fits_broadcast_threshold(rows):
            return False
        rows_per_file = (
            rows.select(spark_partition_id().alias("task"), self.day)
            .groupBy("task", self.day)
            .count()
        )
        with limit_split_size(rows.sparkSession, _MAX_SPLIT_BYTES):
            return (rows_per_file.agg(avg("count")).first()[0] or 0) >= _MIN_FILE_ROWS

    def replace_days(self, rows: DataFrame, *, rebalance: bool = True) -> list[str]:
        """Atomically overwrite the date partitions present in ``rows`` and return their dates.

        Rebalancing writes a small partition as one file and splits a large one across tasks. It
        requires a full shuffle; use ``fills_files`` to check whether it can be skipped.
        """
        base = self.current()
        split_limit = (
            nullcontext()
            if rebalance
            else limit_split_size(rows.sparkSession, _MAX_SPLIT_BYTES)
        )
        with self.writing(base) as write_dir, split_limit:
            output_df = rows.hint("rebalance", self.day) if rebalance else rows
            create_parquet_writer(output_df).partitionBy(self.day).parquet(
                self.root / write_dir
            )
            new_parts = self._unless_unchanged(
                base, self._folders(write_dir, self.day), rows.schema
            )
            self.publish(
                base,
                _exclude_partitions(base, new_parts) | new_parts,
                schema=rows.schema.jsonValue(),
            )
        return list(new_parts)

    def add_sources(
        self,
        rows: DataFrame,
        source: Column,
        *,
        withdrawn: Collection[str] = (),
        whole_days: bool = False,
    ) -> None:
        """Write one part per date and ``source`` (an alphanumeric ID) without reading the table.

        Each part overwrites the existing part for that date and source, and anything ``replace_days``
        wrote for that date. Parts from other sources are retained unless ``whole_days`` is set.
        Existing parts from ``withdrawn`` sources are removed across all dates.
        """
        base = self.current()
        with self.writing(base) as write_dir:
            output_df = rows.withColumn("_source", source).hint(
                "rebalance", self.day, "_source"
            )
            create_parquet_writer(output_df).partitionBy(self.day, "_source").parquet(
                self.root / write_dir
            )
            day_dirs = self._folders(write_dir, self.day)
            new_parts = {
                f"{day}/{src}": path
                for day in day_dirs
                for src, path in self._folders(day_dirs[day], "_source").items()
            }
            retained_parts = {
                name: path
                for name, path in _exclude_partitions(
                    base, day_dirs if whole_days else ()
                ).items()
                if name not in day_dirs and name.partition("/")[2] not in withdrawn
            }
            parts = retained_parts | self._unless_unchanged(
                base, new_parts, rows.schema
            )
            self.publish(base, parts, schema=rows.schema.jsonValue())


def _may_be_in_period(day: str, period: Period) -> bool:
    try:
        return date.fromisoformat(day) in period
    except ValueError:
        return True


def _select_parts_to_compact(version: Version, max_parts: int) -> set[str]:
    """Select the latest parts (at least two) of each partition that has reached ``max_parts``.

    An older part is skipped as long as it spans more versions than all later parts combined.
    """
    versions_by_partition = defaultdict(list)
    for name in version.parts:
        partition, _, version_no = name.partition("/")
        versions_by_partition[partition].append(int(version_no))
    to_compact = set()
    for partition, versions in versions_by_partition.items():
        if len(versions) >= max_parts:
            versions, last_skipped = sorted(versions), 0
            while (
                len(versions) > 2
                and versions[0] - last_skipped > versions[-1] - versions[0]
            ):
                last_skipped = versions.pop(0)
            to_compact |= {f"{partition}/{version_no}" for version_no in versions}
    return to_compact


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and reads return the latest row for each key.
    ``partition_by`` is a date or numeric SQL expression that must be constant per key. Once a partition
    reaches ``max_parts`` parts, its latest parts are compacted, so an unpartitioned table is fully
    rewritten only when its history has doubled. These tables are queried while a stream writes to
    them, so compacted parts are retained for another ``max_parts`` versions before deletion.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        partition_by: str = DEFAULT_PARTITION,
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, root, keep=max_parts)
        self.keys = list(keys)
        self.partition_by = partition_by
        self.max_parts = max_parts

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Others are pruned before file listing.

        ``prefilter`` is applied before deduplication to avoid shuffling excluded rows. It must
        reference only columns that are constant per key.
        """
        version = self.published()
        parts = (
            list(version.parts.values())
            if partitions is None
            else _get_partition_parts(version, partitions)
        )
        return (
            self._newest(version, parts, prefilter)
            .filter("NOT _removed")
            .drop("_removed")
        )

    def _newest(
        self,
        version: Version,
        parts: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in these parts, including its ``_removed`` tombstone flag."""
        df = self._scan(
            parts,
            self._schema(version).add("_version", "long").add("_removed", "boolean"),
        )
        if prefilter is not None:
            df = prefilter(df)
        if len(get_write_dirs(parts)) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
            candidates_df, unique_df = (
                split_duplicate_candidates(df, self.keys)
                if prefilter is None
                else (df, None)
            )
            df = (
                candidates_df.withColumn("_newest", latest_version)
                .filter("_version = _newest")
                .drop("_newest")
            )
            if unique_df is not None:
                df = df.union(unique_df)
        return df.drop("_version")

    def upsert(
        self, rows: DataFrame, removed: str = "false", *, rebalance: bool = True
    ) -> None:
        """Idempotently insert or update rows. The input must have at most one row per key.

        Rows matching the SQL predicate ``removed`` delete their key instead.
        Columns not in the existing table's schema are ignored. Disabling ``rebalance`` skips the
        shuffle, so each task writes one file per table partition in its input.
        """
        base = self.current()
        columns = self._schema(base).names if base.number else rows.columns
        self._add(base, base.parts, rows, columns, removed, rebalance)
        self._merge_parts()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with the given rows."""
        self._add(self.current(), {}, rows, rows.columns, "false")

    def _merge_parts(self) -> None:
        version = self.current()
        to_compact = _select_parts_to_compact(version, self.max_parts)
        if not to_compact:
            return
        retained_parts = {
            name: part for name, part in version.parts.items() if name not in to_compact
        }
        compacted_df = self._newest(
            version, [version.parts[name] for name in to_compact]
        )
        # Tombstones are needed only while an older part may still contain the deleted key.
        if set(map(_get_partition_name, to_compact)).isdisjoint(
            map(_get_partition_name, retained_parts)
        ):
            compacted_df = compacted_df.filter("NOT _removed")
        self._add(
            version,
            retained_parts,
            compacted_df,
            self._schema(version).names,
            "_removed",
        )

    def _add(
        self,
        base: Version,
        retained_parts: Mapping[str, str],
        rows: DataFrame,
        columns: Sequence[str],
        removed: str,
        rebalance: bool = True,
    ) -> None:
        version_no = base.number + 1
        with self.writing(base) as write_dir:
            metadata_exprs = (
                f"{version_no}L AS _version",
                f"({removed}) IS TRUE AS _removed",
            )
            rows = rows.selectExpr(
                *columns, *metadata_exprs, f"{self.partition_by} AS _partition"
            )
            output_df = rows.hint("rebalance", "_partition") if rebalance else rows
            create_parquet_writer(output_df).partitionBy("_partition").parquet(
                self.root / write_dir
            )
            new_parts = {
                f"{value}/{version_no}": path
                for value, path in self._folders(write_dir, "_partition").items()
            }
            self.publish(
                base,
                {**retained_parts, **new_parts},
                schema=rows.schema[: len(columns)].jsonValue(),
            )
