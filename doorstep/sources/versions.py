"""Atomic commits for outputs on plain file storage.

Data is never overwritten in place. A job writes to a new directory and then commits a small
numbered manifest listing the directories that make up the output. Readers use the latest
manifest, so they never see a partial write, a job can read the table it is replacing, and an
interrupted job leaves the output unchanged::

    root/_versions/0000000002.json
    root/write=v2-5f0c.../part-....parquet

An unreferenced directory is deleted immediately if the current process wrote it. Directories from
previous processes are only listed, and are left to the storage owner's retention policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from doorstep.runtime.files import Folder

_VERSION_LOG_DIR = "_versions"
_WRITE_DIR_PATTERN = re.compile(r"write=v([0-9]+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """A snapshot of an output: its named parts, as paths relative to the root, and their metadata (``facts``)."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)


def get_write_dirs(parts: Iterable[str]) -> set[str]:
    """Return the top-level directories of these parts. Each corresponds to a single write."""
    return {part.partition("/")[0] for part in parts}


class VersionedFolder:
    """The root directory of a versioned output. Assumes a single writer at a time.

    The last ``keep`` superseded versions are retained for readers that started before a write.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 0) -> None:
        if keep < 0:
            raise ValueError("keep must not be negative")
        self.spark = spark
        self.root = Folder(spark, root)
        self.keep = keep

    def version(self, number: int) -> Version:
        """Load the version with the given number. Numbers below 1 return an empty version."""
        if number < 1:
            return Version()
        return Version(
            **json.loads(self.root.read_text(f"{_VERSION_LOG_DIR}/{number:010}.json"))
        )

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        manifests = (
            name for name in self.root.names(_VERSION_LOG_DIR) if name.endswith(".json")
        )
        return self.version(
            max(
                (int(manifest.removesuffix(".json")) for manifest in manifests),
                default=0,
            )
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def published(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version.number == 0:
            raise FileNotFoundError(f"Nothing has been written to {self.root.path} yet")
        return version

    @contextmanager
    def writing(self, base: Version) -> Iterator[str]:
        """Yield a unique path under the root for the version after ``base``, cleaning it up on failure."""
        write_dir = self.root.fresh_name(f"write=v{base.number + 1}-")
        try:
            yield write_dir
        except Exception:
            self._free([write_dir], self.current())
            raise

    def publish(self, base: Version, parts: Mapping[str, str], **metadata: Any) -> None:
        """Commit ``parts`` as the next version. Fails if another writer has committed since ``base``."""
        version = Version(base.number + 1, dict(parts), metadata)
        temp_path = f"{_VERSION_LOG_DIR}/{uuid4().hex}.draft"
        self.root.write_text(temp_path, json.dumps(asdict(version), indent=1))
        self.root.rename(temp_path, f"{_VERSION_LOG_DIR}/{version.number:010}.json")

        expired = self.version(base.number - self.keep) if self.keep else base
        expired_parts = set(expired.parts.values()) - set(parts.values())
        unaffected_dirs = get_write_dirs(base.parts.values()) - get_write_dirs(
            expired_parts
        )
        self._free(self._ended_writes(version) - unaffected_dirs, version)

    def reclaim(self) -> None:
        """Delete unreferenced data written by this process, in case a commit was interrupted before cleanup."""
        version = self.current()
        self._free(self._ended_writes(version), version)

    def superseded(self) -> list[str]:
        """List the superseded and orphaned directories still in storage, excluding in-progress writes."""
        version = self.current()
        return sorted(
            self.root / folder
            for folder in self._unneeded(self._ended_writes(version), version)
        )

    def _ended_writes(self, latest: Version) -> set[str]:
        """Return the write directories for versions up to ``latest``, whether committed or abandoned."""
        matches = filter(None, map(_WRITE_DIR_PATTERN.fullmatch, self.root.names()))
        return {match[0] for match in matches if int(match[1]) <= latest.number}

    def _unneeded(self, write_dirs: Collection[str], latest: Version) -> Iterator[str]:
        """Yield the topmost directories at or under ``write_dirs`` that contain no part of a retained version."""
        retained_versions = [
            latest,
            *map(self.version, range(latest.number - self.keep, latest.number)),
        ]
        referenced_parts = {
            part for version in retained_versions for part in version.parts.values()
        }
        ancestor_dirs = {
            str(parent)
            for part in referenced_parts
            for parent in PurePosixPath(part).parents
        }
        stack = list(write_dirs)
        while stack:
            folder = stack.pop()
            if folder in ancestor_dirs:
                stack += [
                    f"{folder}/{name}"
                    for name in self.root.names(folder)
                    if "=" in name
                ]
            elif folder not in referenced_parts:
                yield folder

    def _free(self, write_dirs: Iterable[str], latest: Version) -> None:
        if owned_dirs := [
            write_dir for write_dir in write_dirs if self.root.is_own(write_dir)
        ]:
            for folder in self._unneeded(owned_dirs, latest):
                self.root.remove_own(folder)


def find_outputs(
    spark: SparkSession, root: str, keep: int = 0
) -> list[VersionedFolder]:
    """Recursively find all outputs at or under ``root`` that have been published at least once."""
    folder = Folder(spark, root)
    if folder.has(_VERSION_LOG_DIR):
        return [VersionedFolder(spark, root, keep)]
    subdirs = (folder / name for name in folder.names(folders_only=True))
    return [output for path in subdirs for output in find_outputs(spark, path, keep)]
