"""Poll feed files that are overwritten in place, such as a weekly ``monday.csv``.

Spark's file source reads each path only once, so changes are detected by content digest instead.
A changed file may be overwritten again at any time, so its records are first staged in the workspace
inbox, in the same commit that marks its content as seen. They are then written to the raw store and
the quarantine. After a restart, the watcher first ingests any records still staged in the inbox.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event
from time import time
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from doorstep.functions.text import sql_string, sql_strings
from doorstep.operators.feeds import validate_records
from doorstep.plans.ingest import Deliveries
from doorstep.plans.workspace import Workspace
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.files import Folder, escape_glob_path
from doorstep.runtime.scratch import scratch_scope
from doorstep.sources.digests import content_digests
from doorstep.sources.lines import read_feed_files

log = logging.getLogger(__name__)

_FileStats = Mapping[str, tuple[int, int]]


class _FileSnapshot(NamedTuple):
    length: int
    modified: int
    digest: str


@dataclass(frozen=True)
class FeedWatcher:
    """Ingest new and changed CSV files from a folder into a workspace's raw store and quarantine.

    Each new version of a file is a delivery. It replaces only an earlier delivery with the same name
    and ``feed_day``, so a corrected file supersedes the original. Empty and hidden files are ignored.
    """

    folder: str
    workspace: Workspace
    rules: Rules = DEFAULT_RULES
    files_per_batch: int = 1000
    quiet_seconds: float = 0
    """Minimum time since last modification. Newer files may still be uploading and are deferred to a later poll."""
    trust_times: bool = False
    """Whether to skip reading a file whose size and modification time are unchanged."""

    def poll(self) -> list[str]:
        """Ingest all new or changed files and return their names."""
        ingested = self._empty_inbox()
        listed = self._watched.stamps()
        changed = []
        with self._put_off_if_replaced(listed):
            changed = list(self._changed_files(listed).items())
        for start in range(0, len(changed), self.files_per_batch):
            files = dict(changed[start : start + self.files_per_batch])
            with self._put_off_if_replaced({name: listed[name] for name in files}):
                self._fill_inbox(files)
            ingested += self._empty_inbox()
        return ingested

    def watch(self, interval_seconds: float, until: Event | None = None) -> None:
        """Poll at the given interval, indefinitely or until the ``until`` event is set."""
        until = until or Event()
        self.poll()
        while not until.wait(interval_seconds):
            self.poll()

    @property
    def _watched(self) -> Folder:
        return Folder(self.workspace.spark, self.folder)

    @contextmanager
    def _put_off_if_replaced(self, listed: _FileStats) -> Iterator[None]:
        """Defer a failed read to the next poll if a file was overwritten or deleted after being listed."""
        try:
            yield
        except (FileNotFoundError, PySparkException, Py4JJavaError):
            replaced = sorted(
                name for name, _ in listed.items() - self._watched.stamps().items()
            )
            if not replaced:
                raise
            log.warning(
                "A read is put off to the next poll, as these files changed under it: %s",
                ", ".join(replaced),
            )

    def _paths(self, names: Mapping[str, object]) -> list[str]:
        folder = self._watched
        return [escape_glob_path(folder / name) for name in names]

    def _seen(self) -> dict[str, _FileSnapshot]:
        by_folder = self.workspace.inbox.current().facts.get("seen", {})
        return {
            name: _FileSnapshot(*fields)
            for name, fields in by_folder.get(self._watched.uri, {}).items()
        }

    def _seen_with(self, snapshots: Mapping[str, _FileSnapshot]) -> dict[str, dict]:
        by_folder = self.workspace.inbox.current().facts.get("seen", {})
        return {**by_folder, self._watched.uri: {**self._seen(), **snapshots}}

    def _changed_files(self, listed: _FileStats) -> dict[str, _FileSnapshot]:
        seen = self._seen()
        cutoff_ms = 1000 * (time() - self.quiet_seconds)

        def needs_digest(name: str, length: int, modified: int) -> bool:
            is_feed = (
                name.endswith(".csv") and not name.startswith((".", "_")) and length > 0
            )
            assume_unchanged = (
                self.trust_times
                and name in seen
                and seen[name][:2] == (length, modified)
            )
            return (
                is_feed
                and not assume_unchanged
                and (not self.quiet_seconds or modified <= cutoff_ms)
            )

        candidates = {
            name: stats for name, stats in listed.items() if needs_digest(name, *stats)
        }
        digests = (
            content_digests(self.workspace.spark, self._paths(candidates))
            if candidates
            else {}
        )
        current = {
            name: _FileSnapshot(*candidates[name], digests[name])
            for name in sorted(digests)
        }
        changed = {
            name: snap
            for name, snap in current.items()
            if name not in seen or seen[name].digest != snap.digest
        }
        if touched := {
            name: snap
            for name, snap in current.items()
            if name not in changed and seen[name] != snap
        }:
            self._publish_empty_inbox(touched)
        return changed

    def _fill_inbox(self, files: Mapping[str, _FileSnapshot]) -> None:
        with scratch_scope(self.workspace.spark):
            lines = read_feed_files(self.workspace.spark, self._paths(files))
            # The lines are now in scratch storage. Skip files modified since listing, as they may mix two versions.
            get_stats = self._watched.stamp
            if stable_files := {
                name: snap
                for name, snap in files.items()
                if get_stats(name) == snap[:2]
            }:
                is_stable = f"file_name IN ({', '.join(map(sql_string, stable_files))})"
                records = validate_records(lines.filter(is_stable), self.rules)
                self.workspace.inbox.replace(
                    records,
                    files=list(stable_files),
                    seen=self._seen_with(stable_files),
                )

    def _empty_inbox(self) -> list[str]:
        spark = self.workspace.spark
        inbox = self.workspace.inbox
        if names := inbox.current().facts.get("files", []):
            with scratch_scope(spark):
                files = spark.range(1).selectExpr(
                    f"explode({sql_strings(names)}) AS file_name"
                )
                Deliveries.from_records(inbox.read(), files).store(self.workspace)
            self._publish_empty_inbox({})
            log.info("Ingested %s", ", ".join(names))
        return names

    def _publish_empty_inbox(self, snapshots: Mapping[str, _FileSnapshot]) -> None:
        inbox = self.workspace.inbox
        base = inbox.current()
        inbox.publish(
            base, {}, schema=base.facts["schema"], seen=self._seen_with(snapshots)
        )
