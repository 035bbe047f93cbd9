"""Helpers for any file system the session can access: HDFS, object stores or local disk.

The library only deletes uniquely named folders that it created in the current process.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import count, takewhile
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# URIs of the folders that this process has created and not yet deleted.
_created_folders: set[str] = set()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, with the same credentials as Spark reads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    @cached_property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._fs.makeQualified(self._locate("")).toUri().toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "", *, folders_only: bool = False) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._locate(subfolder))
        filtered_entries = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        return sorted(entry.getPath().getName() for entry in filtered_entries)

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time (in milliseconds) of each file directly in the folder."""
        files = (
            entry for entry in self._fs.listStatus(self._locate("")) if entry.isFile()
        )
        return {
            status.getPath().getName(): (status.getLen(), status.getModificationTime())
            for status in files
        }

    def stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's size and modification time without listing the folder, or None if it is missing."""
        try:
            status = self._fs.getFileStatus(self._locate(name))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return None
        return status.getLen(), status.getModificationTime()

    def search(self, pattern: str) -> list[str]:
        """Return globs that together match ``pattern`` at any depth, including in hidden folders."""

        def has_matches(glob: str) -> bool:
            return bool(self._fs.globStatus(self._hadoop_path(glob)))

        levels = (escape_glob_path(self.path) + "/*" * depth for depth in count())
        return [
            glob
            for level in takewhile(has_matches, levels)
            if has_matches(glob := f"{level}/{pattern}")
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern. Raise ``FileNotFoundError`` if nothing matches."""
        entries = self._fs.globStatus(self._locate(""))
        if not entries:
            raise FileNotFoundError(f"Nothing matches {self.path}")
        return [entry.getPath().toString() for entry in entries]

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def fresh_name(self, prefix: str) -> str:
        """Generate and register a unique subfolder name that the caller can write to and later delete."""
        name = f"{prefix}{uuid4().hex}"
        _created_folders.add(f"{self.uri}/{name}")
        return name

    def is_own(self, path: str) -> bool:
        """Check whether a relative path is within a subfolder this process registered via ``fresh_name``."""
        top_folder, *remaining_parts = path.split("/")
        return (
            f"{self.uri}/{top_folder}" in _created_folders
            and ".." not in remaining_parts
        )

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Raise ``PermissionError`` unless this process owns it."""
        if not self.is_own(path):
            raise PermissionError(f"{self / path} was not made by this program")
        self._fs.delete(self._locate(path), True)
        _created_folders.discard(f"{self.uri}/{path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/doorstep-{uuid4().hex}")
        self.make("")
        self._fs.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        self._fs.delete(self._locate(""), True)
        self._fs.cancelDeleteOnExit(self._locate(""))
