"""Helpers for small files and directories on the cluster's file system: HDFS, object storage or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()
        self._own_names: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path.removesuffix('/')}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._hadoop_path(self.path))

    def make(self, name: str, *, remove_on_exit: bool = False) -> str:
        """Create a subdirectory if it is missing. ``remove_on_exit`` applies only if this call creates it."""
        if not self.holds(name):
            self._fs.mkdirs(self._child(name))
            if remove_on_exit:
                self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def new_name(self, parent: str = "") -> str:
        """Generate a random subdirectory name owned by this run, optionally under ``parent``."""
        name = f"{parent}/{uuid.uuid4().hex}".lstrip("/")
        self._own_names.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subdirectory named by :meth:`new_name`, or a direct child of one. Other paths are rejected."""
        if not self._own_names & {name, name.rpartition("/")[0]}:
            raise PermissionError(f"{self.path}/{name} was not made by this run.")
        self._fs.delete(self._child(name), True)
        self._own_names.discard(name)

    @contextmanager
    def passing_subfolder(self, parent: str = "") -> Iterator[str]:
        """Yield a name for a temporary subdirectory, which is deleted on context exit if it still exists."""
        name = self.new_name(parent)
        try:
            yield name
        finally:
            self.remove_own(name)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory and sorted by name."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [
            status.getPath().toString()[len(self.path) :].lstrip("/")
            for status in statuses
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raises ``FileExistsError`` if the destination exists."""
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
