"""Folder-level operations on any file system that the Spark session can access."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system, for folders and marker files rather than data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob(self.path.rstrip("/"))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves identically on all executors."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def holds(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[Location]:
        paths = sorted(status.getPath().toString() for status in self._matches(pattern))
        return [Location(self.spark, path) for path in paths]

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target.parent._path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Create a small file atomically, by writing a temporary file and renaming it."""
        temp_file = self.parent / f".draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        folder = OwnedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)
        self._fs.mkdirs(folder._path)
        return folder

    def _matches(self, pattern: str) -> list[JavaObject]:
        glob_location = Location(self.spark, f"{self.pattern}/{pattern}")
        return self._fs.globStatus(glob_location._path) or []

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A folder created by `Location.new_folder` in this run. Only these can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
