"""Paths on any file system that Spark can write to: HDFS, an object store or a mounted share."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a directory name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible to all executors. This class only handles metadata."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        qualified_path = self._file_system.makeQualified(self._path)
        return SharedPath(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self, prefix: str = "") -> list[str]:
        """Return the sorted child names starting with `prefix`, or `[]` if this path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def glob(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match `pattern`."""
        matches = self._file_system.globStatus((self / pattern)._path) or ()
        return [entry.getPath().toString() for entry in matches]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def set_aside(self, label: str | None = None) -> None:
        """Archive this path, if it exists, in a sibling `_superseded` directory that scans ignore.

        Output from earlier runs is never deleted; retention is up to the operator. Paths archived
        with the same `label` share a subdirectory.
        """
        if self.exists():
            self.move_to(
                self.parent
                / "_superseded"
                / (label or generate_unique_name())
                / self.name
            )

    def supersede(self, target: SharedPath, label: str | None = None) -> None:
        """Archive `target` and move this path into its place."""
        target.set_aside(label)
        self.move_to(target)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f".{generate_unique_name()}"
        stream = self._file_system.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class OwnedFolder(SharedPath):
    """A uniquely named directory created by this run. No other type of path is ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str = ""):
        super().__init__(
            parent.spark, (parent / f"{prefix}{generate_unique_name()}").uri
        )
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
