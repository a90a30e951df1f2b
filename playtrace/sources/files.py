"""Filesystem operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with any path that Spark can read.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any filesystem that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._hadoop)

    def resolved(self) -> "Location":
        """Return the fully qualified location, resolving the default filesystem and any mount table."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return Location(self.spark, self._files.resolvePath(self._hadoop).toString())

    def paths(self, pattern: str = "*") -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._hadoop)
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching them individually takes several Py4J calls each.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            self.spark._jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of matching paths under this directory, excluding dotfiles."""
        names = (path.rpartition("/")[2] for path in self.paths(pattern))
        return sorted(name for name in names if not name.startswith("."))

    def entries(self) -> Iterator[str | None]:
        """Lazily yield the name of each subdirectory and ``None`` for each file."""
        if self.path.startswith("file:"):
            # Hadoop would stat every file in a local directory before returning the first entry.
            with os.scandir(self._hadoop.toUri().getPath()) as iterator:
                yield from (
                    entry.name if entry.is_dir() else None for entry in iterator
                )
            return
        iterator = self._files.listStatusIterator(self._hadoop)
        while iterator.hasNext():
            entry = iterator.next()
            yield entry.getPath().getName() if entry.isDirectory() else None

    def created(self) -> "Location":
        """Create this directory if it does not exist, and return ``self``."""
        if not self.exists():
            self._files.mkdirs(self._hadoop)
        return self

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file via a hidden temporary file, so that readers never see a partial write."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_dir}/.draft-{uuid4().hex}")
        stream = self._files.create(temp_file._hadoop, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._hadoop, target._hadoop):
            raise OSError(f"cannot move {self.path} to {target.path}")


def validate_export_path(
    spark: SparkSession, parent: str, name: str, part_prefix: str | tuple[str, ...]
) -> str:
    """Return ``<parent>/<name>`` after checking that it holds only export output and is safe to overwrite."""
    export_dir = Location(spark, parent) / name
    for entry in export_dir.names():
        if not entry.startswith(part_prefix) and not entry.startswith(
            ("_SUCCESS", "_temporary")
        ):
            raise FileExistsError(
                f"{export_dir.path} holds {entry}, which is no part of an earlier export"
            )
    return export_dir.path


class ScratchFolder(Location):
    """A new, uniquely named directory. This is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.created()

    def remove(self) -> None:
        self._files.delete(self._hadoop, True)
