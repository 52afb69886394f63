"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch the listing as a single string to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(path)
        )
        listing = jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def make_temporary(self, name: str, scope: ExitStack | None = None) -> Folder:
        """Create a subdirectory that is deleted when ``scope`` or the application exits."""
        child = self / name
        file_system, path = child._resolve()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        file_system.mkdirs(path)
        if scope is None:
            file_system.deleteOnExit(path)
        else:
            scope.callback(file_system.delete, path, True)
        return child

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
