"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tablerecon.errors import LocationError


class HadoopPath:
    """A path on a Hadoop file system, used for listings and metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        with self._access("read") as (fs, path):
            return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        with self._access("find") as (fs, path):
            return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, excluding those Spark treats as hidden."""
        with self._access("list") as (fs, path):
            names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        with self._access("write to") as (fs, path):
            if not fs.mkdirs(path):
                raise LocationError(
                    f"cannot write to {self.path}: the folder cannot be made"
                )

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise LocationError(f"{self.path} exists already")
        self.make_folder()
        with self._access("write to") as (fs, path):
            fs.deleteOnExit(path)

    def read_text(self) -> str:
        with self._access("read") as (fs, path):
            stream = fs.open(path)
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with self._access("write to") as (fs, path):
            stream = fs.create(path, False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    def move_to(self, destination: HadoopPath) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        with self._access("move") as (fs, path):
            new_path = destination._hadoop_path()
            if fs.exists(new_path) or not fs.rename(path, new_path):
                raise LocationError(f"cannot move {self.path} to {destination.path}")

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @contextmanager
    def _access(self, action: str) -> Iterator[tuple]:
        try:
            path = self._hadoop_path()
            yield path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage()
            raise LocationError(f"cannot {action} {self.path}: {reason}") from error
