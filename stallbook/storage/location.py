"""Lightweight file operations through the Hadoop FileSystem API that Spark itself uses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which a task can open without a Spark session."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file rather than a directory."""
        return self._file_system.isFile(self._hadoop_path)

    def any_data_file(self) -> Location | None:
        """Return this file, or search this directory recursively for one not hidden from Spark."""
        if self.is_file():
            return self
        entries = self._file_system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")) and (
                file := (self / name).any_data_file()
            ):
                return file
        return None

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._matches(pattern)
        paths = (statuses[index].getPath().toString() for index in range(len(statuses)))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> Location | None:
        """Return the last match by name, or None, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return self / statuses[-1].getPath().getName() if statuses else None

    def _matches(self, pattern: str):
        """Return the matching file statuses, sorted by Hadoop. Each access costs a JVM call."""
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_tail(self, num_bytes: int) -> bytes:
        """Read the last `num_bytes` bytes of a file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream.seek(
                max(
                    self._file_system.getFileStatus(self._hadoop_path).getLen()
                    - num_bytes,
                    0,
                )
            )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f"_pending-{uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._file_system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def create_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir
