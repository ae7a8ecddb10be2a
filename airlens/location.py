"""Path operations on any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path for metadata operations. Use Spark readers and writers for data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> Iterator[str]:
        """Yield the names of this directory's entries, or nothing if it does not exist."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            yield from (
                entry.getPath().getName() for entry in file_system.listStatus(path)
            )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern, without fetching names from the JVM."""
        file_system, path = self._resolve()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            len(file_system.listStatus(path, glob_filter))
            if file_system.exists(path)
            else 0
        )

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a randomly named subdirectory and delete it when the context exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        try:
            yield temp_dir
        finally:
            file_system.delete(path, True)

    def folder_until_exit(self) -> "Location":
        """Create a randomly named subdirectory that is deleted when the process exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    def write_note(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return ""
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
