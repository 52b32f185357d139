"""Helpers for reading and writing small files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._folder, name))

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(self._folder, f"draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._path(self._folder, name)
        ):
            raise FileExistsError(f"{self._folder.toString()}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        subfolder = self._path(self._folder, f"temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._system.delete(subfolder, True)
