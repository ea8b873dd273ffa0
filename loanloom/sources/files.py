"""Lightweight file operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the files and subfolders, non-recursively."""
        if not self.holds("."):
            return []
        return [
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._child("."))
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist, and both names are relative to this folder."""
        if not self._storage.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def read_text(self, name: str) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        if not self.holds(name):
            return ""
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._storage.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._storage.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def scratch_subfolder(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the Spark application ends."""
        path = self.new_subfolder(prefix)
        self._storage.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def staging_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a new subfolder that is deleted if the block succeeds and kept for recovery if it fails."""
        path = self.new_subfolder(prefix)
        yield path
        self._storage.delete(self._hadoop_path(path), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
