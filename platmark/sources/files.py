"""Small-file I/O and directory listing on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise FileExistsError if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"another writer has published {target}")

    def _child(self, name: str):
        return self._to_path(self._root, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
