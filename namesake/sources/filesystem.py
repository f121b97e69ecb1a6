"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and host, which resolves the same on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def location(self) -> str:
        """The fully qualified, unescaped path that readers, writers and table definitions use."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths that match `pattern`, each as a list of segments."""
        statuses = self._system.globStatus(self._make_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._make_path(self._path, relative_path), False).close()


class TemporaryFolder(Folder):
    """A temporary folder unique to this run, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/namesake-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
