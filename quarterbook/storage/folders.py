"""Folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString().rstrip("/")

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the paths matching ``pattern``, relative to this folder, in descending name order."""
        statuses = (
            self._system.globStatus(
                self._as_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return (
            status.getPath().toString()[len(self.path) + 1 :]
            for status in reversed(statuses)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._system.exists(self._as_path(f"{self.path}/{name}"))

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._system.create(self._as_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class _RemovableFolder(Folder):
    """A folder created by the current run. Only these folders may be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)


class TempFolder(_RemovableFolder):
    """A newly created folder with a unique name."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")
        self._system.mkdirs(self._location)


class ManagedCheckpoint(_RemovableFolder):
    """The folder of a new reliable checkpoint. The ``rows`` attribute is the checkpointed DataFrame."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        super().__init__(
            rows.sparkSession,
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get(),
        )
