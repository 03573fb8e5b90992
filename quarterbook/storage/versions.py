"""Versioned output folders with atomic commits.

A job writes all its outputs to a new version folder and writes the commit marker last::

    output/v00000001-3fa85f6457174562/consolidated/part-....csv
    output/v00000001-3fa85f6457174562/_COMPLETE

Readers see only committed versions. An interrupted run therefore leaves previous outputs readable, a rerun
replaces them without mixing in stale files, and nothing depends on renames, which object stores lack. A failed
run deletes its own folder; cleanup of older versions is left to the storage retention policy.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.storage.folders import Folder, TempFolder, escape_glob

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """The number and path of a version folder."""

    number: int
    path: str


class VersionedFolder:
    """Manages the versions under a root folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def newest_first(self, output_name: str = _COMMIT_MARKER) -> Iterator[Version]:
        """Yield the committed versions containing ``output_name``, newest first. Each is checked lazily."""
        for name in self._root.glob("v[0-9]*-*"):
            if all(
                self._root.has(f"{name}/{entry}")
                for entry in {_COMMIT_MARKER, output_name}
            ):
                yield Version(
                    int(name[1:].partition("-")[0]), f"{self._root.path}/{name}"
                )

    def versions(self, output_name: str = _COMMIT_MARKER) -> list[Version]:
        """Return the committed versions containing ``output_name``, oldest first."""
        return sorted(self.newest_first(output_name))

    def latest(self, output_name: str = _COMMIT_MARKER) -> Version | None:
        """Return the latest committed version containing ``output_name``, if any."""
        return next(self.newest_first(output_name), None)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block exits without an error."""
        previous_version = self.latest()
        folder = TempFolder(
            self.spark,
            self._root.path,
            f"v{previous_version.number + 1 if previous_version else 1:08d}",
        )
        try:
            yield folder.path
            if self.latest() != previous_version:
                raise RuntimeError(
                    f"another run published to {self._root.path} in the meantime"
                )
        except BaseException:
            folder.remove()
            raise
        folder.write_text(_COMMIT_MARKER, "")
        log.info("published %s", folder.path)


def find_incomplete_versions(spark: SparkSession, version_path: str) -> list[str]:
    """Return the folders left by runs killed since the last commit, which share this version's number."""
    root, _, current_name = version_path.rpartition("/")
    return [
        f"{root}/{name}"
        for name in Folder(spark, root).glob(f"{current_name.partition('-')[0]}-*")
        if name != current_name
    ]


def write_report(
    spark: SparkSession, version_path: str, metrics: Mapping[str, Any]
) -> None:
    """Log a run's metrics and write them to ``report.json`` alongside its outputs."""
    log.info("report: %s", dict(metrics))
    Folder(spark, version_path).write_text(
        "report.json", json.dumps(metrics, indent=2) + "\n"
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet folders, partitioned or not, into one DataFrame with ``schema``. It is empty if no paths are given."""
    if paths:
        # Without this option, Spark rejects partition folders under different root paths.
        reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*map(escape_glob, paths)).select(*schema.names)
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
