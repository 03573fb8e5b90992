"""Batch jobs that run plans on DataFrames and publish the results as a new version of an output directory."""

import logging
import posixpath
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarterbook.storage.versions import (
    VersionedFolder,
    find_incomplete_versions,
    write_report,
)
from quarterbook.storage.workspace import (
    run_concurrently,
    staging,
    list_staging_folders,
)

log = logging.getLogger(__name__)

# Writes one output to the given path and returns its row count.
Writer = Callable[[str], int]


class JobResult(NamedTuple):
    """Result of a completed job: the published version path, the main output DataFrame and the run metrics."""

    path: str
    rows: DataFrame
    report: dict[str, Any]


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the path of a new version of ``output_dir`` for a job to write to, and clean up staging tables on exit."""
    with VersionedFolder(spark, output_dir).publish() as path, staging(
        spark, posixpath.basename(path)
    ):
        yield path


def write_run_report(
    spark: SparkSession, path: str, metrics: Mapping[str, Any]
) -> dict[str, Any]:
    """Write and return a job's run report.

    A run may only delete its own files, so directories left by killed runs are listed under ``abandoned``.
    """
    incomplete_versions = find_incomplete_versions(spark, path)
    abandoned_dirs = incomplete_versions + [
        folder
        for version in incomplete_versions
        for folder in list_staging_folders(spark, posixpath.basename(version))
    ]
    if abandoned_dirs:
        log.warning(
            "earlier runs were killed and left these folders, which nothing reads: %s",
            ", ".join(abandoned_dirs),
        )
    report = {**metrics, "abandoned": abandoned_dirs}
    write_report(spark, path, report)
    return report


def write_outputs(
    path: str, result_df: DataFrame, writers: Mapping[str, Writer]
) -> JobResult:
    """Write a job's named outputs concurrently to its version directory and report their row counts."""
    spark = result_df.sparkSession
    row_counts = run_concurrently(
        spark, *(partial(writer, f"{path}/{name}") for name, writer in writers.items())
    )
    report = write_run_report(spark, path, dict(zip(writers, row_counts)))
    for name, count in report.items():
        if count and name.startswith("skipped"):
            log.warning("%d inputs could not be read; see %s/%s", count, path, name)
    return JobResult(path, result_df, report)
