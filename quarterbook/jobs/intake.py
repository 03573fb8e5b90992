"""Ingestion jobs that extract archives and load statement files into the ledger table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, regexp_replace

from quarterbook import schemas
from quarterbook.jobs import JobResult, publishing, write_outputs
from quarterbook.operators.lookup import select_files
from quarterbook.plans import statements
from quarterbook.sinks.members import write_members
from quarterbook.sinks.tables import write_by_period, write_counted, write_table
from quarterbook.sources import filter_parsed_rows, skipped
from quarterbook.sources.file_tree import build_location
from quarterbook.storage.folders import Folder
from quarterbook.storage.versions import VersionedFolder, read_parquet


def extract(archives_df: DataFrame, output_dir: str) -> DataFrame:
    """Extract archives into a directory tree and return each member with its size and SHA-256.

    Archives whose names differ only by extension share a directory. If their contents conflict for a file path,
    the copy from the greatest ``archive_path`` is written last, so the output does not depend on task order.
    """
    members_df = write_members(archives_df, output_dir)
    paths_df = (
        members_df.filter("status = 'extracted'")
        .groupBy("file_path")
        .agg(
            F.max("archive_path").alias("archive_path"),
            expr("min(sha256) != max(sha256) AS contested"),
        )
    )
    conflicts_df = paths_df.filter("contested")
    if not conflicts_df.isEmpty():
        overwrites_df = conflicts_df.groupBy("archive_path").agg(
            collect_list("file_path").alias("won")
        )
        write_members(
            archives_df.join(overwrites_df, "archive_path"), output_dir, only="won"
        )
    return members_df


def list_extracted_files(members_df: DataFrame, output_dir: str) -> DataFrame:
    """List the files written by ``extract``, using its result instead of walking the directory tree."""
    root = Folder(members_df.sparkSession, output_dir).path
    paths_df = members_df.filter("status = 'extracted'").select("file_path").distinct()
    sanitized_path = regexp_replace("file_path", r"(?<![^/])\.{0,2}/", "")
    return paths_df.withColumn("location", build_location(root, sanitized_path))


def persist_scan(scan_df: DataFrame, output_dir: str, *location_cols: str) -> JobResult:
    """Materialize a scan so files are parsed only once, and list ``skipped`` inputs by ``location_cols``."""
    with publishing(scan_df.sparkSession, output_dir) as path:
        persisted_df = write_table(scan_df, f"{path}/scan")
        return write_outputs(
            path,
            filter_parsed_rows(persisted_df),
            {"skipped": partial(write_counted, skipped(persisted_df, *location_cols))},
        )


class LedgerTable:
    """Append-only table of typed lines from all ingested statement files, with a manifest of per-file totals.

    Each ingest adds one version containing the lines and manifest entries of its new files. Both are committed
    atomically, so each file is ingested exactly once even if a run is interrupted or repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, root)

    def ingest(self, files_df: DataFrame) -> None:
        """Append statement files whose paths have not been ingested yet. A resubmitted file needs a new name."""
        new_files_df = statements.select_statement_files(files_df)
        if self._folder.latest():
            new_files_df = select_files(
                new_files_df, self.files(), "file_path", "left_anti"
            )
            if new_files_df.isEmpty():
                return
        lines_df = filter_parsed_rows(statements.scan_statements(new_files_df)).select(
            *schemas.LEDGER_SCHEMA.names
        )
        with self._folder.publish() as path:
            written_df = write_by_period(lines_df, f"{path}/lines")
            write_table(
                statements.compute_file_totals(new_files_df, written_df),
                f"{path}/files",
            )

    def lines(self) -> DataFrame:
        """Return all ledger lines. Filtering on ``ano`` and ``trimestre`` enables partition pruning."""
        return read_parquet(self._spark, schemas.LEDGER_SCHEMA, *self._paths("lines"))

    def files(self) -> DataFrame:
        """Return one row per ingested file, with its period, line count and total amount."""
        return read_parquet(
            self._spark, schemas.INGESTED_FILES_SCHEMA, *self._paths("files")
        )

    def _paths(self, output_name: str) -> list[str]:
        return [f"{version.path}/{output_name}" for version in self._folder.versions()]
