"""Read a directory tree as a DataFrame of files.

Spark's file listing skips empty files and names that start with ``_`` or ``.``, and Spark cannot open names containing
a colon. All of these occur in filings, so tasks list and open the files directly through Arrow file systems.
"""

from collections.abc import Iterator
from itertools import batched
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from quarterbook.operators.sizing import repartition_across_cores
from quarterbook.sources.containers import expand_files, file_system
from quarterbook.sources.pieces import PIECE_BYTES
from quarterbook.storage.folders import Folder
from quarterbook.storage.workspace import materialize

# Number of directory levels listed one at a time, repartitioning after each. Below these, each task lists recursively.
SHARED_LEVELS = 2

# Metadata that Spark writes alongside its output: success markers, checksums and uncommitted task attempts.
_SPARK_METADATA_PATTERN = r"(?:^|/)(?:_SUCCESS\z|_temporary/|\.[^/]*\.crc\z)"

_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession,
    root: str,
    path_column: str = "file_path",
    shared_levels: int = SHARED_LEVELS,
) -> DataFrame:
    """List the path, ``landed_at``, ``size_bytes`` and ``location`` of every file under ``root``, even hidden or empty.

    Paths are relative, so a quarter tag in the root's own name is never matched; if ``root`` is a file, its path
    is empty. Readers open files lazily by ``location``, so filtered-out files are never opened. The optimizer
    cannot estimate the size of the readers' output, so materialize it before joining.
    """
    root = Folder(spark, root).path
    filesystem, root_path = file_system(root)
    if filesystem.get_file_info(root_path).type == fs.FileType.NotFound:
        raise ValueError(f"there is no file or folder {root}")

    def walk(entry: dict, depth: int) -> Iterator[dict]:
        """Yield a file as is, or expand a directory (null size) by ``depth`` levels, or fully if negative."""
        if entry["size_bytes"] is not None or depth == 0:
            yield entry
            return
        entry_info = filesystem.get_file_info(
            f"{root_path}/{entry['file_path']}".rstrip("/")
        )
        for info in (
            [entry_info]
            if entry_info.is_file
            else filesystem.get_file_info(fs.FileSelector(entry_info.path))
        ):
            values = (
                info.path[len(root_path) + 1 :],
                info.mtime,
                info.size if info.is_file else None,
            )
            yield from walk(dict(zip(_FILE_ENTRY_SCHEMA.names, values)), depth - 1)

    def expand_directories(entries: DataFrame, depth: int) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            listed_entries = (
                child
                for batch in batches
                for entry in batch.to_pylist()
                for child in walk(entry, depth)
            )
            for entry_batch in batched(listed_entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(entry_batch, _FILE_ENTRY_SCHEMA)

        return entries.mapInArrow(
            list_partition, "file_path string, landed_at timestamp, size_bytes long"
        )

    root_entry_exprs = (
        "'' AS file_path",
        "timestamp(NULL) AS landed_at",
        "bigint(NULL) AS size_bytes",
    )
    entries = spark.range(1, numPartitions=1).selectExpr(*root_entry_exprs)
    for _ in range(shared_levels):
        entries = repartition_across_cores(expand_directories(entries, 1), "file_path")
    files = expand_directories(entries, -1).withColumn(
        "location", build_location(root, col("file_path"))
    )
    return files.withColumnRenamed("file_path", path_column)


def list_delivered_files(
    spark: SparkSession, path: str, path_column: str = "file_path"
) -> DataFrame:
    """List the path and ``location`` of a single file or a directory's files, excluding Spark metadata files."""
    files = list_files(spark, path, path_column, shared_levels=0)
    return files.filter(~col(path_column).rlike(_SPARK_METADATA_PATTERN)).select(
        path_column, "location"
    )


def build_location(root: str, path: Column) -> Column:
    """Build the ``location`` struct for a path relative to a fully qualified ``root``."""
    return struct(lit(root).alias("root"), path.alias("path"))


def read_statement_tree(
    spark: SparkSession, root: str, large_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Snapshot ``list_files`` for the statement readers, which stream files over ``large_bytes`` in chunks."""
    return materialize(list_files(spark, root)).withColumn(
        "piece_bytes", lit(large_bytes)
    )


def read_archive_tree(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ``list_files`` as a table of archives identified by ``archive_path``."""
    return materialize(list_files(spark, root, "archive_path"))


def read_file_tree(
    spark: SparkSession, root: str, path_column: str = "file_path"
) -> DataFrame:
    """Read a directory tree in the input table format. Each file is one ``file_bytes`` value, so limited to 2 GB."""

    def read_content(stream: IO[bytes]) -> list[tuple[int, dict]]:
        content = stream.read()
        return [(len(content), {"file_bytes": content})]

    return expand_files(
        list_files(spark, root, path_column), read_content, "file_bytes binary"
    )
