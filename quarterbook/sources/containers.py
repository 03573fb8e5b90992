"""Executor-side reading of files that have no Spark data source or are too large for a single column value."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.operators.sizing import (
    repartition_across_cores,
    repartition_if_few_splits,
)

# Exceptions the standard library raises for a truncated, corrupt or encrypted ZIP container.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Columns that hold a file's content or location, across all input formats. Readers pass all other columns through.
CONTENT_COLUMNS = (
    *("file_bytes", "location", "piece_bytes"),
    *("header", "first_row"),
    *("sheet_name", "block_no", "headings", "rows"),
)

# Flush buffered output to Spark at this size, so memory usage does not grow with partition size.
BATCH_BYTES = 32 * 1024 * 1024

CHUNK_BYTES = 1024 * 1024


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(location.replace("s3a:", "s3:", 1), safe="/:@"))


def expand_files(
    files: DataFrame,
    process_file: Callable[..., Iterable[tuple[int, dict]]],
    added_columns: str,
    arg_columns: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each file to the rows produced by ``process_file``.

    Each file has either ``file_bytes`` or a ``location``. ``process_file`` receives it as a seekable stream, followed
    by the values of ``arg_columns``. It yields each row's approximate size in bytes and its values for
    ``added_columns``, a DDL string. The file's remaining columns are copied to each of its output rows.
    """
    source_column = "location" if "location" in files.columns else "file_bytes"
    added_schema = StructType.fromDDL(added_columns)
    passthrough_schema = files.drop(source_column, *arg_columns).schema
    arrow_schema = to_arrow_schema(added_schema)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough_batch = batch.select(passthrough_schema.names).take(source_indices)
        added_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
        return pa.record_batch(
            passthrough_batch.columns + added_batch.columns,
            names=passthrough_schema.names + added_schema.names,
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(file_system)
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, (file, *args) in enumerate(
                zip(*batch.select([source_column, *arg_columns]).columns)
            ):
                with _open_stream(file.as_py(), get_filesystem) as stream:
                    for size, row in process_file(
                        stream, *(arg.as_py() for arg in args)
                    ):
                        source_indices.append(source_index)
                        rows.append(row)
                        buffered_bytes += size
                        if buffered_bytes >= BATCH_BYTES:
                            yield build_output_batch(batch, source_indices, rows)
                            source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    repartitioned_df = (
        repartition_across_cores(files, source_column)
        if source_column == "location"
        else repartition_if_few_splits(files)
    )
    return repartitioned_df.mapInArrow(
        expand_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def _open_stream(
    file: bytes | dict | None,
    get_filesystem: Callable[[str], tuple[fs.FileSystem, str]],
) -> IO[bytes]:
    if not isinstance(file, dict):
        return io.BytesIO(file)
    filesystem, root_path = get_filesystem(file["root"])
    return io.BufferedReader(
        filesystem.open_input_file(f"{root_path}/{file['path']}".rstrip("/")),
        CHUNK_BYTES,
    )
