"""Read the intermediate CSV files passed between stages, as strings so that no data is lost to casts.

Files are chunked and parsed like statements, so a large file is processed in parallel even if it has multiline
fields. A line with malformed quoting is kept whole in the first column, where validation will reject it.
"""

import bz2
import gzip
from collections.abc import Iterator, Sequence
from typing import IO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    get,
    lit,
    lower,
    sequence,
    size,
    transform,
    when,
)

from quarterbook.functions.delimited import unquote
from quarterbook.functions.text import empty_to_null
from quarterbook.operators.lookup import lookup
from quarterbook.operators.ranking import add_global_rank
from quarterbook.schemas import CSV_HEADERS, require_columns
from quarterbook.sources.delimited import explode_records, split_header, with_text
from quarterbook.sources.file_tree import list_delivered_files
from quarterbook.sources.pieces import explode_file_chunks, stream_pieces
from quarterbook.storage.workspace import BINARY_FILE_WRITE_OPTIONS, materialize

# Compression is detected from the file's magic bytes.
_DECOMPRESSORS = {b"\x1f\x8b\x08": gzip.open, b"BZh": bz2.open}


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str = ",",
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, optionally compressed, mapping columns by position. Empty fields become null.

    If ``numbered``, add a 1-based ``row_seq`` ordered by file name, then by line.
    """
    return _parse_rows(
        _pieces(spark, path, separator),
        sequence(lit(0), lit(len(columns) - 1)),
        columns,
        numbered,
    )


def read_csv_by_heading(
    spark: SparkSession, path: str, columns: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Like ``read_text_csv``, but match columns by their ``CSV_HEADERS`` names, ignoring order and case.

    Raises if any file is missing a requested column.
    """
    required_headers = [CSV_HEADERS[name].lower() for name in columns]
    headers = transform(split_header("separator"), lambda header: lower(header))
    chunks_df = materialize(
        _pieces(spark, path, ",").withColumn("headings", headers),
        options=BINARY_FILE_WRITE_OPTIONS,
    )
    has_missing_columns = size(array_except(lit(required_headers), "headings")) > 0
    invalid_file = (
        chunks_df.filter(has_missing_columns).select("file_path", "headings").first()
    )
    if invalid_file:
        require_columns(
            invalid_file.headings,
            tuple(required_headers),
            f"{path}/{invalid_file.file_path}".rstrip("/"),
        )
    column_indices = transform(
        lit(required_headers),
        lambda header: array_position("headings", header).cast("int") - 1,
    )
    return _parse_rows(chunks_df, column_indices, columns, numbered)


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    def split_file(stream: IO[bytes], piece_bytes: int) -> Iterator[tuple[int, dict]]:
        decompress = _DECOMPRESSORS.get(stream.read(3))
        stream.seek(0)
        return stream_pieces(
            lambda header: separator,
            decompress(stream) if decompress else stream,
            piece_bytes,
        )

    return with_text(
        explode_file_chunks(list_delivered_files(spark, path), split_file)
    ).withColumn("separator", lit(separator))


def _parse_rows(
    chunks_df: DataFrame, column_indices: Column, columns: Sequence[str], numbered: bool
) -> DataFrame:
    ok_status = lit("ok").alias("status")
    with_indices_df = chunks_df.select(
        "file_path",
        "first_row",
        "text",
        "separator",
        ok_status,
        column_indices.alias("at"),
    )
    records_df = explode_records(with_indices_df)
    fields = transform(
        transform("at", lambda index: unquote(get("fields", index))), empty_to_null
    )
    cells = when(col("problem").isNull(), fields).otherwise(array("record"))
    parsed_df = records_df.withColumn("cells", cells).selectExpr(
        "file_path",
        "row_no",
        *(f"get(cells, {index}) AS {name}" for index, name in enumerate(columns)),
    )
    return (
        _with_global_row_number(materialize(parsed_df), columns)
        if numbered
        else parsed_df.select(*columns)
    )


def _with_global_row_number(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Offset each per-file row number by the row count of all preceding files. Only the file list is sorted."""
    row_counts_df = df.groupBy("file_path").agg(F.max("row_no").alias("size"))
    ranked_df = add_global_rank(row_counts_df, ["file_path"], running="size").rows
    offsets_df = materialize(
        ranked_df.selectExpr("file_path", "bigint(running_total) - size AS rows_before")
    )
    return lookup(df, offsets_df, ["file_path"], "inner").selectExpr(
        "rows_before + row_no AS row_seq", *columns
    )
