"""Read the regulator's registry files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    get,
    lit,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from quarterbook.functions import delimited
from quarterbook.functions.text import normalize_key
from quarterbook.schemas import REGISTRY_COLUMNS, MissingColumnsError
from quarterbook.sources import filter_parsed_rows
from quarterbook.sources.delimited import explode_records, split_header, with_text
from quarterbook.sources.file_tree import list_delivered_files
from quarterbook.sources.pieces import split_files_into_chunks
from quarterbook.storage.workspace import materialize

SEPARATOR = ";"

# Registry columns required by each stage and by a full run.
CONSOLIDATION_COLUMNS = ("registro_operadora", "cnpj", "razao_social")
ENRICHMENT_COLUMNS = ("registro_operadora", "cnpj", "modalidade", "uf")
REQUIRED_COLUMNS = tuple(dict.fromkeys(CONSOLIDATION_COLUMNS + ENRICHMENT_COLUMNS))


def scan_registry_files(
    files_df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse semicolon-separated registry files into ``url``, ``row_no``, twenty string columns and ``problem``.

    Header matching ignores case, accents and column order; for duplicate headers, the last is used. A file
    missing any ``required`` column is skipped; other missing columns are null.
    """
    with_keys_df = _with_header_keys(
        split_files_into_chunks(files_df, lambda header: SEPARATOR), required
    )
    column_indices = transform(
        _to_header_keys(REGISTRY_COLUMNS), _last_column_index
    ).alias("places")
    records_df = explode_records(
        with_keys_df.select(
            "url", "first_row", "text", "separator", "status", column_indices
        )
    )
    fields = transform("places", lambda index: delimited.unquote(get("fields", index)))
    return records_df.withColumn(
        "cells", transform(fields, delimited.token_to_null)
    ).selectExpr(
        "url",
        "row_no",
        *(f"cells[{index}] AS {name}" for index, name in enumerate(REGISTRY_COLUMNS)),
        "problem",
    )


def registry_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's ``url``, header validation ``status`` and missing columns (``absent``)."""
    column_names = lit(list(REGISTRY_COLUMNS))
    missing_columns = F.filter(
        column_names, lambda name: ~array_contains("keys", replace(name, lit("_")))
    )
    with_keys_df = _with_header_keys(files_df, REQUIRED_COLUMNS)
    return with_keys_df.select(
        "url", "status", when(col("header") != "", missing_columns).alias("absent")
    )


def combine_registry_files(scan_df: DataFrame) -> DataFrame:
    """Return the parsed rows of a scan with a ``row_seq`` sort key that orders them by file, then by row.

    The key is a ``(url, row_no)`` struct because a sequential number would require a global sort of the registry.
    """
    return filter_parsed_rows(scan_df).select(
        struct("url", "row_no").alias("row_seq"), *REGISTRY_COLUMNS
    )


def read_registry(
    spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Read the registry from a file or a folder of files.

    Raises if any file is empty or missing a ``required`` column, or if there are no rows.
    """
    files_df = list_delivered_files(spark, path, "url")
    scan_df = materialize(scan_registry_files(files_df, required))
    invalid_file = scan_df.filter("problem IN ('empty', 'missing_columns')").first()
    if invalid_file:
        file_path = f"{path}/{invalid_file.url}".rstrip("/")
        raise MissingColumnsError(
            f"{file_path} needs the columns {', '.join(required)}"
        )
    if filter_parsed_rows(scan_df).isEmpty():
        raise ValueError(f"{path} holds no registry rows")
    return combine_registry_files(scan_df)


def _with_header_keys(files_df: DataFrame, required: Sequence[str]) -> DataFrame:
    decoded_df = with_text(files_df).withColumn("separator", lit(SEPARATOR))
    with_keys_df = decoded_df.withColumn(
        "keys", transform(split_header("separator"), normalize_key)
    )
    status = (
        when(col("header") == "", "empty")
        .when(
            size(array_except(_to_header_keys(required), "keys")) > 0, "missing_columns"
        )
        .otherwise("ok")
    )
    return with_keys_df.withColumn("status", status)


def _to_header_keys(column_names: Sequence[str]) -> Column:
    return split(lit(" ".join(column_names).replace("_", "")), " ")


def _last_column_index(key: Column) -> Column:
    position_from_end = array_position(reverse("keys"), key)
    return when(position_from_end > 0, size("keys") - position_from_end).cast("int")
