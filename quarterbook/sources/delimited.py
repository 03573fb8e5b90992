"""Parse CSV and TXT statements, detecting their encoding, separator and column order."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from quarterbook.functions import ColumnOrName, delimited
from quarterbook.functions.claims import COLUMN_ROLES, heading_role, role_of
from quarterbook.functions.money import parse_amount
from quarterbook.functions.text import normalize_key
from quarterbook.operators.projection import with_columns_once
from quarterbook.operators.sizing import repartition_if_few_splits
from quarterbook.sources.containers import CONTENT_COLUMNS
from quarterbook.sources.pieces import split_files_into_chunks

DELIMITED_SUFFIXES = ("csv", "txt")

# Output column names for the three roles in COLUMN_ROLES.
LINE_COLUMNS = ("reg_ans", "descricao", "vl_saldo_final")

# Files larger than BLOCK_BYTES are split into blocks of BLOCK_RECORDS records so tasks can parse them in parallel.
BLOCK_BYTES = 128 * 1024
BLOCK_RECORDS = 2_000


def with_text(files: DataFrame) -> DataFrame:
    """Decode ``file_bytes``, replacing it with ``encoding``, ``text`` and ``header``.

    The encoding is detected from the whole file before decoding, because the only Latin-1 byte may
    be in the last line. File chunks keep their existing ``header`` value.
    """
    existing_header = ["header"] if "header" in files.columns else []
    return (
        files.withColumn("encoding", delimited.detect_encoding("file_bytes"))
        .withColumn("text", delimited.decode_text("file_bytes", "encoding"))
        .withColumn(
            "header", coalesce(*existing_header, delimited.extract_header("text"))
        )
        .drop("file_bytes")
    )


def split_header(separator: ColumnOrName) -> Column:
    """Split the ``header`` column into an array of unquoted column names."""
    return transform(delimited.split_fields("header", separator), delimited.unquote)


def with_dialect(df: DataFrame, required: Sequence[str] = COLUMN_ROLES) -> DataFrame:
    """Detect the first separator that splits ``header`` into columns covering every ``required`` role.

    Adds ``separator``, ``headings``, ``roles`` and ``status``. The status is ``ok`` if a separator matches;
    otherwise it is ``empty`` or ``missing_columns`` and the other three columns are null.
    """

    def build_candidate(separator: Column) -> Column:
        return struct(
            separator.alias("separator"), split_header(separator).alias("headings")
        )

    def add_roles(candidate: Column) -> Column:
        normalized_headers = transform(candidate["headings"], normalize_key)
        return candidate.withField("roles", transform(normalized_headers, heading_role))

    candidates = transform(
        transform(lit(list(delimited.SEPARATORS)), build_candidate), add_roles
    )
    valid_candidates = F.filter(
        candidates, lambda x: size(array_except(lit(list(required)), x["roles"])) == 0
    )
    status = (
        when(col("dialect").isNotNull(), "ok")
        .when(col("header") == "", "empty")
        .otherwise("missing_columns")
    )
    dialect_df = df.withColumn("dialect", get(valid_candidates, 0))
    return dialect_df.select(*df.columns, status.alias("status"), "dialect.*")


def separator_for(header: str, required: Sequence[str] = COLUMN_ROLES) -> str:
    """Detect the same separator as ``with_dialect``, for chunking a file up front. Defaults to the first candidate."""
    for separator in delimited.SEPARATORS:
        header_fields = re.findall(
            delimited.DELIMITED_FIELD_PATTERN.replace("SEP", separator),
            header + separator,
        )
        if set(required) <= set(map(role_of, header_fields)):
            return separator
    return delimited.SEPARATORS[0]


def role_column_index(role: str) -> Column:
    """Return the 1-based index of the first column with ``role``, or null if no dialect was detected."""
    return array_position("roles", role).cast("int")


def explode_records(files: DataFrame) -> DataFrame:
    """Explode files or file chunks into a scan with one row per record.

    Replaces ``first_row``, ``text``, ``separator`` and ``status`` with ``row_no`` (1-based, excluding the header),
    ``record``, ``fields`` and ``problem``.
    """
    passthrough_columns = [name for name in files.columns if name != "text"]
    text_blocks = (
        when(col("status") != "ok", None)
        .when(octet_length("text") <= BLOCK_BYTES, array("text"))
        .otherwise(delimited.split_blocks("text", "separator", BLOCK_RECORDS))
    )
    blocks = repartition_if_few_splits(
        files.select(
            *passthrough_columns,
            posexplode_outer(text_blocks).alias("block_no", "block"),
        )
    )
    records = blocks.select(
        *passthrough_columns,
        "block_no",
        posexplode_outer(delimited.split_records("block", "separator")).alias(
            "place", "record"
        ),
    )
    problem = when(col("status") != "ok", col("status")).when(
        delimited.is_malformed("record"), "broken_quoting"
    )
    numbered_records = records.select(
        *(name for name in passthrough_columns if name not in ("separator", "status")),
        expr(f"first_row + block_no * {BLOCK_RECORDS}L + place AS row_no"),
        "record",
        delimited.split_fields("record", "separator").alias("fields"),
        problem.alias("problem"),
    )
    # A skipped file has a null row_no; keep only its first chunk so the problem is reported once.
    return numbered_records.filter("coalesce(row_no > 0, first_row = 0)").drop(
        "first_row"
    )


def scan_delimited(
    files: DataFrame, required: Sequence[str] = COLUMN_ROLES
) -> DataFrame:
    """Parse delimited files into a scan of ledger lines.

    ``files`` is a table of files, a file listing or extracted archives. Content columns are replaced with ``row_no``,
    ``reg_ans``, ``descricao``, ``vl_saldo_final``, its parsed amount ``valor`` (zero if not numeric) and ``problem``.
    Short records are padded and extra fields are ignored.
    """
    passthrough_columns = [
        name for name in files.columns if name not in CONTENT_COLUMNS
    ]
    field_indices = [
        (role_column_index(role) - 1).alias(name)
        for name, role in zip(LINE_COLUMNS, COLUMN_ROLES)
    ]
    dialect_df = with_dialect(
        with_text(
            split_files_into_chunks(files, partial(separator_for, required=required))
        ),
        required,
    )
    records = explode_records(
        dialect_df.select(
            *passthrough_columns,
            "first_row",
            "text",
            "separator",
            "status",
            *field_indices,
        )
    )
    unquote_exprs = {
        name: delimited.unquote(get("fields", name)) for name in LINE_COLUMNS
    }
    null_token_exprs = {name: delimited.token_to_null(name) for name in LINE_COLUMNS}
    lines = with_columns_once(records, unquote_exprs).withColumns(null_token_exprs)
    amount = coalesce(parse_amount("vl_saldo_final"), lit(0)).alias("valor")
    return lines.select(
        *passthrough_columns, "row_no", *LINE_COLUMNS, amount, "problem"
    )
