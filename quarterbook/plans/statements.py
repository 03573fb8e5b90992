"""Parse statement files of all supported formats into ledger lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    expr,
    length,
    sha2,
    struct,
    when,
)

from quarterbook.functions.claims import COLUMN_ROLES, is_claim
from quarterbook.functions.money import sum_amounts
from quarterbook.functions.periods import path_tag, parse_quarter_tag
from quarterbook.functions.text import has_suffix, normalize_key
from quarterbook.operators.latest import (
    DEFAULT_QUARTERS,
    in_periods,
    get_latest_periods,
)
from quarterbook.operators.lookup import lookup
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources import filter_parsed_rows
from quarterbook.sources.archives import unpack_archives
from quarterbook.sources.delimited import (
    DELIMITED_SUFFIXES,
    role_column_index,
    scan_delimited,
    with_dialect,
    with_text,
)
from quarterbook.sources.workbooks import WORKBOOK_SUFFIXES, scan_workbooks
from quarterbook.storage.workspace import materialize


def with_format(files: DataFrame) -> DataFrame:
    """Add ``file_format`` (``delimited``, ``workbook`` or null) from the file extension, unless already present."""
    if "file_format" in files.columns:
        return files
    format_expr = when(has_suffix("file_path", *DELIMITED_SUFFIXES), "delimited")
    return files.withColumn(
        "file_format",
        format_expr.when(has_suffix("file_path", *WORKBOOK_SUFFIXES), "workbook"),
    )


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Filter to files of one format. If the table is partitioned by ``file_format``, other partitions are pruned."""
    return (
        with_format(files).filter(col("file_format") == file_format).drop("file_format")
    )


def stage_members(archives: DataFrame) -> DataFrame:
    """Unpack archives once into a staging table partitioned by format, so each reader scans only its own files."""
    return materialize(with_format(unpack_archives(archives)), "file_format")


def select_statement_files(files: DataFrame) -> DataFrame:
    """Select files with a supported format and a quarter tag in their path, adding ``ano`` and ``trimestre``."""
    with_periods = with_format(files).withColumns(
        parse_quarter_tag(path_tag("file_path"))
    )
    return with_periods.filter("file_format IS NOT NULL AND ano IS NOT NULL")


def select_recent_statement_files(
    files: DataFrame, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Select the latest quarters' statement files by path only, so an unreadable file's quarter still counts."""
    statements = select_statement_files(files)
    return statements.filter(in_periods(get_latest_periods(statements, quarters)))


def build_file_catalog(files: DataFrame, quarters: int = DEFAULT_QUARTERS) -> DataFrame:
    """List each statement file's format, period and size, and whether it belongs to the latest quarters."""
    statements = select_statement_files(files)
    size = col("size_bytes") if "size_bytes" in files.columns else length("file_bytes")
    return statements.select(
        "file_path",
        "file_format",
        *PERIOD_COLUMNS,
        size.cast("bigint").alias("size_bytes"),
        in_periods(get_latest_periods(statements, quarters)).alias("is_latest"),
    )


def scan_statements(
    files: DataFrame, required: Sequence[str] = COLUMN_ROLES, last_match: bool = True
) -> DataFrame:
    """Scan delimited files and workbooks and union the results. See their readers for the arguments."""
    delimited_rows = scan_delimited(
        filter_by_format(files, "delimited"), required
    ).drop("vl_saldo_final")
    workbook_rows = scan_workbooks(
        filter_by_format(files, "workbook"), required, last_match
    )
    return delimited_rows.unionByName(workbook_rows, allowMissingColumns=True)


def compute_file_totals(statements: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the line count and total amount per statement file. Both are zero for a file with no lines."""
    placeholder_rows = statements.select("file_path", *PERIOD_COLUMNS)
    return (
        lines.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("file_path", *PERIOD_COLUMNS)
        .agg(count("valor").alias("line_count"), sum_amounts("valor").alias("amount"))
    )


def find_files_with_claims(files: DataFrame) -> DataFrame:
    """Return the paths of files that contain a claims line. Requires only a description column, not a period."""
    scan = scan_statements(files, ["description"], last_match=False)
    return filter_parsed_rows(scan).filter(is_claim()).select("file_path").distinct()


def copies(files: DataFrame) -> DataFrame:
    """Find non-empty statement files that duplicate an earlier file's content, so their lines are double-counted."""
    statements = select_statement_files(files).filter(length("file_bytes") > 0)
    digest = sha2("file_bytes", 256).alias("sha256")
    hashed = materialize(
        statements.select("file_path", "landed_at", *PERIOD_COLUMNS, digest)
    )
    hash_groups = hashed.groupBy("sha256").agg(
        F.min(struct("landed_at", "file_path", *PERIOD_COLUMNS)).alias("original"),
        count("*").alias("paths"),
    )
    duplicates = lookup(hashed, hash_groups.filter("paths > 1"), ["sha256"], "inner")
    return duplicates.filter("file_path != original.file_path").selectExpr(
        "file_path",
        *PERIOD_COLUMNS,
        "sha256",
        "original.file_path AS original_path",
        "ano = original.ano AND trimestre = original.trimestre AS same_period",
    )


def build_dialect_report(files: DataFrame) -> DataFrame:
    """Report each delimited file's encoding, status, separator and the indexes of the three required columns."""
    column_indexes = [
        role_column_index(role).alias(f"{role}_column") for role in COLUMN_ROLES
    ]
    return _detect_dialects(files).select(
        "file_path", "encoding", "status", "separator", *column_indexes
    )


def build_header_report(files: DataFrame) -> DataFrame:
    """Report each header in the readable delimited files, its role, and how many files contain it and use it."""
    readable_files = _detect_dialects(files).filter(col("status") == "ok")
    headers = readable_files.selectExpr(
        "headings", "roles", "explode(array_distinct(headings)) AS heading"
    )
    indexed_headers = headers.filter("heading != ''").withColumn(
        "place", expr("int(array_position(headings, heading))")
    )
    is_selected = expr(
        "column_role != 'ignored' AND array_position(roles, column_role) = place"
    )
    header_counts = (
        indexed_headers.withColumn("column_role", element_at("roles", col("place")))
        .groupBy("heading", "column_role")
        .agg(
            count("*").alias("file_count"), count_if(is_selected).alias("chosen_count")
        )
    )
    return header_counts.select(
        "heading",
        normalize_key("heading").alias("normalized"),
        "column_role",
        "file_count",
        "chosen_count",
    )


def _detect_dialects(files: DataFrame) -> DataFrame:
    return with_dialect(
        with_text(
            filter_by_format(files, "delimited").select("file_path", "file_bytes")
        )
    )
