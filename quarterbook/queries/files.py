"""Queries that extract, inspect and ingest archives, statement files and registry files."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import intake
from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.plans import statements
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.delimited import scan_delimited
from quarterbook.sources.registry import scan_registry_files
from quarterbook.sources.tables import read_table
from quarterbook.sources.workbooks import scan_workbooks
from quarterbook.storage.workspace import resolve_output_folder


def extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every landed archive to a path that encodes its quarter, and list the archive members."""
    archives_df = read_table(spark, data_dir, "ledger_archives")
    return intake.extract(archives_df, resolve_output_folder(spark, output_dir))


def file_catalog(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """List the statement files with the quarter parsed from each path, flagging the latest quarters."""
    return statements.build_file_catalog(_read_ledger_files(spark, data_dir), quarters)


def detect_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter and required columns of each delimited file, or report its skip reason."""
    return statements.build_dialect_report(_read_ledger_files(spark, data_dir))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column header in use and the role it maps to, for tracking schema drift."""
    return statements.build_header_report(_read_ledger_files(spark, data_dir))


def files_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement files that contain at least one claims line."""
    return statements.find_files_with_claims(_read_ledger_files(spark, data_dir))


def copied_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-for-byte duplicates of earlier statement files. Consolidation double-counts their lines."""
    return statements.copies(read_table(spark, data_dir, "ledger_files"))


def read_delimited_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV and TXT statements of any dialect into normalized ledger lines, and report skipped files."""
    scan = scan_delimited(
        statements.filter_by_format(
            statements.select_statement_files(_read_ledger_files(spark, data_dir)),
            "delimited",
        )
    )
    return intake.persist_scan(
        scan, resolve_output_folder(spark, output_dir), "file_path", "row_no"
    ).rows.drop("row_no")


def read_workbook_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every sheet of the XLSX statements into normalized ledger lines, and report skipped workbooks."""
    scan = scan_workbooks(
        statements.filter_by_format(
            statements.select_statement_files(_read_ledger_files(spark, data_dir)),
            "workbook",
        )
    )
    lines_df = intake.persist_scan(
        scan, resolve_output_folder(spark, output_dir), "file_path", "sheet_name"
    ).rows
    return lines_df.select(
        "file_path",
        "sheet_name",
        "row_no",
        *PERIOD_COLUMNS,
        "reg_ans",
        "descricao",
        "valor"
    )


def read_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the registry files into ordered rows of 20 string columns, and report unusable files."""
    scan = scan_registry_files(read_table(spark, data_dir, "registry_files"))
    return intake.persist_scan(
        scan, resolve_output_folder(spark, output_dir), "url", "row_no"
    ).rows


def ingest_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new statement files of any format into the typed ledger table, and return per-file results."""
    ledger = intake.LedgerTable(spark, resolve_output_folder(spark, output_dir))
    ledger.ingest(_read_ledger_files(spark, data_dir))
    return ledger.files()


def _read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_files").drop("landed_at")
