"""Streaming jobs that process all available input and stop. They resume when rerun with the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.tables import read_table, read_tables, stream_table
from quarterbook.storage.workspace import resolve_output_folder
from quarterbook.streaming import ledger, warehouse


def stream_claims_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update claims totals per filer and quarter from ledger lines, with no cutoff for late data."""
    lines = stream_table(spark, data_dir, "ledger_lines")
    return (
        ledger.claims_totals(lines, resolve_output_folder(spark, output_dir))
        .catch_up()
        .current()
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and aggregate each statement archive as it arrives, instead of recomputing whole quarters."""
    archives = stream_table(spark, data_dir, "ledger_archives")
    return (
        ledger.archive_totals(archives, resolve_output_folder(spark, output_dir))
        .catch_up()
        .current()
    )


def stream_latest_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest closing balance of each account as filings, duplicates and corrections arrive."""
    lines = stream_table(spark, data_dir, "ledger_lines")
    return (
        ledger.latest_balances(lines, resolve_output_folder(spark, output_dir))
        .catch_up()
        .current()
    )


def stream_late_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ledger lines by arrival date and reporting quarter, to show which closed quarters need a rerun."""
    lines = stream_table(spark, data_dir, "ledger_lines")
    return (
        ledger.daily_arrivals(lines, resolve_output_folder(spark, output_dir))
        .catch_up()
        .current()
    )


def stream_validate_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and enrich consolidated rows as they arrive, and return each row's routing outcome."""
    staged_expenses = stream_table(spark, data_dir, "staged_expenses")
    registry = read_table(spark, data_dir, "registry_rows")
    routing_stream = warehouse.validate_and_enrich(
        staged_expenses, registry, resolve_output_folder(spark, output_dir)
    )
    return warehouse.routing_outcomes(routing_stream.catch_up())


def stream_expense_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert consolidated rows into the expense table, keeping the latest row for each key."""
    staged_expenses = stream_table(spark, data_dir, "staged_expenses")
    stored_tables = read_tables(spark, data_dir, "stored_expenses", "stored_operators")
    return (
        warehouse.expense_upserts(
            staged_expenses, *stored_tables, resolve_output_folder(spark, output_dir)
        )
        .catch_up()
        .current()
    )


def stream_operator_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert registry rows into the operator table, never overwriting newer data with older data."""
    registry = stream_table(spark, data_dir, "registry_rows")
    stored_operators = read_table(spark, data_dir, "stored_operators")
    return (
        warehouse.operator_upserts(
            registry, stored_operators, resolve_output_folder(spark, output_dir)
        )
        .catch_up()
        .current()
    )
