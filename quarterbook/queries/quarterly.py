"""Queries for the quarterly ETL pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import intake, quarterly
from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.plans import claims, expenses, sourcing
from quarterbook.plans.registry import get_latest_registrations
from quarterbook.sources.file_tree import read_archive_tree
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.workspace import resolve_output_folder


def quarterly_etl_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Run the full pipeline on listings, archives and registry files, write six outputs and return the ranked summary."""
    inputs = read_tables(
        spark, data_dir, "listing_pages", "ledger_archives", "registry_files"
    )
    return quarterly.run_from_portals(
        *inputs, resolve_output_folder(spark, output_dir), quarters
    ).rows


def run_source_audit(
    spark: SparkSession,
    data_dir: str,
    quarters: int = DEFAULT_QUARTERS,
    archives_dir: str | None = None,
) -> DataFrame:
    """List every archive and extracted file in the run, with the claims it contributed or the reason it had none."""
    pages_df = read_table(spark, data_dir, "listing_pages")
    archives_df = (
        read_archive_tree(spark, archives_dir)
        if archives_dir
        else read_table(spark, data_dir, "ledger_archives")
    )
    return sourcing.audit_sources(pages_df, archives_df, quarters)


def ledger_to_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Compute the ranked total, mean and standard deviation of claims per name and state from raw ledger lines."""
    inputs = read_tables(spark, data_dir, "ledger_lines", "registry_rows")
    return quarterly.run_from_ledger(
        *inputs, resolve_output_folder(spark, output_dir), quarters
    ).rows


def quarterly_claims_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the claims expenses in the raw ledger per filer and quarter, for all quarters."""
    return claims.compute_claims_totals(
        claims.claims_lines(read_table(spark, data_dir, "ledger_lines"))
    )


def quarterly_claims_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each quarter's claims expense from the year-to-date closing balances."""
    return claims.compute_quarterly_flow(quarterly_claims_totals(spark, data_dir))


def consolidate_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Consolidate the latest quarters of ledger lines into claims expenses with each operator's tax ID and name."""
    inputs = read_tables(spark, data_dir, "ledger_lines", "registry_rows")
    return quarterly.consolidate_lines(
        *inputs, resolve_output_folder(spark, output_dir), quarters
    ).rows


def consolidate_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Consolidate the latest quarters of CSV, TXT and XLSX statements into claims expenses per operator."""
    inputs = read_tables(spark, data_dir, "ledger_files", "registry_rows")
    return quarterly.consolidate_files(
        *inputs, resolve_output_folder(spark, output_dir), quarters
    ).rows


def consolidate_extracted_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Extract all landed archives, including unlisted ones, to a directory tree and consolidate the extracted files."""
    archives_df, registry_df = read_tables(
        spark, data_dir, "ledger_archives", "registry_rows"
    )
    output_dir = resolve_output_folder(spark, output_dir)
    files_df = intake.list_extracted_files(
        intake.extract(archives_df, f"{output_dir}/extracted"),
        f"{output_dir}/extracted",
    )
    return quarterly.consolidate_files(files_df, registry_df, output_dir, quarters).rows


def validate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the tax ID, name and amount of consolidated rows, keeping each rejected row with all its reasons."""
    return quarterly.validate(
        read_table(spark, data_dir, "staged_expenses"),
        resolve_output_folder(spark, output_dir),
    ).rows


def enrich_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join valid rows to each operator's latest registration, and report unmatched rows."""
    staged_df, registry_df = read_tables(
        spark, data_dir, "staged_expenses", "registry_rows"
    )
    valid_df = expenses.valid_rows(expenses.validate(staged_df))
    return quarterly.enrich(
        valid_df, registry_df, resolve_output_folder(spark, output_dir)
    ).rows


def aggregate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute total, mean and population stddev of valid, enriched rows per name and state, ranked by total."""
    staged_df, registry_df = read_tables(
        spark, data_dir, "staged_expenses", "registry_rows"
    )
    enriched_df = expenses.enrich(
        expenses.valid_rows(expenses.validate(staged_df)),
        get_latest_registrations(registry_df),
    )
    return quarterly.aggregate(
        enriched_df, resolve_output_folder(spark, output_dir)
    ).rows


def export_expense_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export consolidated rows as compressed CSV and read them back the same way the next stage does."""
    return quarterly.export_csv(
        read_table(spark, data_dir, "staged_expenses"),
        resolve_output_folder(spark, output_dir),
    ).rows


def etl_reconciliation(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Report row counts and amounts at each pipeline stage to show what is rejected, duplicated or dropped."""
    lines_df, registry_df = read_tables(
        spark, data_dir, "ledger_lines", "registry_rows"
    )
    return expenses.reconcile(
        claims.compute_claims_totals(
            claims.filter_recent_claims_lines(lines_df, quarters)
        ),
        registry_df,
    )
