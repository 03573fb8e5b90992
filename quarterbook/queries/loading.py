"""Warehouse load queries. The warehouse is kept in ``output_dir`` and seeded from the ``stored_`` tables, if any."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import loading as jobs
from quarterbook.jobs.quarterly import run_from_portals
from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.plans import integrity, loading
from quarterbook.sources.tables import existing_stored_tables, read_table, read_tables
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import resolve_output_folder


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load operators, expenses and summaries together, and report row counts and amounts by outcome."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, *jobs.INPUT_NAMES)
    return jobs.load(
        warehouse, _read_staged_tables(spark, data_dir, *jobs.INPUT_NAMES)
    ).report()


def load_operators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each company's latest registry row into the operators table, without overwriting newer data."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, "operators")
    return jobs.load(
        warehouse, _read_staged_tables(spark, data_dir, "operators")
    ).merged["operators"]


def load_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert consolidated rows into the expenses table, so late and restated quarters replace stored values."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, "operators", "expenses")
    return jobs.load(
        warehouse, _read_staged_tables(spark, data_dir, "expenses")
    ).merged["expenses"]


def load_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert aggregated rows into the summaries table, keyed by operator name and state."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, "summaries")
    return jobs.load(
        warehouse, _read_staged_tables(spark, data_dir, "summaries")
    ).merged["summaries"]


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every input row that a load would reject, with the reason. No tables are modified."""
    operators_df = read_table(spark, data_dir, "stored_operators")
    staged_tables = _read_staged_tables(spark, data_dir, *jobs.INPUT_NAMES)
    return jobs.dry_run(
        operators_df, staged_tables, resolve_output_folder(spark, output_dir)
    ).reject_list()


def refresh_warehouse_from_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Recompute the latest quarters from the raw ledger, upsert all three tables and return the merged expenses."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, *jobs.INPUT_NAMES)
    lines_df, registry_df = read_tables(
        spark, data_dir, "ledger_lines", "registry_rows"
    )
    return jobs.refresh_warehouse(warehouse, lines_df, registry_df, quarters).merged[
        "expenses"
    ]


def refresh_warehouse_from_portals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = DEFAULT_QUARTERS,
) -> DataFrame:
    """Run the full quarterly pipeline, load its CSV outputs into the warehouse and report counts by outcome."""
    output_dir = resolve_output_folder(spark, output_dir)
    inputs = read_tables(
        spark, data_dir, "listing_pages", "ledger_archives", "registry_files"
    )
    run = run_from_portals(*inputs, f"{output_dir}/runs", quarters)
    return jobs.load_run(
        _open_warehouse(spark, data_dir, output_dir, *jobs.INPUT_NAMES), run.path
    ).report()


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each key, each check constraint and the expenses-to-operators foreign key."""
    return integrity.violations(
        {
            table: read_table(spark, data_dir, f"stored_{table}")
            for table in jobs.INPUT_NAMES
        }
    )


def unchecked_copy_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in a copy of the warehouse that was written without validation."""
    unchecked_tables = {
        table: read_table(spark, data_dir, f"unchecked_{table}")
        for table in jobs.INPUT_NAMES
    }
    return integrity.violations(unchecked_tables)


def operator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored names, addresses and contacts that a registry load would overwrite or set to null."""
    return loading.find_overwritten_values(
        *read_tables(spark, data_dir, "stored_operators", "registry_rows")
    )


def restated_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored expenses whose amount or name a load would change, with the difference in amount."""
    inputs = read_tables(
        spark, data_dir, "stored_expenses", "staged_expenses", "stored_operators"
    )
    return loading.find_restatements(*inputs)


def duplicate_expense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (operator, quarter) keys in the staged expenses, with identical or conflicting amounts."""
    return loading.find_duplicate_expense_keys(
        read_table(spark, data_dir, "staged_expenses")
    )


def _open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Warehouse:
    return Warehouse(
        spark,
        resolve_output_folder(spark, output_dir),
        existing_stored_tables(spark, data_dir, *tables),
    )


def _read_staged_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return {
        table: read_table(spark, data_dir, jobs.INPUT_NAMES[table]) for table in tables
    }
