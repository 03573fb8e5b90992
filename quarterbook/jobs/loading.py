"""Warehouse load jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quarterbook.jobs import publishing, write_run_report
from quarterbook.operators.latest import DEFAULT_QUARTERS, Period, in_periods
from quarterbook.operators.sizing import materialize_if_large
from quarterbook.plans import claims, expenses, loading
from quarterbook.plans.registry import get_latest_registrations
from quarterbook.schemas import (
    EXPENSE_COLUMNS,
    PERIOD_COLUMNS,
    REGISTRY_COLUMNS,
    SUMMARY_COLUMNS,
    TOTAL_TYPE,
)
from quarterbook.sinks.tables import write_by_period, write_table
from quarterbook.sources.staging import read_text_csv
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import materialize, run_concurrently

# Per warehouse table: the name of its input, and the measure summed in the load report.
INPUT_NAMES = {
    "operators": "registry_rows",
    "expenses": "staged_expenses",
    "summaries": "staged_summaries",
}
MEASURE_EXPRESSIONS = {
    "operators": "CAST(NULL AS decimal)",
    "expenses": "valor_despesas",
    "summaries": "total_despesas",
}

# Rejection reasons that fail a strict load. Malformed and superseded rows are expected and do not.
VIOLATION_REASONS = ("constraint", "duplicate", "orphan")


class LoadRefusedError(RuntimeError):
    """A row in a strict load violates a unique key, a check constraint or the expenses-to-operators foreign key."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load, by table: the merged rows with their ``outcome``, and the rejected rows."""

    path: str
    merged: dict[str, DataFrame]
    rejects: dict[str, DataFrame]

    def reject_list(self) -> DataFrame:
        """Return every rejected row's source table, ``row_seq`` and ``reason``."""
        reject_dfs = [
            rows.selectExpr(
                f"'{INPUT_NAMES[table]}' AS source_table", "row_seq", "reason"
            )
            for table, rows in self.rejects.items()
        ]
        return reduce(DataFrame.union, reject_dfs)

    def report(self) -> DataFrame:
        """Return row counts and amounts per table and outcome. Rejection reasons are outcomes with a null amount."""
        merged_dfs = [
            rows.selectExpr(
                f"'{table}' AS table_name",
                "outcome",
                f"{MEASURE_EXPRESSIONS[table]} AS amount",
            )
            for table, rows in self.merged.items()
        ]
        reject_dfs = [
            rows.selectExpr(f"'{table}'", "reason", "NULL")
            for table, rows in self.rejects.items()
        ]
        return (
            reduce(DataFrame.union, merged_dfs + reject_dfs)
            .groupBy("table_name", "outcome")
            .agg(
                count("*").alias("row_count"),
                F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
            )
        )


def load(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], strict: bool = False
) -> LoadResult:
    """Clean staged text and atomically upsert all tables into one new warehouse version.

    ``staged`` maps any of ``operators``, ``expenses`` and ``summaries`` to its input. Operators are validated first,
    so expenses may reference operators from the same load. Rejected rows are written to ``rejected_<table>``;
    with ``strict``, any of the ``VIOLATION_REASONS`` raises instead and leaves the warehouse unchanged.
    """
    with publishing(warehouse.spark, warehouse.root) as path:
        return _load_staged(path, warehouse, staged, strict)


def load_csv(
    warehouse: Warehouse,
    registry_csv: str | None = None,
    expenses_csv: str | None = None,
    summaries_csv: str | None = None,
    strict: bool = False,
    sum_repeated: bool = False,
) -> LoadResult:
    """Run ``load`` on CSV files or folders, mapping columns by position. The registry is semicolon-separated.

    With ``sum_repeated``, expense rows with duplicate keys are summed rather than rejected.
    """
    csv_specs = {
        "operators": (registry_csv, REGISTRY_COLUMNS, ";"),
        "expenses": (expenses_csv, EXPENSE_COLUMNS, ","),
        "summaries": (summaries_csv, SUMMARY_COLUMNS, ","),
    }
    spark = warehouse.spark
    readers = {
        table: partial(read_text_csv, spark, *spec, numbered=True)
        for table, spec in csv_specs.items()
        if spec[0]
    }
    with publishing(spark, warehouse.root) as path:
        staged = dict(zip(readers, run_concurrently(spark, *readers.values())))
        if sum_repeated and expenses_csv:
            staged["expenses"] = loading.sum_duplicate_keys(staged["expenses"])
        return _load_staged(path, warehouse, staged, strict)


def load_run(warehouse: Warehouse, run_path: str) -> LoadResult:
    """Run ``load_csv`` on the registry, consolidated rows and summary published by a full quarterly run."""
    return load_csv(
        warehouse,
        *(
            f"{run_path}/{output}"
            for output in ("registry", "consolidated", "aggregated")
        ),
    )


def dry_run(
    operators: DataFrame, staged: Mapping[str, DataFrame], output_dir: str
) -> LoadResult:
    """Publish the rows that a ``load`` into a warehouse with these ``operators`` would reject."""
    spark = operators.sparkSession
    with publishing(spark, output_dir) as path:
        screened = _validate_inputs(operators, staged)
        written_dfs = run_concurrently(
            spark,
            *(partial(_write_rejects, *entry, path) for entry in screened.items()),
        )
        return LoadResult(path, {}, dict(zip(screened, written_dfs)))


def refresh_warehouse(
    warehouse: Warehouse,
    lines: DataFrame,
    registry: DataFrame,
    quarters: int = DEFAULT_QUARTERS,
) -> LoadResult:
    """Recompute the latest quarters from the ledger and load operators, expenses and summaries.

    Expenses are the consolidated rows before validation and summaries come from validated ones, so a company
    with invalid check digits has expenses but no summary.
    """
    with publishing(warehouse.spark, warehouse.root) as path:
        registry = materialize_if_large(registry)
        totals = claims.compute_claims_totals(
            claims.filter_recent_claims_lines(lines, quarters)
        )
        consolidated = materialize(expenses.consolidate(totals, registry))
        valid_df = expenses.valid_rows(expenses.validate(consolidated))
        summary = expenses.summarize(
            expenses.enrich(valid_df, get_latest_registrations(registry))
        )
        staged = {
            "operators": registry,
            "expenses": loading.to_staging_format(consolidated),
            "summaries": loading.to_staging_format(expenses.format_summary(summary)),
        }
        return _load_staged(path, warehouse, staged)


def _load_staged(
    path: str,
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    strict: bool = False,
) -> LoadResult:
    screened = _validate_inputs(warehouse.read("operators"), staged)
    if strict:
        _raise_on_violations(screened)
    merge_tasks = [
        partial(_write_merged, warehouse, table, rows, path)
        for table, rows in screened.items()
    ]
    reject_tasks = [
        partial(_write_rejects, table, rows, path) for table, rows in screened.items()
    ]
    tables_to_copy = [table for table in warehouse.unwritten() if table not in screened]
    copy_tasks = [
        partial(_write_warehouse_table, table, warehouse.read(table), path)
        for table in tables_to_copy
    ]
    written_dfs = run_concurrently(
        warehouse.spark, *merge_tasks, *reject_tasks, *copy_tasks
    )
    write_run_report(warehouse.spark, path, {"loaded": list(screened)})
    return LoadResult(
        path,
        dict(zip(screened, written_dfs)),
        dict(zip(screened, written_dfs[len(screened) :])),
    )


def _validate_inputs(
    stored_operators: DataFrame, staged: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Validate each input once and materialize it as a staging table holding both accepted and rejected rows."""
    if not staged or not staged.keys() <= INPUT_NAMES.keys():
        raise ValueError(f"a load takes one or more of {', '.join(INPUT_NAMES)}")
    screened = {}

    def validate_operators_and_expenses() -> None:
        known_cnpjs = stored_operators.select("cnpj")
        if "operators" in staged:
            screened["operators"] = loading.materialize_validated(
                loading.validate_staged_operators(staged["operators"])
            )
            known_cnpjs = known_cnpjs.union(
                loading.select_accepted(screened["operators"]).select("cnpj")
            ).distinct()
        if "expenses" in staged:
            screened["expenses"] = loading.materialize_validated(
                loading.validate_staged_expenses(staged["expenses"], known_cnpjs)
            )

    def validate_summaries() -> None:
        if "summaries" in staged:
            screened["summaries"] = loading.materialize_validated(
                loading.validate_staged_summaries(staged["summaries"])
            )

    run_concurrently(
        stored_operators.sparkSession,
        validate_operators_and_expenses,
        validate_summaries,
    )
    return {table: screened[table] for table in INPUT_NAMES if table in screened}


def _raise_on_violations(screened: Mapping[str, DataFrame]) -> None:
    for table, rows in screened.items():
        violation = (
            rows.filter(col("reason").isin(*VIOLATION_REASONS))
            .select("row_seq", "reason")
            .first()
        )
        if violation:
            raise LoadRefusedError(
                f"row {violation.row_seq} for {table} is rejected: {violation.reason}"
            )


def _write_merged(
    warehouse: Warehouse, table: str, screened: DataFrame, path: str
) -> DataFrame:
    existing_df = warehouse.read(table)
    incoming_df = loading.select_accepted(screened)
    is_affected = lit(True)
    if table == "expenses" and warehouse.holds(table):
        # Accepted rows span at most 404 quarters, so collecting is safe. Other partitions are not read or rewritten.
        is_affected = in_periods(
            [
                Period(*row)
                for row in incoming_df.select(*PERIOD_COLUMNS).distinct().collect()
            ]
        )
    written_df = _write_warehouse_table(
        table, loading.merge(table, existing_df.filter(is_affected), incoming_df), path
    )
    return written_df.unionByName(
        existing_df.filter(~is_affected).withColumn("outcome", lit("kept"))
    )


def _write_warehouse_table(table: str, rows: DataFrame, path: str) -> DataFrame:
    if table == "expenses":
        return write_by_period(rows, f"{path}/{table}", cluster_by="cnpj")
    return write_table(rows, f"{path}/{table}")


def _write_rejects(table: str, screened: DataFrame, path: str) -> DataFrame:
    return write_table(loading.rejected(screened), f"{path}/rejected_{table}")
