"""Run the jobs and reports for quarterly claims expenses."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import JobResult, intake, loading, quarterly
from quarterbook.jobs.reports import publish_table
from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.plans import market, serving
from quarterbook.queries.catalog import QUERIES
from quarterbook.queries.quarterly import run_source_audit
from quarterbook.schemas import EXPENSE_COLUMNS, SUMMARY_KEY
from quarterbook.session import build_session
from quarterbook.sources.file_tree import read_archive_tree, read_statement_tree
from quarterbook.sources.registry import (
    CONSOLIDATION_COLUMNS,
    ENRICHMENT_COLUMNS,
    read_registry,
)
from quarterbook.sources.staging import read_csv_by_heading
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.versions import VersionedFolder
from quarterbook.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 20


def run(
    spark: SparkSession,
    data: str,
    output: str,
    quarters: int = DEFAULT_QUARTERS,
    archives: str | None = None,
) -> JobResult:
    """Run the quarterly pipeline on the listing, archive and registry tables in DATA; ARCHIVES may be a directory."""
    pages_df, registry_files_df = read_tables(
        spark, data, "listing_pages", "registry_files"
    )
    archives_df = (
        read_archive_tree(spark, archives)
        if archives
        else read_table(spark, data, "ledger_archives")
    )
    return quarterly.run_from_portals(
        pages_df,
        archives_df,
        registry_files_df,
        output,
        quarters,
        require_registry=True,
    )


def audit_sources(
    spark: SparkSession,
    data: str,
    output: str,
    quarters: int = DEFAULT_QUARTERS,
    archives: str | None = None,
) -> JobResult:
    """Audit every archive and file that the pipeline would read from DATA or the ARCHIVES directory."""
    return publish_table(run_source_audit(spark, data, quarters, archives), output)


def run_files(
    spark: SparkSession,
    statements: str,
    registry: str,
    output: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Run the quarterly pipeline on the STATEMENTS directory and the REGISTRY file."""
    files_df = read_statement_tree(spark, statements)
    return quarterly.run_from_files(
        files_df, read_registry(spark, registry), output, quarters
    )


def extract(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Extract the archives under the ARCHIVES directory into OUTPUT."""
    return (
        intake.extract(read_archive_tree(spark, archives), output)
        .groupBy("status")
        .count()
    )


def ingest(spark: SparkSession, statements: str, ledger: str) -> DataFrame:
    """Ingest new files from the STATEMENTS directory into the LEDGER table."""
    table = intake.LedgerTable(spark, ledger)
    table.ingest(read_statement_tree(spark, statements))
    return table.files()


def consolidate(
    spark: SparkSession,
    statements: str,
    registry: str,
    output: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Sum the claims in the STATEMENTS directory for each operator in the REGISTRY file."""
    files_df = read_statement_tree(spark, statements)
    return quarterly.consolidate_files(
        files_df,
        read_registry(spark, registry, CONSOLIDATION_COLUMNS),
        output,
        quarters,
    )


def validate(spark: SparkSession, consolidated: str, output: str) -> JobResult:
    """Split the CONSOLIDATED CSV into valid rows and rejected rows with rejection reasons."""
    return quarterly.validate(
        read_csv_by_heading(spark, consolidated, EXPENSE_COLUMNS), output
    )


def enrich(
    spark: SparkSession, validated: str, registry: str, output: str
) -> JobResult:
    """Add id, category and state from the REGISTRY file to the VALIDATED CSV."""
    validated_df = read_csv_by_heading(spark, validated, EXPENSE_COLUMNS)
    return quarterly.enrich(
        validated_df, read_registry(spark, registry, ENRICHMENT_COLUMNS), output
    )


def aggregate(spark: SparkSession, enriched: str, output: str) -> JobResult:
    """Aggregate the ENRICHED CSV by operator name and state."""
    return quarterly.aggregate(
        read_csv_by_heading(spark, enriched, (*SUMMARY_KEY, "valor_despesas")), output
    )


def load(
    spark: SparkSession,
    warehouse: str,
    registry: str | None = None,
    expenses: str | None = None,
    summaries: str | None = None,
    strict: bool = False,
    sum_repeated: bool = False,
) -> DataFrame:
    """Upsert the registry, consolidated and aggregated CSV files into the WAREHOUSE."""
    target = Warehouse(spark, warehouse)
    return loading.load_csv(
        target, registry, expenses, summaries, strict, sum_repeated
    ).report()


def load_run(spark: SparkSession, warehouse: str, delivery: str) -> DataFrame:
    """Upsert the latest full pipeline run in the DELIVERY directory into the WAREHOUSE."""
    latest_version = VersionedFolder(spark, delivery).latest("registry")
    if latest_version is None:
        raise ValueError(f"no whole run has been published to {delivery}")
    return loading.load_run(Warehouse(spark, warehouse), latest_version.path).report()


def operators(
    spark: SparkSession,
    warehouse: str,
    page: int = 1,
    limit: int = serving.DEFAULT_PAGE_SIZE,
    collation: str = serving.DEFAULT_COLLATION,
) -> dict:
    """Get one page of the operator list."""
    return _collect_as_dicts(
        serving.get_operator_page(
            Warehouse(spark, warehouse).read("operators"), page, limit, collation
        )
    )[0]


def operator(spark: SparkSession, warehouse: str, cnpj: str) -> dict:
    """Look up the operator with tax id CNPJ."""
    records = _collect_as_dicts(
        serving.get_operator_detail(Warehouse(spark, warehouse).read("operators"), cnpj)
    )
    if not records:
        raise ValueError(f"no operator has the tax id {cnpj}")
    return records[0]


def history(spark: SparkSession, warehouse: str, cnpj: str) -> list[dict]:
    """Get the quarterly expense history of the operator with tax id CNPJ."""
    return _collect_as_dicts(
        serving.get_expense_history(Warehouse(spark, warehouse).read("expenses"), cnpj)
    )


def statistics(spark: SparkSession, warehouse: str) -> dict:
    """Get the total and mean of all expenses, and the top operators by expenses."""
    tables = Warehouse(spark, warehouse)
    return _collect_as_dicts(
        market.statistics(tables.read("expenses"), tables.read("operators"))
    )[0]


def superseded(spark: SparkSession, warehouse: str) -> list[str]:
    """List the WAREHOUSE directories superseded by later loads, for use in storage retention policies."""
    return Warehouse(spark, warehouse).superseded()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    quarters: int = 0,
) -> DataFrame:
    """Run query NAME on a table directory or warehouse; its output files, or else its result rows, go to OUTPUT."""
    if name not in QUERIES:
        raise ValueError(f"there is no query {name}; see the command 'list'")
    query_params = inspect.signature(QUERIES[name]).parameters
    if quarters and "quarters" not in query_params:
        raise ValueError(f"{name} takes no number of quarters")
    options = {"quarters": quarters} if quarters else {}
    if "output_dir" in query_params:
        return QUERIES[name](spark, data, output_dir=output, **options)
    result_df = QUERIES[name](spark, data, **options)
    return publish_table(result_df, output).rows if output else result_df


JOB_COMMANDS = (
    run,
    audit_sources,
    run_files,
    extract,
    ingest,
    consolidate,
    validate,
    enrich,
    aggregate,
    load,
    load_run,
)
QUERY_COMMANDS = (operators, operator, history, statistics, query, superseded)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:31}{query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    try:
        _print_result(command(spark or build_session(), **options))
    except (ValueError, AnalysisException, loading.LoadRefusedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in JOB_COMMANDS + QUERY_COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    subparsers.add_parser("list", help="Name and describe the queries.").set_defaults(
        command=None
    )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Derive CLI arguments from the command's signature. Parameters with a default become options."""
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(name, metavar=name.upper())
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                type=int if parameter.annotation is int else str,
            )


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _print_result(result: JobResult | DataFrame | dict | list) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
        return
    payload = (
        {"path": result.path, **result.report}
        if isinstance(result, JobResult)
        else result
    )
    print(json.dumps(payload, ensure_ascii=False, indent=2, default=str))
