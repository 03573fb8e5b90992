"""The quarterly pipeline, as end-to-end jobs and as individual stages.

Outputs are CSV folders: ``consolidated``, ``validated``, ``invalid``, ``enriched``, ``unmatched`` and
``aggregated``. A name ending in ``_gz`` is a compressed copy. A job also writes the typed rows of its
last stage as Parquet to ``table``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from quarterbook.functions.claims import is_claim
from quarterbook.functions.money import sum_amounts
from quarterbook.functions.text import digits_only, strip
from quarterbook.jobs import JobResult, Writer, publishing, write_outputs
from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.operators.lookup import select_files
from quarterbook.operators.sizing import materialize_if_large
from quarterbook.plans import claims, discovery, expenses, sourcing, statements
from quarterbook.plans.registry import get_latest_registrations
from quarterbook.schemas import CSV_HEADERS, EXPENSE_COLUMNS, PERIOD_COLUMNS
from quarterbook.sinks.delivery import read_exported_csv, write_csv, write_registry_csv
from quarterbook.sinks.tables import write_counted, write_table
from quarterbook.sources import filter_parsed_rows, skipped
from quarterbook.sources.registry import combine_registry_files, scan_registry_files
from quarterbook.storage.versions import read_parquet
from quarterbook.storage.workspace import materialize, run_concurrently


def run_from_portals(
    pages: DataFrame,
    archives: DataFrame,
    registry_files: DataFrame,
    output_dir: str,
    quarters: int = DEFAULT_QUARTERS,
    require_registry: bool = False,
) -> JobResult:
    """Run the full pipeline, from stored listings, landed archives and registry files to the ranked summary.

    Besides the six outputs it publishes the ``registry`` that was used, for the warehouse load, and lists
    the archives, statements and registry files that were skipped, and the portals without a registry. With
    ``require_registry``, a run that finds no registry rows raises and publishes nothing.
    """
    spark = pages.sparkSession

    def read_statements() -> tuple[DataFrame, dict[str, Writer]]:
        archive_plan, members = sourcing.unpack_latest_archives(
            pages, archives, quarters
        )
        totals, skipped_df = _aggregate_statements(
            members.drop("archive_path", "status"), quarters
        )
        missing_df = archive_plan.filter("pending").selectExpr(
            "archive_path", "'not_landed' AS problem"
        )
        unreadable_df = members.filter("status = 'unreadable'").select(
            "archive_path", "status"
        )
        return totals, _parquet_writers(
            wanted_archives=archive_plan,
            skipped_archives=missing_df.union(unreadable_df),
            skipped_statements=skipped_df,
        )

    def read_registry() -> tuple[DataFrame, dict[str, Writer]]:
        registry_links = materialize(discovery.select_registry_links(pages))
        selected_files = select_files(
            registry_files, registry_links.selectExpr("registry_url AS url"), "url"
        )
        scan_df = materialize(scan_registry_files(selected_files))
        registry_df = combine_registry_files(scan_df)
        missing_df = sourcing.find_missing_registries(
            pages, registry_links, registry_files
        )
        if require_registry and registry_df.isEmpty():
            raise ValueError(
                "no portal has a usable registry; the query registry_readiness tells why"
            )
        skipped_df = skipped(scan_df, "url", "row_no").unionByName(
            missing_df, allowMissingColumns=True
        )
        return registry_df, {
            "registry": partial(write_registry_csv, registry_df)
        } | _parquet_writers(skipped_registry=skipped_df)

    with publishing(spark, output_dir) as path:
        (totals, statement_writers), (registry, registry_writers) = run_concurrently(
            spark, read_statements, read_registry
        )
        summary, expense_writers = _build_stage_outputs(totals, registry)
        return _write_with_summary(
            path, summary, registry_writers | statement_writers | expense_writers
        )


def run_from_files(
    files: DataFrame,
    registry: DataFrame,
    output_dir: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Publish the six outputs, the ``registry`` and the ranked summary from unpacked statement files."""
    with publishing(files.sparkSession, output_dir) as path:
        totals, skipped_df = _aggregate_statements(files, quarters)
        summary, expense_writers = _build_stage_outputs(totals, registry)
        input_writers = {
            "registry": partial(write_registry_csv, registry)
        } | _parquet_writers(skipped_statements=skipped_df)
        return _write_with_summary(path, summary, input_writers | expense_writers)


def run_from_ledger(
    lines: DataFrame,
    registry: DataFrame,
    output_dir: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Publish the six outputs and the ranked summary from an existing table of ledger lines."""
    with publishing(lines.sparkSession, output_dir) as path:
        totals = claims.compute_claims_totals(
            claims.filter_recent_claims_lines(lines, quarters)
        )
        return _write_with_summary(
            path, *_build_stage_outputs(totals, materialize_if_large(registry))
        )


def consolidate_lines(
    lines: DataFrame,
    registry: DataFrame,
    output_dir: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Publish consolidated claims expenses for the latest quarters from a table of ledger lines."""
    totals = claims.compute_claims_totals(
        claims.filter_recent_claims_lines(lines, quarters)
    )
    with publishing(lines.sparkSession, output_dir) as path:
        consolidated = write_table(
            expenses.consolidate(totals, registry), f"{path}/table"
        )
        return write_outputs(
            path, consolidated, _csv_writers(consolidated=consolidated)
        )


def consolidate_files(
    files: DataFrame,
    registry: DataFrame,
    output_dir: str,
    quarters: int = DEFAULT_QUARTERS,
) -> JobResult:
    """Publish consolidated claims expenses for the latest quarters from statement files.

    ``files`` is a table of files or a folder tree from ``read_statement_tree``. Files that are unreadable or
    missing a column are listed in ``skipped_statements``.
    """
    with publishing(files.sparkSession, output_dir) as path:
        totals, skipped_df = _aggregate_statements(files, quarters)
        consolidated = write_table(
            expenses.consolidate(totals, registry), f"{path}/table"
        )
        return write_outputs(
            path,
            consolidated,
            _csv_writers(consolidated=consolidated)
            | _parquet_writers(skipped_statements=skipped_df),
        )


def validate(consolidated: DataFrame, output_dir: str) -> JobResult:
    """Validate a table or ``read_csv_by_heading`` result, and publish valid rows and invalid rows with reasons."""
    with publishing(consolidated.sparkSession, output_dir) as path:
        checked_df = write_table(expenses.validate(consolidated), f"{path}/table")
        writers = _csv_writers(
            validated=expenses.valid_rows(checked_df),
            invalid=expenses.filter_invalid_rows(checked_df),
        )
        return write_outputs(path, checked_df, writers)


def enrich(valid_df: DataFrame, registry: DataFrame, output_dir: str) -> JobResult:
    """Publish validated rows joined to their registration. Unmatched rows are also published separately."""
    valid_df = valid_df.withColumn("cnpj", digits_only("cnpj"))
    latest_registrations = get_latest_registrations(registry)
    with publishing(valid_df.sparkSession, output_dir) as path:
        enriched = write_table(
            expenses.enrich(valid_df, latest_registrations), f"{path}/table"
        )
        return write_outputs(
            path,
            enriched,
            _csv_writers(enriched=enriched, unmatched=enriched.filter("unmatched")),
        )


def aggregate(enriched: DataFrame, output_dir: str) -> JobResult:
    """Publish the summary of enriched rows in rank order, as both plain and compressed CSV."""
    with publishing(enriched.sparkSession, output_dir) as path:
        summary = expenses.build_ranked_summary(enriched)
        return _write_with_summary(path, summary, _summary_csv_writers(summary))


def export_csv(consolidated: DataFrame, output_dir: str) -> JobResult:
    """Publish consolidated rows as compressed CSV; the result's rows are those files read back as text."""
    spark = consolidated.sparkSession
    with publishing(spark, output_dir) as path:
        result = write_outputs(
            path,
            consolidated,
            _csv_writers(consolidated_gz=consolidated.select(*EXPENSE_COLUMNS)),
        )
    return result._replace(
        rows=read_exported_csv(spark, f"{path}/consolidated_gz", EXPENSE_COLUMNS)
    )


def _aggregate_statements(
    files: DataFrame, quarters: int
) -> tuple[DataFrame, DataFrame]:
    """Parse the latest quarters' files once and return the claims totals and the skipped records."""
    scan_df = statements.scan_statements(
        statements.select_recent_statement_files(files, quarters)
    )
    has_problem = col("problem").isNotNull()
    error_location = when(
        has_problem, struct("file_path", "sheet_name", "row_no")
    ).alias("place")
    aggregated_df = materialize(
        scan_df.filter(is_claim() | has_problem)
        .groupBy(
            strip("reg_ans").alias("reg_ans"),
            *PERIOD_COLUMNS,
            error_location,
            "problem",
        )
        .agg(sum_amounts("valor").alias("valor_despesas"))
    )
    return filter_parsed_rows(aggregated_df), skipped(aggregated_df, "place.*")


def _build_stage_outputs(
    totals: DataFrame, registry: DataFrame
) -> tuple[DataFrame, dict[str, Writer]]:
    """Validate and enrich the consolidated rows in one pass, then derive each output from the materialized result."""
    consolidated = expenses.consolidate(totals, registry).selectExpr(
        "*", "struct(cnpj, razao_social) AS raw"
    )
    annotated_df = materialize(
        expenses.enrich(
            expenses.validate(consolidated), get_latest_registrations(registry)
        )
    )
    raw_df = annotated_df.select("raw.*", "trimestre", "ano", "valor_despesas")
    enriched = expenses.valid_rows(annotated_df)
    summary = expenses.build_ranked_summary(enriched)
    writers = _csv_writers(
        consolidated=raw_df,
        consolidated_gz=raw_df,
        validated=enriched.select(*EXPENSE_COLUMNS),
        invalid=expenses.filter_invalid_rows(annotated_df).select(
            *EXPENSE_COLUMNS, "motivo"
        ),
        enriched=enriched,
        unmatched=enriched.filter("unmatched"),
    )
    return summary, writers | _summary_csv_writers(summary)


def _write_with_summary(
    path: str, summary: DataFrame, writers: dict[str, Writer]
) -> JobResult:
    """Write the outputs, and the summary as ``table``, so that the result does not depend on the staging area."""
    result = write_outputs(path, summary, writers | _parquet_writers(table=summary))
    return result._replace(
        rows=read_parquet(summary.sparkSession, summary.schema, f"{path}/table")
    )


def _summary_csv_writers(summary: DataFrame) -> dict[str, Writer]:
    formatted_df = expenses.format_summary(summary)
    return _csv_writers(aggregated=formatted_df, aggregated_gz=formatted_df)


def _parquet_writers(**outputs: DataFrame) -> dict[str, Writer]:
    return {name: partial(write_counted, df) for name, df in outputs.items()}


def _csv_writers(**outputs: DataFrame) -> dict[str, Writer]:
    """Build a CSV writer for each output, dropping internal columns such as ``row_seq``."""
    return {
        name: partial(
            write_csv,
            df.select([column for column in df.columns if column in CSV_HEADERS]),
            compressed=name.endswith("_gz"),
        )
        for name, df in outputs.items()
    }
