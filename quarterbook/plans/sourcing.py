"""Input checks for a quarterly run: registry availability per portal and what each archive and file contributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from quarterbook.functions.claims import is_claim
from quarterbook.functions.money import sum_amounts
from quarterbook.functions.periods import path_tag, parse_quarter_tag
from quarterbook.operators.latest import (
    DEFAULT_QUARTERS,
    in_periods,
    get_latest_periods,
)
from quarterbook.operators.lookup import lookup, select_files
from quarterbook.plans import discovery, statements
from quarterbook.schemas import PERIOD_COLUMNS, TOTAL_TYPE
from quarterbook.sources import filter_parsed_rows
from quarterbook.sources.registry import (
    CONSOLIDATION_COLUMNS,
    ENRICHMENT_COLUMNS,
    registry_headers,
)
from quarterbook.storage.workspace import materialize


def unpack_latest_archives(
    pages: DataFrame, archives: DataFrame, quarters: int
) -> tuple[DataFrame, DataFrame]:
    """Return the download plan for each portal's latest quarters and the unpacked members of its landed archives."""
    latest_archives = discovery.select_latest_archives(
        discovery.find_published_archives(pages), quarters
    )
    plan = materialize(discovery.build_download_plan(latest_archives, archives))
    return plan, statements.stage_members(select_files(archives, plan, "archive_path"))


def audit_sources(
    pages: DataFrame, archives: DataFrame, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Report the lines and claims each file in the planned archives contributes, or why it contributes none.

    A file's ``status`` is the first match among ``other_format``, ``no_period``, ``old_period``, ``no_lines``,
    ``no_claims`` and ``counted``. An archive with no files gets a single row with status ``not_landed``,
    ``unreadable`` or ``no_files``. The amounts reconcile with the run's totals. ``archives`` is either a table
    or the output of ``read_archive_tree``.
    """
    plan, members = unpack_latest_archives(pages, archives, quarters)
    files = statements.select_statement_files(members.drop("status"))
    is_recent = in_periods(get_latest_periods(files, quarters))
    lines = filter_parsed_rows(statements.scan_statements(files.filter(is_recent)))

    key_columns = ["archive_path", "file_path"]
    flagged_lines = lines.select(*key_columns, "valor", is_claim().alias("is_claim"))
    file_stats = (
        flagged_lines.unionByName(
            members.select(*key_columns), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            count("valor").alias("line_count"),
            count_if("is_claim").alias("claims_lines"),
            sum_amounts(when(col("is_claim"), col("valor"))).alias("claims_amount"),
        )
    )
    planned_archives = plan.select("archive_path", "pending").distinct()
    audit_rows = statements.with_format(
        lookup(file_stats, planned_archives, ["archive_path"], "right")
    )
    status = (
        when(col("pending"), "not_landed")
        .when(col("line_count").isNull(), "no_files")
        .when(col("file_path").isNull(), "unreadable")
        .when(col("file_format").isNull(), "other_format")
        .when(col("ano").isNull(), "no_period")
        .when(~is_recent, "old_period")
        .when(col("line_count") == 0, "no_lines")
        .when(col("claims_lines") == 0, "no_claims")
        .otherwise("counted")
    )
    return audit_rows.withColumns(parse_quarter_tag(path_tag("file_path"))).select(
        *("archive_path", "file_path", status.alias("status"), *PERIOD_COLUMNS),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("line_count", "claims_lines")
        ),
        coalesce("claims_amount", lit(0).cast(TOTAL_TYPE)).alias("claims_amount"),
    )


def registry_readiness(pages: DataFrame, registry_files: DataFrame) -> DataFrame:
    """Report which pipeline stages can use each linked registry file. A portal with no link gets a single row.

    ``status`` is ``no_link``, ``not_landed``, ``empty``, ``missing_columns`` or ``ok``. Only the header is checked.
    """

    def has_columns(columns: Sequence[str]) -> Column:
        return coalesce(~arrays_overlap("absent", lit(list(columns))), lit(False))

    headers = registry_headers(registry_files).withColumnRenamed("url", "registry_url")
    candidates = discovery.list_registry_candidates(pages).join(
        headers, "registry_url", "left"
    )
    return lookup(
        candidates, pages.select("portal").distinct(), ["portal"], "right"
    ).select(
        "portal",
        "registry_url",
        coalesce("picked", lit(False)).alias("picked"),
        expr(
            "coalesce(status, IF(registry_url IS NULL, 'no_link', 'not_landed')) AS status"
        ),
        has_columns(CONSOLIDATION_COLUMNS).alias("can_consolidate"),
        has_columns(ENRICHMENT_COLUMNS).alias("can_enrich"),
        array_join("absent", ";").alias("absent_columns"),
    )


def find_missing_registries(
    pages: DataFrame, selected_links: DataFrame, registry_files: DataFrame
) -> DataFrame:
    """Find portals for which ``select_registry_links`` selected no file, or a file that has not landed.

    The ``problem`` column distinguishes the two cases.
    """
    selected_urls = selected_links.selectExpr("portal", "registry_url AS url").dropna()
    expected = pages.select("portal").distinct().join(selected_urls, "portal", "left")
    missing = lookup(expected, registry_files.select("url"), ["url"], "left_anti")
    return missing.selectExpr(
        "url", "portal", "IF(url IS NULL, 'no_link', 'not_landed') AS problem"
    )
