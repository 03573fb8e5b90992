"""Queries for registry data quality, operator history and entity resolution of orphaned rows."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs.reports import publish_table
from quarterbook.plans import matching, registry
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.workspace import resolve_output_folder


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's tax ID with its validation status."""
    return registry.validate_tax_ids(read_table(spark, data_dir, "registry_rows"))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tax IDs in the registry, and flag those where enrichment and the warehouse select different rows."""
    return registry.find_registry_conflicts(
        read_table(spark, data_dir, "registry_rows")
    )


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each operator's dated versions with their validity intervals (SCD Type 2)."""
    history_df = registry.history(read_table(spark, data_dir, "registry_rows"))
    return publish_table(history_df, resolve_output_folder(spark, output_dir)).rows


def enrich_as_of_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored expense to the registration in effect as of its quarter, rather than the latest one."""
    return registry.join_registry_as_of_quarter(
        *read_tables(spark, data_dir, "stored_expenses", "registry_rows")
    )


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies connected by shared registration IDs, which cause one filing to be counted multiple times."""
    return registry.build_identity_groups(read_table(spark, data_dir, "registry_rows"))


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summaries orphaned by a change of operator name or state, with the operator each belonged to."""
    return matching.find_stale_summaries(
        *read_tables(
            spark, data_dir, "stored_summaries", "stored_operators", "stored_expenses"
        )
    )


def orphan_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match expense rows with an unknown tax ID to stored operators by name."""
    return matching.match_nearest_names(
        *read_tables(spark, data_dir, "staged_expenses", "stored_operators")
    )


def link_renamed_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link registry rows without a usable tax ID to known operators by name and contact details."""
    return matching.link_registrations(
        *read_tables(spark, data_dir, "registry_rows", "stored_operators")
    )
