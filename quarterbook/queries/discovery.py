"""Queries that discover files published on the portals and plan their download."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.latest import DEFAULT_QUARTERS
from quarterbook.plans import discovery, sourcing
from quarterbook.sources.listings import extract_page_links
from quarterbook.sources.tables import read_table, read_tables


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from every stored directory listing, in document order."""
    return extract_page_links(read_table(spark, data_dir, "listing_pages")).drop(
        "portal"
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every statement archive published on the portals, with its quarter."""
    return discovery.find_published_archives(
        read_table(spark, data_dir, "listing_pages")
    )


def discover_latest_archives(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Return the archives for the latest quarters published on each portal."""
    return discovery.select_latest_archives(archive_manifest(spark, data_dir), quarters)


def plan_archive_downloads(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Return each selected archive's landing path and pending status, so a restart can skip completed downloads."""
    latest_archives_df = discover_latest_archives(spark, data_dir, quarters)
    return discovery.build_download_plan(
        latest_archives_df, read_table(spark, data_dir, "ledger_archives")
    )


def registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the registry file to use from each portal's registry listing."""
    return discovery.select_registry_links(read_table(spark, data_dir, "listing_pages"))


def registry_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which portals lack a usable registry and which pipeline stages each listed registry file supports."""
    return sourcing.registry_readiness(
        *read_tables(spark, data_dir, "listing_pages", "registry_files")
    )


def listing_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's crawl depth, flagging unreachable pages and links to folders that were not stored."""
    return discovery.compute_crawl_depths(read_table(spark, data_dir, "listing_pages"))
