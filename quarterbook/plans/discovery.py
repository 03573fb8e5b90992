"""Discover published files and pending downloads from the portals' stored directory listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    size,
    when,
)

from quarterbook.functions.periods import (
    QUARTER_TAG_PATTERN,
    extract_quarter_tag,
    period_label,
    parse_quarter_tag,
)
from quarterbook.functions.text import has_suffix, matches
from quarterbook.operators.latest import DEFAULT_QUARTERS, greatest_per_key
from quarterbook.operators.lookup import lookup
from quarterbook.operators.reachability import compute_shortest_depths
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.listings import extract_page_links
from quarterbook.storage.workspace import materialize

# Standard names of a portal's two entry folders and its registry file.
STATEMENTS_FOLDER = "/demonstracoes/"
REGISTRY_FOLDER = "/cadastro/"
REGISTRY_FILE = "Relatorio_cadop.csv"


def find_published_archives(pages_df: DataFrame) -> DataFrame:
    """Return every statement archive reachable from a portal's root, with its period.

    The root links to year folders, which contain either archives named after their quarter or quarter folders.
    Archives in a quarter folder inherit its period regardless of their filenames.
    """
    links_df = materialize(_classify_links(pages_df))
    year_folders_df = links_df.filter(
        f"kind = 'year' AND endswith(page, '{STATEMENTS_FOLDER}')"
    ).selectExpr("url AS page", "portal", "left(href, length(href) - 1) AS year_folder")
    year_page_links_df = (
        links_df.drop("portal")
        .filter("ano IS NOT NULL")
        .join(year_folders_df.distinct(), "page")
    )

    quarter_folders_df = greatest_per_key(
        year_page_links_df.filter("kind = 'quarter'"),
        ["page", *PERIOD_COLUMNS],
        ["link_no"],
    )
    nested_archives_df = quarter_folders_df.selectExpr(
        "url AS page", "portal", "year_folder", *PERIOD_COLUMNS
    ).join(links_df.filter("kind = 'archive'").select("page", "url", "href"), "page")
    columns = ["url", "portal", "year_folder", *PERIOD_COLUMNS, "href AS filename"]
    direct_archives_df = year_page_links_df.filter("kind = 'archive'").selectExpr(
        *columns, "true AS direct"
    )
    archives_df = direct_archives_df.unionByName(
        nested_archives_df.selectExpr(*columns, "false AS direct")
    )
    return greatest_per_key(
        archives_df, ["url"], [*PERIOD_COLUMNS, "direct", "filename"]
    ).drop("direct")


def select_latest_archives(
    manifest_df: DataFrame, num_quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Select the archives of each portal's latest quarters, using the newest folder for a republished quarter."""
    manifest_df = materialize(manifest_df)
    periods_df = manifest_df.groupBy("portal", *PERIOD_COLUMNS).agg(
        F.max("year_folder").alias("year_folder")
    )
    recency_window = Window.partitionBy("portal").orderBy(
        *map(desc, ("year_folder", *PERIOD_COLUMNS))
    )
    latest_periods_df = periods_df.withColumn(
        "place", row_number().over(recency_window)
    ).filter(col("place") <= num_quarters)
    latest_archives_df = lookup(
        manifest_df,
        latest_periods_df,
        ["portal", "year_folder", *PERIOD_COLUMNS],
        "left_semi",
    )
    return latest_archives_df.select("url", "portal", *PERIOD_COLUMNS, "filename")


def with_landing_path(archives_df: DataFrame) -> DataFrame:
    """Add ``archive_path``, the landing path where each archive is stored after download."""
    landing_path = concat_ws(
        "/", "portal", col("ano").cast("string"), period_label(), "filename"
    )
    return archives_df.withColumn("archive_path", landing_path)


def build_download_plan(archives_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each archive's landing path and whether its download is ``pending``, without reading file contents."""
    landed_paths_df = landed_df.select("archive_path", lit(True).alias("landed"))
    joined_df = lookup(
        with_landing_path(archives_df), landed_paths_df, ["archive_path"]
    )
    return joined_df.select(
        "url", *PERIOD_COLUMNS, "archive_path", col("landed").isNull().alias("pending")
    )


def select_registry_links(pages_df: DataFrame) -> DataFrame:
    """Select one URL per registry listing: ``REGISTRY_FILE`` if linked, else the first CSV file, else null."""
    preferred_links_df = (
        _extract_registry_page_links(pages_df)
        .groupBy("url", "portal")
        .agg(min_by("href", "preference").alias("href"))
    )
    return preferred_links_df.select(
        "url", "portal", concat("url", "href").alias("registry_url")
    )


def list_registry_candidates(pages_df: DataFrame) -> DataFrame:
    """List each portal's candidate ``registry_url`` values, with ``picked`` set if ``select_registry_links`` selects it."""
    # Each window partition holds the links of a single page.
    is_preferred = col("preference") == F.min("preference").over(
        Window.partitionBy("url")
    )
    candidates_df = (
        _extract_registry_page_links(pages_df)
        .filter("preference IS NOT NULL")
        .withColumn("picked", is_preferred)
    )
    return candidates_df.groupBy(
        "portal", concat("url", "href").alias("registry_url")
    ).agg(F.max("picked").alias("picked"))


def compute_crawl_depths(pages_df: DataFrame) -> DataFrame:
    """Compute each page's link depth from an entry page and its number of linked folders that are not stored."""
    absolute_url = expr("IF(href RLIKE '^https?://', href, url || href) AS address")
    links_df = extract_page_links(pages_df).select(
        "url", absolute_url, expr("href = '../' AS to_parent")
    )
    link_status_df = lookup(
        links_df, pages_df.selectExpr("url AS address", "true AS stored"), ["address"]
    )
    is_missing_folder = expr(
        "stored IS NULL AND endswith(address, '/') AND NOT to_parent"
    )
    # A page's targets all come from its own HTML, so the collected set is bounded by the page size.
    adjacency_df = link_status_df.groupBy("url").agg(
        collect_set(when(col("stored"), col("address"))).alias("targets"),
        size(collect_set(when(is_missing_folder, col("address")))).alias(
            "missing_folders"
        ),
    )
    is_entry_page = col("url").endswith(STATEMENTS_FOLDER) | col("url").endswith(
        REGISTRY_FOLDER
    )
    nodes_df = pages_df.select(
        "url", "portal", when(is_entry_page, 0).alias("depth")
    ).join(adjacency_df, "url", "left")
    return compute_shortest_depths(
        nodes_df.withColumnRenamed("url", "node")
    ).selectExpr(
        "node AS url",
        "portal",
        "depth",
        "coalesce(missing_folders, 0) AS missing_folders",
    )


def _extract_registry_page_links(pages_df: DataFrame) -> DataFrame:
    """Extract links from registry listings, ranking CSV links by ``preference`` (lowest is preferred)."""
    links_df = extract_page_links(
        pages_df.filter(col("url").endswith(REGISTRY_FOLDER)), keep_bare_pages=True
    )
    preference = when(col("href") == REGISTRY_FILE, 0).when(
        has_suffix("href", "csv"), col("link_no")
    )
    return links_df.withColumn("preference", preference)


def _classify_links(pages_df: DataFrame) -> DataFrame:
    """Extract and classify archive, year and quarter links, parsing only the pages that can contain them."""
    candidate_pages_df = pages_df.filter(
        col("url").rlike(
            rf"{STATEMENTS_FOLDER}(?:[0-9]+/(?:{QUARTER_TAG_PATTERN}/)?)?\z"
        )
    )
    link_kind = (
        when(has_suffix("href", "zip"), "archive")
        .when(matches("href", "[0-9]+/"), "year")
        .when(matches("href", f"{QUARTER_TAG_PATTERN}/"), "quarter")
    )
    links_df = extract_page_links(candidate_pages_df).withColumnRenamed("url", "page")
    classified_df = links_df.withColumns(
        {
            "url": concat("page", "href"),
            "kind": link_kind,
            **parse_quarter_tag(extract_quarter_tag("href")),
        }
    )
    return classified_df.filter("kind IS NOT NULL")
