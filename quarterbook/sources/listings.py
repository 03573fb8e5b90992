"""Extract links from stored directory listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer

from quarterbook.functions.html import anchor_hrefs, decode_entities
from quarterbook.operators.sizing import repartition_if_few_splits


def extract_page_links(pages_df: DataFrame, keep_bare_pages: bool = False) -> DataFrame:
    """Return one row per link on each page: ``url``, ``portal``, ``link_no`` (1-based) and the decoded ``href``.

    With ``keep_bare_pages``, a page without links produces one row with a null ``link_no`` and ``href``.
    """
    explode = posexplode_outer if keep_bare_pages else posexplode
    links_df = repartition_if_few_splits(pages_df).select(
        "url", "portal", explode(anchor_hrefs("html")).alias("place", "escaped")
    )
    return links_df.select(
        "url",
        "portal",
        (col("place") + 1).alias("link_no"),
        decode_entities("escaped").alias("href"),
    )
