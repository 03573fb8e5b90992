"""Aggregate raw ledger lines into claims expenses per filer and quarter.

The ledger is by far the largest input. It is filtered by description before parsing and partially aggregated
within each task, so shuffle size scales with filers times quarters, regardless of filer skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, when

from quarterbook.functions.claims import is_claim
from quarterbook.functions.money import parse_amount, sum_amounts
from quarterbook.functions.periods import path_tag, parse_quarter_tag
from quarterbook.functions.text import strip
from quarterbook.operators.latest import (
    DEFAULT_QUARTERS,
    in_periods,
    get_latest_periods,
)
from quarterbook.operators.projection import with_columns_once
from quarterbook.schemas import FILING_KEY


def with_period(df: DataFrame) -> DataFrame:
    """Add ``ano`` and ``trimestre`` parsed from ``file_path``, dropping rows whose path has no quarter tag."""
    tagged_df = with_columns_once(df, {"_tag": path_tag("file_path")}).filter(
        "_tag != ''"
    )
    return tagged_df.withColumns(parse_quarter_tag("_tag")).drop("_tag")


def to_typed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a period, trim the filer id and parse the closing balance as ``valor`` (null if invalid)."""
    return with_period(lines).withColumns(
        {"reg_ans": strip("reg_ans"), "valor": parse_amount("vl_saldo_final")}
    )


def claims_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines whose description denotes a claims expense and apply ``to_typed_lines``."""
    return to_typed_lines(lines.filter(is_claim()))


def filter_with_filer_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty filer id."""
    return df.filter("reg_ans != ''")


def filter_recent_claims_lines(
    lines: DataFrame, num_quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Return the claims lines of the latest quarters. Quarters without claims lines count toward the limit.

    The quarters are derived from the path column alone. A filter on their tags is then pushed down to the scan
    to skip row groups of older files, and the exact period is checked on the remaining rows.
    """
    periods = get_latest_periods(
        with_period(lines.select("file_path").distinct()), num_quarters
    )
    tags = [
        f"{quarter}{letter}{year:04d}" for year, quarter in periods for letter in "Tt"
    ]
    path_predicate = (
        " OR ".join(f"contains(file_path, '{tag}')" for tag in tags) or "false"
    )
    return claims_lines(lines.filter(path_predicate)).filter(in_periods(periods))


def filter_statement_claims(lines: DataFrame) -> DataFrame:
    """Return the claims lines from statement file lines, which already have a period and ``valor``."""
    return lines.filter(is_claim()).withColumn("reg_ans", strip("reg_ans"))


def compute_claims_totals(claims_df: DataFrame) -> DataFrame:
    """Sum claims lines per filer and quarter. Negative amounts reduce the total and unparsed ones count as zero."""
    return claims_df.groupBy(*FILING_KEY).agg(
        sum_amounts("valor").alias("valor_despesas"),
        count("*").alias("line_count"),
        (count("*") - count("valor")).alias("unparsed_count"),
    )


def compute_quarterly_flow(totals_df: DataFrame) -> DataFrame:
    """Derive quarterly expenses from year-to-date balances; null if the year's previous quarter is missing."""
    year_window = Window.partitionBy("reg_ans", "ano").orderBy("trimestre")
    has_previous_quarter = lag("trimestre").over(year_window) == col("trimestre") - 1
    opening_balance = when(col("trimestre") == 1, 0).when(
        has_previous_quarter, lag("valor_despesas").over(year_window)
    )
    return filter_with_filer_id(totals_df).select(
        *FILING_KEY,
        col("valor_despesas").alias("closing_balance"),
        (col("valor_despesas") - opening_balance).alias("quarter_expense"),
    )
