"""Data quality audits of the raw ledger: amount parsing errors, period mismatches and unregistered filers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    ltrim,
    when,
)

from quarterbook.functions import ColumnOrName
from quarterbook.functions.claims import is_claim
from quarterbook.functions.money import (
    parse_amount,
    parse_grouped_amount,
    parse_strict_amount,
    sum_amounts,
)
from quarterbook.functions.periods import (
    period_index_from_date,
    parse_date,
    path_tag,
    period_index,
    parse_quarter_tag,
)
from quarterbook.functions.text import strip
from quarterbook.plans.claims import filter_with_filer_id
from quarterbook.schemas import PERIOD_COLUMNS

AMOUNT_PARSERS = {
    "lenient": parse_amount,
    "workbook": parse_grouped_amount,
    "strict": parse_strict_amount,
}


def compare_amount_parsers(lines_df: DataFrame) -> DataFrame:
    """Report each amount parser's failure count and sum per file, and the number of lines where they disagree."""
    parsed_df = lines_df.withColumns(
        {name: parser("vl_saldo_final") for name, parser in AMOUNT_PARSERS.items()}
    )
    amounts = [coalesce(name, lit(0)) for name in AMOUNT_PARSERS]
    return parsed_df.groupBy("file_path").agg(
        count("*").alias("line_count"),
        *(count_if(isnull(name)).alias(f"{name}_failures") for name in AMOUNT_PARSERS),
        *(sum_amounts(name).alias(f"{name}_sum") for name in AMOUNT_PARSERS),
        count_if(least(*amounts) != greatest(*amounts)).alias("disagreeing"),
    )


def count_date_mismatches(lines_df: DataFrame) -> DataFrame:
    """Count the lines per file that have no valid date or a date outside the quarter in the file path.

    A file has few distinct dates, so lines are pre-aggregated by date string and only those strings are parsed.
    """
    date_counts_df = lines_df.groupBy("file_path", "data_contabil").agg(
        count("*").alias("lines"),
        F.sum(when(is_claim(), parse_amount("vl_saldo_final"))).alias("claims"),
    )
    parsed_df = date_counts_df.withColumns(
        {"day": parse_date("data_contabil"), **parse_quarter_tag(path_tag("file_path"))}
    )
    is_mismatched = col("day").isNotNull() & ~period_index_from_date("day").eqNullSafe(
        period_index()
    )
    return parsed_df.groupBy("file_path", *PERIOD_COLUMNS).agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(isnull("day"), col("lines")).otherwise(0)).alias("undated_count"),
        F.sum(when(is_mismatched, col("lines")).otherwise(0)).alias("mismatched_count"),
        sum_amounts(when(is_mismatched, col("claims"))).alias("mismatched_claims"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def find_unregistered_filers(totals_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Find filers missing from the registry, suggesting a registered id that differs only in padding, if any."""
    registered_ids_df = filter_with_filer_id(
        registry_df.selectExpr("registro_operadora AS reg_ans")
    ).distinct()
    filers_df = totals_df.groupBy("reg_ans").agg(
        count("*").alias("period_count"),
        F.sum("line_count").alias("line_count"),
        sum_amounts("valor_despesas").alias("valor_despesas"),
    )
    unregistered_df = filers_df.join(
        registered_ids_df, "reg_ans", "left_anti"
    ).withColumn("bare", _strip_padding("reg_ans"))
    suggestions_df = registered_ids_df.groupBy(
        _strip_padding("reg_ans").alias("bare")
    ).agg(F.min("reg_ans").alias("suggested_id"))
    return unregistered_df.join(
        suggestions_df.filter("bare != ''"), "bare", "left"
    ).drop("bare")


def _strip_padding(filer_id: ColumnOrName) -> Column:
    return ltrim(strip(filer_id), lit("0"))
