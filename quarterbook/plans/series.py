"""Time series reports on each operator's quarterly expenses.

The warehouse holds one row per operator and quarter from 2000 to 2100, so a window partitioned by operator
has at most 404 rows, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lead,
    log,
    max_by,
    min_by,
    regr_slope,
    row_number,
    when,
)

from quarterbook.functions.money import percent_growth
from quarterbook.functions.periods import (
    quarter_from_index,
    year_from_index,
    period_index,
    period_label,
)
from quarterbook.schemas import EXPENSE_KEY, TOTAL_TYPE


def with_quarter_index(expenses: DataFrame) -> DataFrame:
    """Add a ``quarter`` column with the sequential index of each row's period."""
    return expenses.withColumn("quarter", period_index())


def latest_quarter_index(expenses: DataFrame) -> Column:
    """Return the index of the table's latest period as a scalar subquery."""
    return expenses.agg(F.max(period_index())).scalar()


def compute_growth_series(expenses: DataFrame) -> DataFrame:
    """Compute each row's quarter-over-quarter and year-over-year growth and trailing four-quarter total.

    Growth is measured against exactly one and four quarters earlier, not against the preceding rows.
    """
    operator_window = Window.partitionBy("cnpj").orderBy("quarter")
    windowed = with_quarter_index(expenses).withColumns(
        {
            "quarter_before": F.max("valor_despesas").over(
                operator_window.rangeBetween(-1, -1)
            ),
            "year_before": F.max("valor_despesas").over(
                operator_window.rangeBetween(-4, -4)
            ),
            "trailing_total": F.sum("valor_despesas")
            .over(operator_window.rangeBetween(-3, 0))
            .cast(TOTAL_TYPE),
            "trailing_quarters": count("*")
            .over(operator_window.rangeBetween(-3, 0))
            .cast("int"),
        }
    )
    return windowed.select(
        *EXPENSE_KEY,
        "valor_despesas",
        percent_growth("quarter_before", "valor_despesas").alias("quarter_growth"),
        percent_growth("year_before", "valor_despesas").alias("year_growth"),
        "trailing_total",
        "trailing_quarters",
    )


def compute_span_growth(expenses: DataFrame) -> DataFrame:
    """Compute total growth and the compound quarterly factor between each operator's first and last quarter."""
    endpoints = (
        with_quarter_index(expenses)
        .groupBy("cnpj")
        .agg(
            max_by("razao_social", "quarter").alias("razao_social"),
            min_by(period_label(), "quarter").alias("first_period"),
            max_by(period_label(), "quarter").alias("last_period"),
            min_by("valor_despesas", "quarter").alias("valor_inicial"),
            max_by("valor_despesas", "quarter").alias("valor_final"),
            (F.max("quarter") - F.min("quarter")).alias("quarters_between"),
        )
    )
    return endpoints.filter("quarters_between > 0").select(
        "*",
        percent_growth("valor_inicial", "valor_final").alias("crescimento_percentual"),
        expr(
            "pow(double(valor_final) / double(valor_inicial), 1 / quarters_between) AS quarterly_factor"
        ),
    )


def find_filing_gaps(expenses: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between each operator's first quarter and the table's latest."""
    next_quarter = lead("quarter").over(Window.partitionBy("cnpj").orderBy("quarter"))
    candidate_gaps = (
        with_quarter_index(expenses)
        .withColumn("following", next_quarter)
        .select(
            "cnpj",
            (col("quarter") + 1).alias("start"),
            coalesce(col("following") - 1, latest_quarter_index(expenses)).alias(
                "stop"
            ),
            col("following").isNull().alias("ongoing"),
        )
    )
    return candidate_gaps.filter("start <= stop").select(
        "cnpj",
        year_from_index("start").alias("from_ano"),
        quarter_from_index("start").alias("from_trimestre"),
        year_from_index("stop").alias("to_ano"),
        quarter_from_index("stop").alias("to_trimestre"),
        expr("stop - start + 1 AS missing_quarters"),
        "ongoing",
    )


def find_outliers(
    expenses: DataFrame, min_quarters: int = 6, mad_threshold: int = 5
) -> DataFrame:
    """Find amounts more than ``mad_threshold`` median absolute deviations (MAD) from their operator's median."""
    with_counts = expenses.withColumn(
        "quarters", count("*").over(Window.partitionBy("cnpj"))
    )
    with_medians = _with_median(
        with_counts.filter(col("quarters") >= min_quarters),
        "valor_despesas",
        "median_amount",
    )
    with_deviations = with_medians.withColumn(
        "distance", F.abs(col("valor_despesas") - col("median_amount"))
    )
    with_mad = _with_median(with_deviations, "distance", "median_deviation")
    return with_mad.filter(
        col("distance") > col("median_deviation") * mad_threshold
    ).selectExpr(
        *EXPENSE_KEY,
        "valor_despesas",
        "double(median_amount) AS median_amount",
        "double(median_deviation) AS median_deviation",
        "IF(valor_despesas > median_amount, 'high', 'low') AS direction",
    )


def fit_trends(expenses: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Fit a log-linear least-squares trend per operator and project it to the quarter after the table's latest."""
    log_amounts = with_quarter_index(expenses).withColumn(
        "level", log("valor_despesas")
    )
    regressions = log_amounts.groupBy("cnpj").agg(
        count("*").cast("int").alias("quarter_count"),
        regr_slope("level", "quarter").alias("slope"),
        avg("quarter").alias("mean_quarter"),
        avg("level").alias("mean_level"),
    )
    quarters_from_mean = latest_quarter_index(expenses) + 1 - col("mean_quarter")
    return regressions.filter(col("quarter_count") >= min_quarters).select(
        "cnpj",
        "quarter_count",
        exp("slope").alias("quarterly_factor"),
        exp(col("mean_level") + col("slope") * quarters_from_mean).alias(
            "projected_amount"
        ),
    )


def _with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each operator's median as an exact decimal; the built-in returns a double, which can miss exact ties."""
    operator_window = Window.partitionBy("cnpj")
    ranked = df.withColumn(
        "place", row_number().over(operator_window.orderBy(value_col))
    )
    is_middle_row = expr("place * 2 BETWEEN quarters AND quarters + 2")
    return ranked.withColumn(
        output_col, avg(when(is_middle_row, col(value_col))).over(operator_window)
    ).drop("place")
