"""Analytical reports on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans import market, series
from quarterbook.sources.tables import read_table, read_tables


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by expense growth between the warehouse's first and last quarter."""
    return market.find_fastest_growing(read_table(spark, data_dir, "stored_expenses"))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with the mean total per operator in each."""
    return market.find_top_states(read_table(spark, data_dir, "stored_summaries"))


def above_average_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operators above the overall mean in at least two of the latest three quarters."""
    return market.count_above_mean(read_table(spark, data_dir, "stored_expenses"))


def above_quarter_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operators above the overall or per-quarter mean in at least two of the latest three quarters."""
    return market.find_frequently_above_mean(
        read_table(spark, data_dir, "stored_expenses")
    )


def statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall total and mean expenses, with the top five operators by total expenses."""
    return market.statistics(
        *read_tables(spark, data_dir, "stored_expenses", "stored_operators")
    )


def operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all operators by total expenses, with their individual and cumulative market share."""
    return market.compute_market_shares(
        *read_tables(spark, data_dir, "stored_expenses", "stored_operators")
    )


def quarterly_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean expenses per quarter, with counts of reporting, entering and leaving operators."""
    return market.compute_quarterly_totals(
        read_table(spark, data_dir, "stored_expenses")
    )


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by state, operator category and quarter, with all subtotals."""
    return market.build_expense_cube(
        *read_tables(spark, data_dir, "stored_expenses", "stored_operators")
    )


def state_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators per state and quarter, with market share and market concentration."""
    return market.find_market_leaders(
        *read_tables(spark, data_dir, "stored_expenses", "stored_operators")
    )


def operator_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense with its quarter-over-quarter and year-over-year growth and trailing four-quarter total."""
    return series.compute_growth_series(read_table(spark, data_dir, "stored_expenses"))


def own_span_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth between each operator's own first and last quarter, so those that enter or leave are included."""
    return series.compute_span_growth(read_table(spark, data_dir, "stored_expenses"))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive quarters in which an operator did not file, including ongoing gaps."""
    return series.find_filing_gaps(read_table(spark, data_dir, "stored_expenses"))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses far from their operator's median, such as misparsed amounts and duplicate filings."""
    return series.find_outliers(read_table(spark, data_dir, "stored_expenses"))


def expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth trend to each operator's full time series and project it to the next quarter."""
    return series.fit_trends(read_table(spark, data_dir, "stored_expenses"))
