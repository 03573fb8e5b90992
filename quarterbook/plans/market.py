"""Market reports that compare operators using the warehouse's expenses and summaries tables."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    grouping,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from quarterbook.functions.money import mean_amount, percent_growth, sum_amounts
from quarterbook.functions.periods import period_index, period_label
from quarterbook.operators.latest import DEFAULT_QUARTERS, Period, in_periods
from quarterbook.operators.ranking import add_global_rank, top_n
from quarterbook.schemas import AMOUNT_TYPE, PERCENT_TYPE, PERIOD_COLUMNS

TOP_COUNT = 5


def get_period_bounds(expenses: DataFrame) -> list[Period]:
    """Return the table's first and last periods, or an empty list if the table is empty."""
    bounds = expenses.agg(F.min(period_index()), F.max(period_index())).first()
    return [Period(index // 4, index % 4 + 1) for index in bounds if index is not None]


def find_fastest_growing(expenses: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the operators with the highest percent growth between the table's first and last quarters.

    Only operators that filed in both quarters are included.
    """
    bounds = get_period_bounds(expenses)
    first_quarter = expenses.filter(in_periods(bounds[:1])).selectExpr(
        "cnpj", "valor_despesas AS valor_inicial"
    )
    last_quarter = expenses.filter(in_periods(bounds[1:])).withColumnRenamed(
        "valor_despesas", "valor_final"
    )
    growth = last_quarter.join(
        first_quarter.filter("valor_inicial > 0"), "cnpj"
    ).select(
        "cnpj",
        "razao_social",
        "valor_inicial",
        "valor_final",
        percent_growth("valor_inicial", "valor_final").alias("crescimento_percentual"),
    )
    return top_n(growth, count, "crescimento_percentual", ["cnpj"])


def find_top_states(summaries: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the states with the highest expenses, with the mean per operator rounded to two decimal places."""
    state_totals = (
        summaries.dropna(subset=["uf"])
        .groupBy("uf")
        .agg(
            sum_amounts("total_despesas").alias("total_despesas_uf"),
            (F.sum("total_despesas") / F.count("*"))
            .cast(PERCENT_TYPE)
            .alias("media_por_operadora_uf"),
        )
    )
    return top_n(state_totals, count, "total_despesas_uf", ["uf"])


def find_frequently_above_mean(
    expenses: DataFrame, quarters: int = DEFAULT_QUARTERS, min_quarters: int = 2
) -> DataFrame:
    """Return operators above the pooled mean, or the per-quarter mean, in at least ``min_quarters`` recent quarters.

    Collects one aggregate row per selected quarter to the driver, so the means and quarters become plan literals.
    """
    totals = expenses.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("filers"), F.sum("valor_despesas").alias("total")
    )
    latest_totals = (
        totals.orderBy(*PERIOD_COLUMNS, ascending=False).limit(quarters).collect()
    )
    totals_by_period = {Period(row.ano, row.trimestre): row for row in latest_totals}
    quarter_mean = coalesce(
        *(
            when(in_periods([period]), _truncated_mean([row]))
            for period, row in totals_by_period.items()
        ),
        lit(None),
    )
    amount = col("valor_despesas")
    return (
        expenses.filter(in_periods(list(totals_by_period)))
        .groupBy("cnpj")
        .agg(
            max_by("razao_social", period_index()).alias("razao_social"),
            F.count("*").cast("int").alias("quarters_filed"),
            count_if(amount > _truncated_mean(latest_totals))
            .cast("int")
            .alias("above_pooled"),
            count_if(amount > quarter_mean).cast("int").alias("above_own_quarter"),
        )
        .filter(greatest("above_pooled", "above_own_quarter") >= min_quarters)
    )


def count_above_mean(expenses: DataFrame) -> DataFrame:
    """Return one row counting the operators above the pooled mean in at least two of the latest three quarters."""
    qualifying = find_frequently_above_mean(expenses).filter("above_pooled >= 2")
    return qualifying.agg(F.count("*").alias("operadoras_acima_media_2_de_3"))


def find_top_spenders(
    expenses: DataFrame, operators: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the operators with the highest total across all periods, using the registered name when available."""
    subtotals = expenses.groupBy("cnpj", "razao_social").agg(
        F.sum("valor_despesas").alias("subtotal")
    )
    totals = (
        subtotals.join(
            operators.selectExpr("cnpj", "razao_social AS registered"), "cnpj", "left"
        )
        .groupBy("cnpj", coalesce("registered", "razao_social").alias("razao_social"))
        .agg(sum_amounts("subtotal").alias("total_despesas"))
    )
    return top_n(totals, count, "total_despesas", ["cnpj", "razao_social"])


def statistics(
    expenses: DataFrame, operators: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return one row with the total and mean of all expenses (zero if empty) and the ``find_top_spenders`` results."""
    top_spenders = find_top_spenders(expenses, operators, count).selectExpr(
        "rank_no",
        "struct(cnpj, razao_social, double(total_despesas) AS total_despesas) AS entry",
    )
    sorted_spenders = top_spenders.selectExpr(
        "sort_array(collect_list(struct(rank_no, entry))).entry"
    )
    overall = expenses.agg(
        sum_amounts("valor_despesas").cast("double").alias("total_despesas"),
        coalesce(mean_amount("valor_despesas"), lit(0.0)).alias("media_despesas"),
    )
    return overall.withColumn("top_operadoras", sorted_spenders.scalar())


def compute_market_shares(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Rank all operators by total expenses and add their market share and cumulative share."""
    totals = expenses.groupBy("cnpj").agg(
        max_by("razao_social", period_index()).alias("filed_as"),
        sum_amounts("valor_despesas").alias("total_despesas"),
        F.count("*").alias("quarter_count"),
    )
    named_totals = totals.join(
        operators.select("cnpj", "razao_social"), "cnpj", "left"
    ).selectExpr(
        "cnpj",
        "coalesce(razao_social, filed_as) AS razao_social",
        "total_despesas",
        "quarter_count",
    )
    ranking = add_global_rank(
        named_totals, [desc("total_despesas"), "cnpj"], running="total_despesas"
    )
    market_total = lit(float(ranking.total))
    return ranking.rows.select(
        *named_totals.columns,
        "rank_no",
        try_divide(col("total_despesas").cast("double"), market_total).alias("share"),
        try_divide(col("running_total").cast("double"), market_total).alias(
            "cumulative_share"
        ),
    )


def compute_quarterly_totals(expenses: DataFrame) -> DataFrame:
    """Compute each quarter's total, mean and operator count, plus the counts of first-time and last-time filers."""
    operator_window = Window.partitionBy("cnpj")
    quarter = period_index()
    flagged = expenses.withColumns(
        {
            "first": quarter == F.min(quarter).over(operator_window),
            "last": quarter == F.max(quarter).over(operator_window),
        }
    )
    return flagged.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("operator_count"),
        sum_amounts("valor_despesas").alias("total_despesas"),
        mean_amount("valor_despesas").alias("media_despesas"),
        count_if("first").alias("entering"),
        count_if("last").alias("leaving"),
    )


def build_expense_cube(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Aggregate expenses and distinct operator counts by state, category and quarter, with all subtotals.

    Each operator has one state, one category and one row per quarter. The distinct operator count is therefore
    the row count within a quarter, and the count of first filings across quarters. Both are additive, so the
    cube runs on pre-aggregated rows instead of expanding every expense eight times for a distinct count.
    """
    is_first = period_index() == F.min(period_index()).over(Window.partitionBy("cnpj"))
    pre_aggregated = (
        expenses.withColumn("is_first", is_first)
        .join(operators.select("cnpj", "uf", "modalidade"), "cnpj", "left")
        .groupBy("uf", "modalidade", period_label().alias("quarter_label"))
        .agg(
            F.sum("valor_despesas").alias("total"),
            F.count("*").alias("filers"),
            count_if("is_first").alias("new"),
        )
    )
    grouping_flags = {
        "uf": "all_states",
        "modalidade": "all_categories",
        "quarter_label": "all_quarters",
    }
    operator_count = when(grouping("quarter_label") == 1, F.sum("new")).otherwise(
        F.sum("filers")
    )
    cube = pre_aggregated.cube(*grouping_flags).agg(
        *(
            (grouping(dimension) == 1).alias(flag)
            for dimension, flag in grouping_flags.items()
        ),
        sum_amounts("total").alias("total_despesas"),
        operator_count.alias("operator_count"),
    )
    return cube.selectExpr(
        "*", "double(total_despesas) / operator_count AS media_por_operadora"
    )


def find_market_leaders(
    expenses: DataFrame, operators: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the largest operators per state and quarter, with market shares and the Herfindahl index.

    Market totals are aggregated separately from the ranking window, so each task can keep only its top
    ``count`` rows per market before the shuffle. This avoids sending all of the largest state's rows to one task.
    """
    market_key = ["uf", *PERIOD_COLUMNS]
    operators_with_state = operators.select("cnpj", "razao_social", "uf").dropna(
        subset=["uf"]
    )
    joined = expenses.drop("razao_social").join(operators_with_state, "cnpj")
    amount = col("valor_despesas").cast("double")
    market_totals = joined.groupBy(*market_key).agg(
        F.sum("valor_despesas").cast("double").alias("total"),
        F.sum(amount * amount).alias("squares"),
        F.count("*").alias("operator_count"),
    )
    rank_window = Window.partitionBy(*market_key).orderBy(
        desc("valor_despesas"), "cnpj"
    )
    leaders = joined.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= count
    )
    return leaders.join(market_totals, market_key).select(
        *market_key,
        "rank_no",
        "cnpj",
        "razao_social",
        "valor_despesas",
        (amount / col("total")).alias("share"),
        expr("least(squares / (total * total), 1) AS concentration"),
        "operator_count",
    )


def _truncated_mean(quarter_totals: list[Row]) -> Column:
    """Return the mean over the given quarters, truncated to five decimal places.

    An amount exceeds the truncated mean if and only if it exceeds the exact mean.
    """
    if not quarter_totals:
        return lit(None)
    exact_mean = sum(Fraction(row.total) for row in quarter_totals) / sum(
        row.filers for row in quarter_totals
    )
    return lit(
        Decimal(math.floor(exact_mean * 10**AMOUNT_TYPE.scale)).scaleb(
            -AMOUNT_TYPE.scale
        )
    )
