"""Forecast an operator's next-quarter expenses from its own history and market-wide patterns.

Amounts span orders of magnitude and contain outliers, so the model works in log space from a robust baseline
(``level``): the median of the last four filings. A single linear regression, pooled over all operators, predicts
the next amount's deviation from that baseline, using seasonality and lag features.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
)

from quarterbook.functions.periods import quarter_from_index, year_from_index
from quarterbook.jobs import JobResult, publishing
from quarterbook.plans.series import latest_quarter_index, with_quarter_index
from quarterbook.sinks.tables import write_table
from quarterbook.storage.versions import write_report
from quarterbook.storage.workspace import materialize, run_concurrently

# Log deviations from the baseline are clipped to this magnitude so that outliers cannot dominate the fit.
MAX_DEVIATION = 0.4


def build_examples(series: DataFrame) -> DataFrame:
    """Build examples from ``with_quarter_index`` output. Features use only an operator's earlier rows.

    Each operator's first row has no history and is dropped.
    """
    window = Window.partitionBy("cnpj").orderBy("quarter")
    log_amount = log("valor_despesas")
    with_history = series.select(
        "cnpj",
        "quarter",
        "valor_despesas",
        lag("valor_despesas").over(window).alias("previous_amount"),
        collect_list(log_amount).over(window.rowsBetween(-4, -1)).alias("last_year"),
        collect_list(log_amount).over(window.rowsBetween(-8, -5)).alias("year_before"),
        collect_list(log_amount).over(window.rowsBetween(-16, -9)).alias("long_before"),
    )
    with_baseline = with_history.filter("previous_amount IS NOT NULL").withColumn(
        "level", _median("last_year")
    )
    lag_features = [
        log("previous_amount"),
        _median("year_before"),
        _median("long_before"),
    ]
    seasonal_features = [
        (quarter_from_index("quarter") == quarter).cast("double")
        for quarter in (1, 2, 3)
    ]
    return with_baseline.select(
        "cnpj",
        "quarter",
        "valor_despesas",
        "previous_amount",
        "level",
        array(*map(_clipped_deviation, lag_features), *seasonal_features).alias(
            "inputs"
        ),
        _clipped_deviation(log_amount).alias("label"),
    )


def fit(training: DataFrame) -> LinearRegressionModel | None:
    """Solve the normal equations in one pass over ``build_examples`` output. Return ``None`` if it is empty."""
    if training.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=1e-3).fit(
        _with_features(training)
    )


def predict(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` to ``build_examples`` output, falling back to the baseline if there is no model."""
    scored = (
        model.transform(_with_features(examples))
        if model
        else examples.withColumn("prediction", lit(0.0))
    )
    # Round the prediction for reproducibility: its low-order bits depend on the summation order during the fit.
    return scored.selectExpr(
        *examples.columns,
        "exp(level + CAST(prediction AS decimal(12,6))) AS predicted_amount",
    )


def predict_next_quarter(
    expenses: DataFrame, saved_model: LinearRegressionModel | None = None
) -> DataFrame:
    """Forecast the next quarter for operators that filed the latest one, with ``saved_model`` or a fit on all rows."""
    series = with_quarter_index(expenses)
    next_quarter = series.filter(
        col("quarter") == latest_quarter_index(expenses)
    ).selectExpr("cnpj", "quarter + 1 AS quarter")
    examples = materialize(
        build_examples(series.unionByName(next_quarter, allowMissingColumns=True))
    )
    model = saved_model or fit(examples.filter("valor_despesas IS NOT NULL"))
    return predict(model, examples.filter("valor_despesas IS NULL")).select(
        "cnpj",
        year_from_index("quarter").alias("ano"),
        quarter_from_index("quarter").alias("trimestre"),
        "previous_amount",
        "predicted_amount",
    )


def backtest(expenses: DataFrame, output_dir: str) -> JobResult:
    """Train on all but the latest quarter and evaluate on that held-out quarter.

    Publishes the ``model``, the ``predictions``, and the mean absolute log error of both the model and a naive
    forecast that repeats the previous amount.
    """
    spark = expenses.sparkSession
    with publishing(spark, output_dir) as path:
        held_out = col("quarter") == latest_quarter_index(expenses)
        examples = materialize(
            build_examples(with_quarter_index(expenses)).withColumn(
                "held_out", held_out
            )
        )
        model = fit(examples.filter("NOT held_out"))
        scored = predict(model, examples.filter("held_out")).selectExpr(
            "cnpj",
            "valor_despesas AS actual_amount",
            "previous_amount",
            "predicted_amount",
        )
        predictions, _ = run_concurrently(
            spark,
            lambda: write_table(scored, f"{path}/predictions"),
            lambda: model and model.save(f"{path}/model"),
        )
        errors = predictions.selectExpr(
            "avg(abs(ln(predicted_amount) - ln(actual_amount))) AS model_error",
            "avg(abs(ln(previous_amount) - ln(actual_amount))) AS previous_amount_error",
        )
        report = errors.first().asDict()
        write_report(spark, path, report)
        return JobResult(path, predictions, report)


def _median(array_col: str) -> Column:
    middle_values = [
        f"get(sort_array({array_col}), int((size({array_col}) - {offset}) DIV 2))"
        for offset in (0, 1)
    ]
    return expr(f"({' + '.join(middle_values)}) / 2")


def _clipped_deviation(logarithm: Column) -> Column:
    """Return the clipped deviation from the baseline, or zero for a null value."""
    deviation = coalesce(logarithm - col("level"), lit(0.0))
    return greatest(lit(-MAX_DEVIATION), least(lit(MAX_DEVIATION), deviation))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
