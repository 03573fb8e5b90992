"""Queries that train and apply the forecasting, clustering and classification models."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import forecast, segments, wording
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import resolve_output_folder


def forecast_quarter_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an expense forecast on all operators' histories, backtest it on the latest quarter and save the model."""
    return forecast.backtest(
        read_table(spark, data_dir, "stored_expenses"),
        resolve_output_folder(spark, output_dir),
    ).rows


def forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active operator's expenses for the next quarter not yet in the warehouse."""
    return forecast.predict_next_quarter(read_table(spark, data_dir, "stored_expenses"))


def operator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into four peer groups by the size and volatility of their quarterly expenses."""
    return segments.cluster_peer_groups(read_table(spark, data_dir, "stored_expenses"))


def classify_claims_descriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for claims account descriptions, score the latest quarter and save the model."""
    return wording.backtest(
        read_table(spark, data_dir, "ledger_lines"),
        resolve_output_folder(spark, output_dir),
    ).rows
