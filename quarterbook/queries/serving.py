"""Batch queries that compute responses to the operator API's read requests."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs.reports import publish_pages
from quarterbook.plans import serving
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.workspace import resolve_output_folder


def operator_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each list request's page of operators and pagination metadata, and write the responses as JSON."""
    inputs = read_tables(spark, data_dir, "api_requests", "stored_operators")
    return publish_pages(*inputs, resolve_output_folder(spark, output_dir)).rows


def operator_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator matching each detail request's tax ID, ignoring punctuation."""
    return serving.serve_detail_requests(
        *read_tables(spark, data_dir, "api_requests", "stored_operators")
    )


def expense_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator's quarterly expenses for each history request."""
    return serving.serve_history_requests(
        *read_tables(spark, data_dir, "api_requests", "stored_expenses")
    )


def operator_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all operators with row and page numbers in name order, so deep pages can be looked up directly."""
    return serving.build_operator_directory(
        read_table(spark, data_dir, "stored_operators")
    )
