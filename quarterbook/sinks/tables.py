"""Parquet table writers with layouts optimized for downstream queries."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.storage.versions import read_parquet


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def write_counted(rows: DataFrame, path: str) -> int:
    """Write a new Parquet table and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]


def write_by_period(
    rows: DataFrame, path: str, cluster_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table partitioned by period and return a DataFrame that reads from it.

    With ``cluster_by``, files are evenly sized regardless of partition skew and sorted by that column, so
    point lookups skip most row groups. Without it, there is no shuffle.
    """
    output_df = rows
    if cluster_by:
        output_df = rows.hint("rebalance", *PERIOD_COLUMNS).sortWithinPartitions(
            *PERIOD_COLUMNS, cluster_by
        )
    output_df.write.partitionBy(*PERIOD_COLUMNS).parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)
