"""Broadcast, materialization and partitioning decisions based on a plan's input size."""

import math
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from quarterbook.storage.workspace import materialize

# Minimum compressed input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 256 * 1024

TASKS_PER_CORE = 3


def get_scan_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each table scan in the plan of ``df``, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [_estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total scan size or the optimizer's size estimate is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        sum(get_scan_sizes(df)) <= threshold
        or _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_broadcastable(df) else materialize(df)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process, such as whole files, across the cluster's cores.

    Shuffles only when the input is at most one full split per core, where a few large rows or row groups
    can leave most cores idle. Larger inputs already have enough splits to balance the load.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores, math.ceil(sum(get_scan_sizes(df)) / MIN_BYTES_PER_TASK)
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and has_few_splits(df)
        else df
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the total scan size of ``df`` is at most one full input split per core."""
    spark = df.sparkSession
    max_split_bytes = _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        sum(get_scan_sizes(df))
        <= spark.sparkContext.defaultParallelism * max_split_bytes
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows, such as paths, to a fixed partition count so AQE does not coalesce them."""
    spark_context = df.sparkSession.sparkContext
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if spark_context.master.startswith("local"):
        # A cluster may still add executors, but in local mode extra tasks only add startup overhead.
        num_partitions = min(
            num_partitions, TASKS_PER_CORE * spark_context.defaultParallelism
        )
    return df.repartition(num_partitions, *keys)


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting such as ``10MB`` or ``134217728b`` into bytes."""
    number, unit_prefix = re.match(
        r"\s*(-?[0-9]+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit_prefix)
