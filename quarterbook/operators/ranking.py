"""Global ranking without moving the whole table into a single partition."""

from collections.abc import Sequence
from decimal import Context, Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from quarterbook.functions import ColumnOrName
from quarterbook.storage.workspace import checkpoint

_DECIMAL_CONTEXT = Context(prec=38)


class Ranking(NamedTuple):
    """Ranked rows, with the row count and grand total computed while ranking them."""

    rows: DataFrame
    row_count: int
    total: Decimal


def add_global_rank(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_column: str = "rank_no",
    running: str | None = None,
) -> Ranking:
    """Add a 1-based global rank by ``order``, which must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of
    the preceding partitions. This collects one row per partition to the driver. The sorted rows are
    checkpointed because range boundaries are sampled and would differ if the plan were recomputed.

    Without ``running``, rows are returned in rank order, partition by partition. With it, ``running_total``
    is added: the cumulative sum of that decimal column up to and including the current row.
    """
    position_columns = {
        "_block": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_columns)
    )
    partition_sum = coalesce(F.sum(running), lit(0)) if running else lit(0)
    partition_stats_df = sorted_df.groupBy("_block").agg(
        F.min("_slot"), count("*"), partition_sum
    )
    partition_ids, first_row_ids, row_counts, sums = zip(
        *(sorted(partition_stats_df.collect()) or [(0, 0, 0, 0)])
    )

    row_offsets = list(accumulate(row_counts, initial=0))
    sum_offsets = list(accumulate(sums, _DECIMAL_CONTEXT.add, initial=Decimal(0)))
    rank_offsets = [
        f"{row_offset + 1 - first_id}L"
        for row_offset, first_id in zip(row_offsets, first_row_ids)
    ]
    ranked_df = sorted_df.withColumn(
        rank_column, col("_slot") + _lookup_by_block(partition_ids, rank_offsets)
    )
    if running:
        running_window = (
            Window.partitionBy("_block")
            .orderBy("_slot")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sum_offset = _lookup_by_block(
            partition_ids, [f"{amount:f}BD" for amount in sum_offsets]
        )
        ranked_df = ranked_df.withColumn(
            "running_total", sum_offset + F.sum(running).over(running_window)
        )
    return Ranking(ranked_df.drop(*position_columns), row_offsets[-1], sum_offsets[-1])


def top_n(df: DataFrame, n: int, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` with ``rank_no``, breaking ties by ascending ``tiebreakers``."""
    top_df = df.orderBy(desc(measure), *tiebreakers).limit(n)
    sort_entry = struct(
        (-col(measure)).alias("_descending"), *tiebreakers, struct("*").alias("row")
    )
    sorted_df = top_df.agg(sort_array(collect_list(sort_entry)).alias("entries"))
    return sorted_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias("rank_no")
    )


def _lookup_by_block(partition_ids: Sequence[int], literals: Sequence[str]) -> Column:
    """Look up the SQL literal for each row in an array indexed by partition id (``_block``)."""
    literal_by_partition = dict(zip(partition_ids, literals))
    return expr(
        f"array({', '.join(literal_by_partition.get(partition_id, 'NULL') for partition_id in range(partition_ids[-1] + 1))})[_block]"
    )
