"""Single-pass ledger profiling using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
)

from quarterbook.functions.text import empty_to_null, strip
from quarterbook.schemas import PERIOD_COLUMNS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
DISTINCT_PRECISION = 14

# Tracking this many values bounds the error of each count to 0.2 percent of the total row count.
MAX_TRACKED_VALUES = 3_000
MERGE_GROUPS = 1_000


def estimate_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Return the count of parsed claims amounts per quarter, with their approximate median and upper quantiles."""
    amounts = claims.select(*PERIOD_COLUMNS, col("valor").cast("double"))
    estimates = percentile_approx("valor", list(QUANTILES.values()), QUANTILE_ACCURACY)
    grouped = amounts.groupBy(*PERIOD_COLUMNS).agg(
        count("valor").alias("line_count"), estimates.alias("estimates")
    )
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return grouped.filter("line_count > 0").select(
        *PERIOD_COLUMNS, "line_count", *quantile_columns
    )


def estimate_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate the distinct filers, accounts and descriptions in typed ledger lines per quarter, per year and overall.

    Sketches are built per quarter only; yearly and overall estimates come from unions of those sketches.
    """
    source_columns = {
        "filers": "reg_ans",
        "accounts": "cd_conta_contabil",
        "wordings": "descricao",
    }
    quarterly_sketches = lines.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(empty_to_null(source), DISTINCT_PRECISION).alias(name)
            for name, source in source_columns.items()
        ),
    )
    return quarterly_sketches.rollup(*PERIOD_COLUMNS).agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )


def estimate_frequent_values(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the filers and descriptions that appear in at least ``min_share`` of all lines.

    The result is approximate and may include values slightly below the threshold.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(
            "the sketch is only accurate enough for shares from 0.005 to 1"
        )
    columns = ("reg_ans", "descricao")
    cutoff = min_share * 0.75
    stripped = lines.select(*(strip(name).alias(name) for name in columns))
    # Merge per-partition sketches in two stages so that no single task has to combine all of them.
    partial_sketches = stripped.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("lines"),
        *(
            expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_VALUES}) AS {name}")
            for name in columns
        ),
    )
    merged_sketches = (
        partial_sketches.unpivot("lines", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("total_lines"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / cutoff)})) AS (frequent_value, estimated_lines)"
    top_values = merged_sketches.selectExpr("column_name", top_k_expr, "total_lines")
    return top_values.filter(
        f"frequent_value != '' AND estimated_lines >= total_lines * {cutoff}"
    )
