"""Test that every query handles empty tables and avoids physical plans that do not scale."""

import pyarrow.parquet as pq
import pytest

from quarterbook.queries.catalog import QUERIES
from quarterbook.schemas import TABLE_SCHEMAS
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    physical_plan,
    started_together,
)

STAGES = (
    "claims_lines",
    "totals",
    "consolidated",
    "invalid",
    "valid",
    "unmatched",
    "no_state",
    "aggregated",
)
EMPTY_INPUT_RESULTS = {
    "above_average_count": [(0,)],
    "statistics_summary": [(0.0, 0.0, [])],
    "etl_reconciliation": [(stage, 0, 0) for stage in STAGES],
}


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def checked(df):
    assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(df))
    return df


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    """Yield a future of each query's rows, checking its final plan and those of all its writes and checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(checked(df)))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(checked(df))
        )
        with started_together(
            request, lambda name: checked(QUERIES[name](spark, empty_dir)).collect()
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_has_scalable_plan(results, name):
    rows = results[name].result()
    if name.endswith("_integrity"):
        assert {(row.violations, row.row_count) for row in rows} == {(0, 0)}
    else:
        assert_same_rows(rows, EMPTY_INPUT_RESULTS.get(name, []))


def test_plan_check_detects_unpartitioned_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(spark.range(0, 9, 1, 3).selectExpr("rank() OVER (ORDER BY -id)"))
    )
