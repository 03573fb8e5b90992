"""Helpers for building small tables and comparing results."""

import gzip
import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarterbook.queries.catalog import QUERIES
from quarterbook.schemas import TABLE_SCHEMAS

# Matches cross joins, row-at-a-time Python UDFs and single-partition sorts (e.g. a window without partitionBy).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts using the named input table's schema; missing columns are null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or ``None`` if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool for the ``name`` parameter of each selected test in the module.

    Small queries leave most cores idle when run one at a time.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(run, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def read_csv_output(version_path: str, output_name: str) -> tuple[str, list[str]]:
    """Return the header and data lines of a CSV output in file order, asserting each part file starts with a BOM."""
    headers, lines = set(), []
    for part_file in sorted(
        Path(version_path.removeprefix("file:"), output_name).glob("part-*")
    ):
        content = (
            gzip.decompress(part_file.read_bytes())
            if output_name.endswith("_gz")
            else part_file.read_bytes()
        )
        assert content.startswith(b"\xef\xbb\xbf")
        header, *rows = content.decode("utf-8-sig").splitlines()
        headers.add(header)
        lines += rows
    (header,) = headers
    return header, lines


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs, as Spark does when their executor is lost."""
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order: floats to nine significant digits, everything else exactly."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    return value.astimezone() if isinstance(value, datetime) else value


def _sort_key(value: Any) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    if isinstance(value, float):
        return ""
    return f"{Decimal(value):.5f}" if isinstance(value, (int, Decimal)) else repr(value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
