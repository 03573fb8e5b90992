"""Shared helpers for corpus operators: document keys, intermediate tables, and joins back to the documents."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quarterbook.operators.lookup import lookup
from quarterbook.storage.workspace import materialize, staging

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Broadcast lookup tables up to this estimated size to avoid shuffling the document text.
BROADCAST_BYTES = 64 * 1024 * 1024

# Hash table overhead per row: pointers, empty slots and a second copy of the key.
_BYTES_PER_ROW = 64
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a non-null ``key`` that sorts documents by ID and is shared only by rows with the same ID and text.

    The key depends only on the row, so it is stable across scans and task retries.
    """
    fields = (
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("key")


def pack_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct of all its columns, avoiding column name collisions."""
    return docs.select(
        document_key() if key is None else key.alias("key"), struct("*").alias("row")
    )


def unpack_rows(
    rows: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, which replace columns of the same name."""
    result_columns = result_columns or {}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    # Compute the results before expanding the struct, so its fields cannot shadow their input columns.
    with_results = rows.select(
        "row", *(column.alias(name) for name, column in result_columns.items())
    )
    return with_results.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *result_columns
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and immediately clean up the shuffle files used to compute it."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, options={"compression": "zstd"})
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in the block on exit. Yields a ``store`` function whose tables outlive the block."""
    outer_context = copy_context()
    with staging(spark):
        yield lambda rows: outer_context.run(store, rows)


def join_by_size(
    df: DataFrame, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join large rows to a materialized table, using a broadcast join if the table fits and a shuffle join otherwise.

    Both sides of the shuffle join are plain scans, so adaptive query execution can split skewed keys.
    """
    return df.join(broadcast(table) if _fits_broadcast(table) else table, on, how)


def join_skewed(
    rows: DataFrame, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Like ``join_by_size``, for small rows with skewed keys. Salts hot keys if the table is too large to broadcast."""
    return (
        rows.join(broadcast(table), on, how)
        if _fits_broadcast(table)
        else lookup(rows, table, [on], how)
    )


def deduplicate_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate packed ``rows`` by ``key``. ``keys`` is a materialized table with the ``key`` of every row.

    Only rows with a duplicate key are shuffled. For each key, the row whose JSON sorts first is kept.
    """
    duplicate_keys = store(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return rows
    first_row = min_by("row", to_json("row")).alias("row")
    deduplicated = (
        join_by_size(rows, duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(first_row)
    )
    return join_by_size(rows, duplicate_keys, "key", "left_anti").unionByName(
        deduplicated
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` marked ``kept`` in ``decisions``, which has one row per document."""
    decisions = store(decisions.select("key", "kept"))
    return unpack_rows(
        join_by_size(
            deduplicate_by_key(pack_rows(docs), decisions),
            decisions.filter("kept"),
            "key",
            "left_semi",
        )
    )


def _fits_broadcast(table: DataFrame) -> bool:
    (size_bytes,) = table.agg(
        F.sum(_BYTES_PER_ROW + _estimate_size_bytes(struct("*"), table.schema))
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    slot_bytes = lit(8).cast("long")
    header_bytes = lit(16).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            header_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(slot_bytes + array_bytes, slot_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes
