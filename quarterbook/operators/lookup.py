"""Joins that handle skewed keys and very large rows."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
)

from quarterbook.operators.sizing import (
    get_broadcast_threshold,
    is_broadcastable,
    get_shuffle_partitions,
    get_scan_sizes,
)
from quarterbook.storage.workspace import materialize

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 5_000

# Path lists up to this size are broadcast to avoid shuffling the file contents.
PATH_LIST_BYTES = 256 * 1024 * 1024
_BYTES_PER_ENTRY = 64


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on a join key (or null), to a lookup ``table`` with few rows per key.

    If one side is small, this is a plain join and Spark chooses the strategy from its size statistics.
    Otherwise hot keys are detected first, their rows are salted across multiple tasks, and only the matching
    rows of ``table`` are replicated per salt. Adaptive query execution (AQE) is not enough on its own: it
    does not split a skewed join whose other side comes directly from an aggregation.

    ``how`` is ``inner``, ``left``, ``right``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    # Spark cannot broadcast the preserved side of an outer join, so a right join shuffles even if the table is small.
    if is_broadcastable(rows) or (how != "right" and is_broadcastable(table)):
        return rows.join(table, keys, how)
    if len(get_scan_sizes(rows)) > 1:
        # Hot key detection reads the input a second time; materialize it to avoid recomputing upstream joins.
        rows = materialize(rows)
    hot_keys = _find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(table, keys, how)

    when_clauses = (
        f"WHEN {_key_hash(keys)} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hot_keys.items()
    )
    num_salts = expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")
    # The salt must be deterministic across task retries. Hashing the partition id spreads out duplicate rows.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    salted_df = rows.withColumns({"_salt": salt, "_found": lit(True)})
    replicated_df = table.withColumn("_salts", num_salts).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    joined_df = salted_df.join(replicated_df, [*keys, "_salt"], how)
    if how == "right":
        # Drop unmatched replicas: a hot key has matches, though maybe not for every salt. Null keys never match, so keep one.
        joined_df = joined_df.filter(
            col("_found") | (col("_salts") == 1) | _is_first_null_key_replica(keys)
        )
    return joined_df.drop("_salt", "_salts", "_found")


def select_files(
    files_df: DataFrame, listed: DataFrame, path: str, how: str = "left_semi"
) -> DataFrame:
    """Return the files whose ``path`` column is in ``listed``, or is not in it when ``how`` is ``left_anti``.

    File contents are orders of magnitude larger than paths, so the path list is worth broadcasting well above
    the usual threshold. Its size is measured first; if it is too large, or broadcast joins are disabled, the
    files are shuffled.
    """
    paths_df = listed.select(path)
    if get_broadcast_threshold(files_df.sparkSession) >= 0 and not is_broadcastable(
        paths_df
    ):
        (size_bytes,) = paths_df.agg(
            F.sum(octet_length(path) + _BYTES_PER_ENTRY)
        ).first()
        if (size_bytes or 0) <= PATH_LIST_BYTES:
            paths_df = broadcast(paths_df)
    return files_df.join(paths_df, path, how)


def _is_first_null_key_replica(keys: list[str]) -> Column:
    return expr(f"_salt = 0 AND ({' OR '.join(f'`{key}` IS NULL' for key in keys)})")


def _key_hash(keys: list[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> dict[int, list[str]]:
    """Return the hashes of the hot keys as SQL literals, grouped by salt count.

    The number of keys is capped at the number of shuffle partitions, since any further key has fewer rows
    than an average partition. Salt counts are powers of four, so each row needs only a few set lookups.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts_df = (
        rows.groupBy(expr(_key_hash(keys))).count().filter(col("count") > HOT_KEY_ROWS)
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in (
        key_counts_df.orderBy(desc("count")).limit(num_partitions).collect()
    ):
        num_tasks = min(row_count / HOT_KEY_ROWS, num_partitions)
        hashes_by_salt_count[4 ** (math.ceil(math.log(num_tasks, 4)) + 1)].append(
            f"{key_hash}L"
        )
    return hashes_by_salt_count
