"""Upsert incoming rows into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    update_condition: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Merge both inputs into one row per key, with an ``outcome`` of ``inserted``, ``updated`` or ``kept``.

    Both inputs must be unique by ``keys``, so the join is not skewed. An update overwrites every column, even
    with nulls. If given, ``update_condition(existing_row, incoming_row)`` must be true for a row to be updated.
    """
    value_struct = struct(*[name for name in existing_df.columns if name not in keys])
    joined_df = existing_df.select(*keys, value_struct.alias("old")).join(
        incoming_df.select(*keys, value_struct.alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")
    should_update = (
        new.isNotNull() & update_condition(old, new)
        if update_condition
        else new.isNotNull()
    )
    outcome = (
        when(old.isNull(), "inserted").when(should_update, "updated").otherwise("kept")
    )
    merged_row = when(old.isNull() | should_update, new).otherwise(old)
    return joined_df.select(
        *keys, merged_row.alias("row"), outcome.alias("outcome")
    ).select(*keys, "row.*", "outcome")
