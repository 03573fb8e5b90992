"""Prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but make downstream filters reuse the computed values.

    Predicate pushdown inlines a projected expression everywhere the filter references it, so validating
    fourteen digits would clean the string fourteen times. Filters on generator output are not pushed down,
    so the values are passed through a single-row generator.
    """
    computed_df = df.select(
        "*", *(column.alias(f"_in_{name}") for name, column in columns.items())
    )
    struct_fields_sql = ", ".join(f"`_in_{name}` AS `_out_{name}`" for name in columns)
    output_columns = dict.fromkeys([*df.columns, *columns])
    select_exprs = [
        f"`_out_{name}` AS `{name}`" if name in columns else f"`{name}`"
        for name in output_columns
    ]
    return computed_df.selectExpr(
        "*", f"inline(array(struct({struct_fields_sql})))"
    ).selectExpr(*select_exprs)
