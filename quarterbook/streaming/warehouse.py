"""Streaming upserts, validation and enrichment for consolidated expense rows and registry rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, when

from quarterbook.operators.latest import greatest_per_key
from quarterbook.plans import expenses, loading
from quarterbook.plans.registry import (
    REGISTRATION_DATE_COLUMN,
    get_latest_registrations,
)
from quarterbook.schemas import EXPENSE_COLUMNS, EXPENSE_KEY, OPERATOR_KEY
from quarterbook.storage.workspace import materialize
from quarterbook.streaming.tables import AppendOnlyTables, IncrementalTable


def expense_upserts(
    staged_df: DataFrame, existing_df: DataFrame, operators_df: DataFrame, root: str
) -> IncrementalTable:
    """Build the expense table, keeping the highest ``row_seq`` per key; rejected rows go to ``quarantine``."""

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        return loading.materialize_validated(
            loading.reject_orphans(loading.clean_expenses(batch_df), operators_df)
        )

    deduplicate = partial(greatest_per_key, keys=EXPENSE_KEY, order=["source_row_seq"])
    initial_df = _with_null_source_row_seq(
        existing_df.select(*EXPENSE_KEY, "razao_social", "valor_despesas")
    )
    return IncrementalTable(
        staged_df,
        root,
        validate_batch,
        {"changes": _get_accepted_rows, "quarantine": loading.rejected},
        deduplicate,
        initial_df,
    )


def operator_upserts(
    registry_df: DataFrame, existing_df: DataFrame, root: str
) -> IncrementalTable:
    """Build the operator table, equivalent to upserting accepted rows one at a time in ``row_seq`` order.

    An incoming row replaces the current one only if it has a registration date and the current row is not newer.
    This defines a total ordering, so batches can be merged in any order: keep the latest date, breaking ties by
    highest ``row_seq``. If no row has a date, keep the existing row, or else the one with the lowest ``row_seq``.
    """

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        return loading.materialize_validated(loading.clean_operators(batch_df))

    row_seq = col("source_row_seq")
    order = [
        REGISTRATION_DATE_COLUMN,
        when(col(REGISTRATION_DATE_COLUMN).isNotNull(), row_seq),
        row_seq.isNull(),
        bitwise_not(row_seq),
    ]
    deduplicate = partial(greatest_per_key, keys=OPERATOR_KEY, order=order)
    outputs = {"changes": _get_accepted_rows, "quarantine": loading.rejected}
    return IncrementalTable(
        registry_df,
        root,
        validate_batch,
        outputs,
        deduplicate,
        _with_null_source_row_seq(existing_df),
    )


def validate_and_enrich(
    staged_df: DataFrame, registry_df: DataFrame, root: str
) -> AppendOnlyTables:
    """Route rows to ``invalid`` or ``enriched``; valid rows without a registry match also go to ``unmatched``."""
    latest_registrations_df = materialize(get_latest_registrations(registry_df))

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return materialize(
            expenses.enrich(expenses.validate(batch_df), latest_registrations_df)
        )

    outputs = {
        "enriched": expenses.valid_rows,
        "unmatched": lambda df: expenses.valid_rows(df).filter("unmatched"),
        "invalid": lambda df: expenses.filter_invalid_rows(df).select(
            "row_seq", *EXPENSE_COLUMNS, "motivo"
        ),
    }
    return AppendOnlyTables(staged_df, root, prepare_batch, outputs)


def routing_outcomes(tables: AppendOnlyTables) -> DataFrame:
    """Return the routing outcome of each row processed by ``validate_and_enrich``."""
    valid_df = tables.appended("enriched").selectExpr(
        "*", "IF(unmatched, 'unmatched', 'enriched') AS outcome"
    )
    invalid_df = tables.appended("invalid").selectExpr("*", "'invalid' AS outcome")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "row_seq", "cnpj", "outcome", "motivo", "registro_ans", "modalidade", "uf"
    )


def _get_accepted_rows(screened: DataFrame) -> DataFrame:
    return (
        loading.select_accepted(screened)
        .withColumn("source_row_seq", col("row_seq"))
        .drop("row_seq")
    )


def _with_null_source_row_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("source_row_seq", lit(None).cast("bigint"))
