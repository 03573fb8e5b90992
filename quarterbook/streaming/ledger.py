"""Incremental tables built from streams of ledger lines and archives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnull, lit, when

from quarterbook.functions.claims import is_claim
from quarterbook.functions.money import parse_amount, sum_amounts
from quarterbook.functions.periods import period_index, quarter_end_date, utc_day
from quarterbook.plans import accounts, claims, statements
from quarterbook.schemas import FILING_KEY, PERIOD_COLUMNS, TOTAL_TYPE
from quarterbook.sources import filter_parsed_rows
from quarterbook.streaming.tables import IncrementalTable


def claims_totals(lines_df: DataFrame, root: str) -> IncrementalTable:
    """Maintain claims totals per filer and quarter. Late-arriving lines are always included."""

    def compute_deltas(rows: DataFrame) -> DataFrame:
        return rows.select(
            *FILING_KEY,
            coalesce("valor", lit(0)).alias("valor_despesas"),
            lit(1).alias("line_count"),
            isnull("valor").cast("int").alias("unparsed_count"),
        )

    merge_totals = partial(_sum_by_keys, keys=FILING_KEY, amount="valor_despesas")
    return IncrementalTable(
        lines_df, root, claims.claims_lines, {"changes": compute_deltas}, merge_totals
    )


def archive_totals(archives_df: DataFrame, root: str) -> IncrementalTable:
    """Maintain claims totals from the statements in incoming archives. Unreadable archives go to ``quarantine``.

    Each archive is a single stream row and never spans micro-batches, so distinct archive counts are additive.
    """

    def aggregate_by_archive(members_df: DataFrame) -> DataFrame:
        files_df = statements.select_statement_files(members_df.drop("status"))
        lines_df = claims.filter_statement_claims(
            filter_parsed_rows(statements.scan_statements(files_df))
        )
        totals_df = lines_df.groupBy(*FILING_KEY, "archive_path").agg(
            F.sum("valor").alias("valor_despesas"), count("*").alias("line_count")
        )
        return totals_df.drop("archive_path").withColumn("archive_count", lit(1))

    def filter_unreadable(members_df: DataFrame) -> DataFrame:
        return members_df.filter("status = 'unreadable'").select(
            "archive_path", "status"
        )

    merge_totals = partial(_sum_by_keys, keys=FILING_KEY, amount="valor_despesas")
    outputs = {"changes": aggregate_by_archive, "quarantine": filter_unreadable}
    return IncrementalTable(
        archives_df, root, statements.stage_members, outputs, merge_totals
    )


def latest_balances(lines_df: DataFrame, root: str) -> IncrementalTable:
    """Maintain the latest closing balance of each account. An older line never overwrites a newer one."""
    return IncrementalTable(
        lines_df,
        root,
        accounts.coded_lines,
        {"changes": accounts.balances},
        accounts.standing,
    )


def daily_arrivals(lines_df: DataFrame, root: str) -> IncrementalTable:
    """Maintain line counts and claims totals per arrival date and reporting quarter.

    Lines are flagged as late if they arrive after the end of the following quarter.
    """

    def aggregate_by_file(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            utc_day("landed_at").alias("landed_on"), "file_path"
        ).agg(
            count("*").alias("line_count"),
            sum_amounts(when(is_claim(), parse_amount("vl_saldo_final"))).alias(
                "claims_amount"
            ),
        )

    def with_arrival_delay(files_df: DataFrame) -> DataFrame:
        return claims.with_period(files_df).select(
            "landed_on",
            *PERIOD_COLUMNS,
            "line_count",
            "claims_amount",
            datediff("landed_on", quarter_end_date(period_index())).alias(
                "days_after_close"
            ),
            (col("landed_on") > quarter_end_date(period_index() + 1)).alias("is_late"),
        )

    merge_totals = partial(
        _sum_by_keys,
        keys=("landed_on", *PERIOD_COLUMNS, "days_after_close", "is_late"),
        amount="claims_amount",
    )
    return IncrementalTable(
        lines_df, root, aggregate_by_file, {"changes": with_arrival_delay}, merge_totals
    )


def _sum_by_keys(rows: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns. ``amount`` is cast to ``TOTAL_TYPE``; the rest are counts."""
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(*sum_exprs)
        .withColumn(amount, col(amount).cast(TOTAL_TYPE))
        .select(*rows.columns)
    )
