"""Data quality audits and profiling of the raw ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans import accounts, audits, claims, profiling
from quarterbook.sources.tables import read_table


def amount_parser_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and mismatches of the delimited, workbook and warehouse amount parsers per source file."""
    return audits.compare_amount_parsers(_read_ledger_lines(spark, data_dir))


def period_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter in each source file's path with its line dates to detect misfiled data."""
    return audits.count_date_mismatches(_read_ledger_lines(spark, data_dir))


def unregistered_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filer ids missing from the registry, with the affected amount and a likely match if only padding differs."""
    totals = claims.compute_claims_totals(
        claims.claims_lines(_read_ledger_lines(spark, data_dir))
    )
    return audits.find_unregistered_filers(
        totals, read_table(spark, data_dir, "registry_rows")
    )


def resubmission_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate lines and resubmitted files inflate each filer's quarterly claims."""
    return accounts.find_resubmissions(_read_ledger_lines(spark, data_dir))


def leaf_account_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claims totals without double-counting parent and child accounts, alongside the unadjusted totals."""
    return accounts.compute_leaf_totals(_read_ledger_lines(spark, data_dir))


def balance_breaks(
    spark: SparkSession, data_dir: str, tolerance: Decimal = accounts.BALANCE_TOLERANCE
) -> DataFrame:
    """Find accounts whose opening balance differs from the previous closing balance by more than ``tolerance``.

    A break indicates a misparsed or unreported amount. The default tolerance is 1.00.
    """
    return accounts.find_continuity_breaks(
        _read_ledger_lines(spark, data_dir), tolerance
    )


def account_rollup_mismatches(
    spark: SparkSession, data_dir: str, tolerance: Decimal = accounts.BALANCE_TOLERANCE
) -> DataFrame:
    """Find parent accounts that differ from the sum of their sub-accounts by more than ``tolerance``.

    A mismatch indicates missing or misparsed lines. The default tolerance is 1.00.
    """
    return accounts.find_rollup_mismatches(
        _read_ledger_lines(spark, data_dir), tolerance
    )


def loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filer's ratio of claims to revenue, which is comparable across operators of any size."""
    return accounts.compute_loss_ratios(_read_ledger_lines(spark, data_dir))


def approx_claims_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claims amounts per quarter."""
    return profiling.estimate_amount_quantiles(
        claims.claims_lines(_read_ledger_lines(spark, data_dir))
    )


def approx_ledger_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of filers, accounts and descriptions per quarter, per year and overall."""
    return profiling.estimate_cardinalities(
        claims.to_typed_lines(_read_ledger_lines(spark, data_dir))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent filers and descriptions, to detect skew and check the claims keywords."""
    return profiling.estimate_frequent_values(_read_ledger_lines(spark, data_dir))


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")
