"""Account-level ledger analysis: double counting, balance reconciliation and loss ratios."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    struct,
    when,
)

from quarterbook.functions.claims import CLAIMS_ACCOUNT_PREFIX, REVENUE_ACCOUNT_PREFIX
from quarterbook.functions.money import parse_amount, sum_amounts
from quarterbook.functions.text import null_to_empty
from quarterbook.operators.latest import greatest_per_key
from quarterbook.plans.claims import claims_lines, filter_with_filer_id, to_typed_lines
from quarterbook.schemas import FILING_KEY, TOTAL_TYPE

ACCOUNT_COLUMN = "cd_conta_contabil"
BALANCE_KEY = (*FILING_KEY, ACCOUNT_COLUMN)

# When an account has multiple lines, deduplication keeps the one that sorts last by these columns.
RESTATEMENT_ORDER = ("landed_at", "file_path", "valor")

# Accounts are rounded independently, so differences of up to 1.00 are not reported by default.
BALANCE_TOLERANCE = Decimal(1)


def coded_lines(lines: DataFrame) -> DataFrame:
    """Return the typed lines that have a filer id and an account code, with unparsed ``valor`` set to zero."""
    coded_df = filter_with_filer_id(
        to_typed_lines(lines.filter(col(ACCOUNT_COLUMN) != ""))
    )
    return coded_df.withColumn("valor", coalesce("valor", lit(0)))


def balances(coded: DataFrame, *more: str) -> DataFrame:
    """Select the balance key, amount and lineage columns from coded lines, plus any columns in ``more``."""
    return coded.select(*BALANCE_KEY, "valor", "file_path", "landed_at", *more)


def standing(coded: DataFrame, *more: str) -> DataFrame:
    """Return the latest ``balances`` row per filing and account, dropping duplicates and superseded lines."""
    return greatest_per_key(
        balances(coded, *more), BALANCE_KEY, (*RESTATEMENT_ORDER, *more)
    )


def find_resubmissions(lines: DataFrame) -> DataFrame:
    """Return the reported and deduplicated totals for each filer and quarter with duplicate claims accounts."""
    accounts_df = (
        _prepare_claims_lines(lines)
        .groupBy(*BALANCE_KEY)
        .agg(
            count("*").alias("lines"),
            F.sum("valor").alias("reported"),
            F.max(struct(*RESTATEMENT_ORDER))["valor"].alias("latest"),
        )
    )
    is_uncoded = col(ACCOUNT_COLUMN) == ""
    filings_df = accounts_df.groupBy(*FILING_KEY).agg(
        F.sum(when(is_uncoded, 0).otherwise(col("lines") - 1)).alias("surplus_lines"),
        sum_amounts("reported").alias("reported_total"),
        sum_amounts(when(is_uncoded, col("reported")).otherwise(col("latest"))).alias(
            "standing_total"
        ),
    )
    return filings_df.filter("surplus_lines > 0")


def compute_leaf_totals(lines: DataFrame) -> DataFrame:
    """Compute the reported claims total and the leaf-account total per filer and quarter.

    Each line is exploded to its own account code and the prefixes of that code. A code is a parent if it is
    a prefix of a longer one. This avoids a self-join and limits skew by distributing a filer with many
    accounts across its codes.
    """
    is_own_account = col("ancestor") == col(ACCOUNT_COLUMN)
    accounts_df = (
        _explode_ancestors(_prepare_claims_lines(lines), lines)
        .groupBy(*FILING_KEY, "ancestor")
        .agg(
            count_if(is_own_account).alias("lines"),
            F.sum(when(is_own_account, col("valor"))).alias("reported"),
            bool_or(~is_own_account).alias("is_parent"),
        )
    )
    return accounts_df.groupBy(*FILING_KEY).agg(
        sum_amounts("reported").alias("reported_total"),
        sum_amounts(when(~col("is_parent"), col("reported"))).alias("leaf_total"),
        expr("sum(IF(is_parent, lines, 0)) AS parent_lines"),
    )


def find_continuity_breaks(
    lines: DataFrame, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Find opening balances more than ``tolerance`` from the previous quarter's closing balance in the same year."""
    accounts_df = standing(
        coded_lines(lines).withColumn("opening", parse_amount("vl_saldo_inicial")),
        "opening",
    )
    year_window = Window.partitionBy("reg_ans", "ano", ACCOUNT_COLUMN).orderBy(
        "trimestre"
    )
    with_previous_df = accounts_df.withColumn(
        "previous_closing", F.max("valor").over(year_window.rangeBetween(-1, -1))
    )
    difference = (col("opening") - col("previous_closing")).cast(TOTAL_TYPE)
    return with_previous_df.filter(F.abs(difference) > tolerance).select(
        *BALANCE_KEY,
        "file_path",
        "previous_closing",
        "opening",
        difference.alias("difference")
    )


def find_rollup_mismatches(
    lines: DataFrame, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Find parent accounts that differ from the sum of their children by more than ``tolerance``.

    Each account is exploded to the prefixes of its code, and balances are summed per prefix and code length.
    The level equal to the prefix length is the account's own balance; the next level present is its children.
    """
    level_totals_df = (
        _explode_ancestors(standing(coded_lines(lines)), lines)
        .groupBy(*FILING_KEY, "ancestor", length(ACCOUNT_COLUMN).alias("level"))
        .agg(sum_amounts("valor").alias("total"))
    )
    parents_df = level_totals_df.groupBy(
        *FILING_KEY, col("ancestor").alias(ACCOUNT_COLUMN)
    ).agg(
        expr("max(total) FILTER (WHERE level = length(ancestor)) AS balance"),
        expr(
            "min_by(total, level) FILTER (WHERE level > length(ancestor)) AS children_total"
        ),
    )
    differences_df = parents_df.withColumn(
        "difference", col("balance") - col("children_total")
    )
    return differences_df.filter(F.abs("difference") > tolerance)


def compute_loss_ratios(lines: DataFrame) -> DataFrame:
    """Compute the year-to-date claims-to-revenue ratio per filer and quarter; null unless revenue is positive.

    An account's balance includes its sub-accounts, so claims and revenue are each summed at the highest account
    level filed. If the top-level account is present, only that account is used.
    """
    is_claims = col(ACCOUNT_COLUMN).startswith(CLAIMS_ACCOUNT_PREFIX)
    accounts_df = standing(
        coded_lines(
            lines.filter(
                is_claims | col(ACCOUNT_COLUMN).startswith(REVENUE_ACCOUNT_PREFIX)
            )
        )
    )
    grouped_by_level = accounts_df.groupBy(
        *FILING_KEY, is_claims.alias("is_claims"), length(ACCOUNT_COLUMN).alias("level")
    )
    pivoted_df = (
        grouped_by_level.agg(sum_amounts("valor").alias("total"))
        .groupBy(*FILING_KEY)
        .agg(
            expr("min_by(total, level) FILTER (WHERE is_claims) AS claims"),
            expr("min_by(total, level) FILTER (WHERE NOT is_claims) AS revenue"),
        )
    )
    return pivoted_df.selectExpr(
        "*", "IF(revenue > 0, double(claims) / double(revenue), NULL) AS loss_ratio"
    )


def _prepare_claims_lines(lines: DataFrame) -> DataFrame:
    filled_columns = {
        ACCOUNT_COLUMN: null_to_empty(ACCOUNT_COLUMN),
        "valor": coalesce("valor", lit(0)),
    }
    return filter_with_filer_id(claims_lines(lines)).withColumns(filled_columns)


def _explode_ancestors(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each row into one row per possible ``ancestor`` of its account code, including the code itself.

    Only prefixes whose length matches a code in ``lines`` can be ancestors. There are few distinct lengths,
    so stray free text in the code column does not produce one row per character.
    """
    (distinct_lengths,) = lines.agg(collect_set(length(ACCOUNT_COLUMN))).first()
    code_lengths = lit(sorted({0, *distinct_lengths}))
    length_position = array_position(code_lengths, length(ACCOUNT_COLUMN)).cast("int")
    # The empty code is an ancestor only of itself.
    prefix_lengths = when(length_position == 1, array(lit(0))).when(
        length_position > 1, F.slice(code_lengths, 2, length_position - 1)
    )
    return df.withColumn("size", explode(prefix_lengths)).withColumn(
        "ancestor", left(ACCOUNT_COLUMN, "size")
    )
