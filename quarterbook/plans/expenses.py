"""Pipeline stages from claims totals to the ranked summary: consolidate, validate, enrich and aggregate.

Each stage accepts the previous stage's output either as typed columns or as strings read from its CSV.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when
from pyspark.sql.types import StringType

from quarterbook.functions.money import (
    stddev_amount,
    format_amount,
    mean_amount,
    parse_amount,
    sum_amounts,
)
from quarterbook.functions.tax_id import normalize_tax_id, validate_tax_id
from quarterbook.functions.text import null_to_empty, strip
from quarterbook.operators.lookup import lookup
from quarterbook.operators.projection import with_columns_once
from quarterbook.operators.ranking import add_global_rank
from quarterbook.operators.rules import all_failed_rules
from quarterbook.plans.registry import get_filer_identities, get_latest_registrations
from quarterbook.schemas import (
    EXPENSE_COLUMNS,
    FILING_KEY,
    SUMMARY_KEY,
    SUMMARY_MEASURES,
    require_columns,
)
from quarterbook.storage.workspace import materialize


def consolidate(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Replace each total's filer id with the company's tax id and current name.

    Ids are compared as strings. An id that matches several registry rows produces one row per match. An
    unmatched id produces one row with nulls, which validation then rejects.
    """
    amounts = totals.select(*FILING_KEY, "valor_despesas")
    return lookup(get_filer_identities(registry), amounts, ["reg_ans"], "right").select(
        *EXPENSE_COLUMNS
    )


def validate(consolidated: DataFrame) -> DataFrame:
    """Normalize the tax id to digits and add ``motivo``, which lists all failed rules or is null for valid rows."""
    require_columns(consolidated.columns, EXPENSE_COLUMNS, "the consolidated input")
    df = consolidated.withColumns(
        {
            "cnpj": normalize_tax_id("cnpj"),
            "razao_social": null_to_empty("razao_social"),
        }
    )
    # Downstream consumers of rejected rows expect these reason codes, listed in reporting order.
    rules = {
        "CNPJ_INVALIDO": validate_tax_id("cnpj") == "valid",
        "RAZAO_SOCIAL_VAZIA": strip("razao_social") != "",
        "VALOR_NAO_POSITIVO": _expense_amount(df) > 0,
    }
    return with_columns_once(df, {"motivo": all_failed_rules(rules)})


def valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate``."""
    return checked.filter("motivo IS NULL").drop("motivo")


def filter_invalid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate``, with their reason codes."""
    return checked.filter("motivo IS NOT NULL")


def enrich(valid_df: DataFrame, latest_registrations: DataFrame) -> DataFrame:
    """Left join the output of ``get_latest_registrations`` and flag rows with no registration id as ``unmatched``."""
    registry_columns = [name for name in latest_registrations.columns if name != "cnpj"]
    is_unmatched = col("registro_ans").isNull().alias("unmatched")
    return lookup(valid_df, latest_registrations, ["cnpj"]).select(
        *valid_df.columns, *registry_columns, is_unmatched
    )


def summarize(enriched: DataFrame) -> DataFrame:
    """Compute the total, mean and population standard deviation by name and state, dropping rows missing either."""
    df = enriched.select(
        *(strip(name).alias(name) for name in SUMMARY_KEY),
        _expense_amount(enriched).alias("amount")
    )
    return (
        df.filter("razao_social != '' AND uf != ''")
        .groupBy(*SUMMARY_KEY)
        .agg(
            sum_amounts("amount").alias("total_despesas"),
            mean_amount("amount").alias("media_despesas"),
            stddev_amount("amount").alias("desvio_padrao_despesas"),
        )
    )


def build_ranked_summary(enriched: DataFrame) -> DataFrame:
    """Return the output of ``summarize`` sorted by descending total, with a ``rank_no`` column."""
    return add_global_rank(
        summarize(enriched), [desc("total_despesas"), *SUMMARY_KEY]
    ).rows


def format_summary(summary: DataFrame) -> DataFrame:
    """Format a summary for export: the key columns, plus the measures as strings with five decimal places."""
    return summary.select(
        *SUMMARY_KEY, *(format_amount(name).alias(name) for name in SUMMARY_MEASURES)
    )


def reconcile(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Report the row count and total amount at each stage, from claims lines to summary. Scans the ledger once."""
    totals = materialize(totals)
    enriched = materialize(
        enrich(
            validate(consolidate(totals, registry)), get_latest_registrations(registry)
        )
    )
    is_valid = col("motivo").isNull()
    all_rows = lit(True)
    stage_filters = {
        "consolidated": all_rows,
        "invalid": ~is_valid,
        "valid": is_valid,
        "unmatched": is_valid & col("unmatched"),
        "no_state": is_valid & (null_to_empty(strip("uf")) == ""),
    }
    return (
        _aggregate_stage_metrics(
            totals,
            {"claims_lines": col("line_count"), "totals": all_rows},
            "valor_despesas",
        )
        .union(_aggregate_stage_metrics(enriched, stage_filters, "valor_despesas"))
        .union(
            _aggregate_stage_metrics(
                summarize(valid_rows(enriched)),
                {"aggregated": all_rows},
                "total_despesas",
            )
        )
    )


def _aggregate_stage_metrics(
    df: DataFrame, stage_weights: dict[str, Column], amount: str
) -> DataFrame:
    """Compute one metrics row per stage in a single pass.

    ``stage_weights`` maps each stage to the number of rows that an input row represents in that stage.
    """
    metrics = []
    for stage, weight in stage_weights.items():
        weight = weight.cast("bigint")
        row_count = coalesce(F.sum(weight), lit(0)).alias("row_count")
        total_amount = sum_amounts(when(weight > 0, col(amount))).alias("amount")
        metrics.append(struct(lit(stage).alias("stage"), row_count, total_amount))
    return df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def _expense_amount(df: DataFrame) -> Column:
    is_string = isinstance(df.schema["valor_despesas"].dataType, StringType)
    return coalesce(
        parse_amount("valor_despesas") if is_string else "valor_despesas", lit(0)
    )
