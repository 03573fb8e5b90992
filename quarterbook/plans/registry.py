"""Transformations on the operator registry, which may hold several registrations per company.

Two rules select a company's latest row. The quarterly run treats a row with a null date as the most recent,
while the warehouse ranks it below any dated row. Both break ties in favor of the later row in the file.
``find_registry_conflicts`` reports where the two rules disagree.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    upper,
    when,
)

from quarterbook.functions.periods import (
    period_index_from_date,
    parse_date,
    period_index,
)
from quarterbook.functions.tax_id import (
    is_repeated_digit,
    is_full_length,
    normalize_tax_id,
    validate_tax_id,
)
from quarterbook.functions.text import digits_only, empty_to_null, strip, trim_to_null
from quarterbook.operators.components import connected_components
from quarterbook.operators.latest import greatest_per_key
from quarterbook.operators.lookup import lookup
from quarterbook.schemas import EXPENSE_KEY, require_columns

REGISTRATION_DATE_COLUMN = "data_registro_ans"


def recency_order(undated_wins: bool) -> list[Column]:
    """Return sort keys that order a company's registrations oldest first, by parsed date and ``row_seq``."""
    date = col(REGISTRATION_DATE_COLUMN)
    return [date.isNull() if undated_wins else date.isNotNull(), date, col("row_seq")]


def parse_registrations(registry: DataFrame, *columns: str) -> DataFrame:
    """Select ``row_seq``, the given columns with empty strings converted to null, and the parsed date.

    Raises if a required column is missing from the registry. The date column is optional.
    """
    require_columns(registry.columns, ("row_seq", *columns), "the registry")
    date = (
        parse_date(REGISTRATION_DATE_COLUMN)
        if REGISTRATION_DATE_COLUMN in registry.columns
        else lit(None).cast("date")
    )
    return registry.select(
        "row_seq",
        *(empty_to_null(name).alias(name) for name in columns),
        date.alias(REGISTRATION_DATE_COLUMN)
    )


def get_filer_identities(registry: DataFrame) -> DataFrame:
    """Return the id (``reg_ans``), raw ``cnpj`` and latest company name for each registry row that has an id.

    Names are matched on the raw ``cnpj`` string. Without a date column the latest name cannot be determined,
    so each row keeps its own.
    """
    registrations = parse_registrations(
        registry, "registro_operadora", "cnpj", "razao_social"
    )
    filers = registrations.selectExpr(
        "registro_operadora AS reg_ans", "cnpj", "razao_social"
    ).dropna(subset=["reg_ans"])
    if REGISTRATION_DATE_COLUMN not in registry.columns:
        return filers
    latest_name = max_by(
        "razao_social", struct(*recency_order(undated_wins=True))
    ).alias("latest")
    names_by_cnpj = (
        registrations.dropna(subset=["cnpj", "razao_social"])
        .groupBy("cnpj")
        .agg(latest_name)
    )
    joined = lookup(filers, names_by_cnpj, ["cnpj"])
    return joined.selectExpr(
        "reg_ans", "cnpj", "coalesce(latest, razao_social) AS razao_social"
    )


def get_latest_registrations(registry: DataFrame) -> DataFrame:
    """Return the id, category, state and date of the latest registration for each digits-only tax id."""
    registrations = parse_registrations(
        registry, "registro_operadora", "cnpj", "modalidade", "uf"
    )
    normalized = registrations.withColumn("cnpj", digits_only("cnpj"))
    latest = greatest_per_key(normalized, ["cnpj"], recency_order(undated_wins=True))
    return latest.selectExpr(
        "cnpj",
        "registro_operadora AS registro_ans",
        "modalidade",
        "uf",
        REGISTRATION_DATE_COLUMN,
    )


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """Return each row's normalized tax id (``digits``) and its validation result (``verdict``)."""
    normalized = registry.select("row_seq", normalize_tax_id("cnpj").alias("digits"))
    return normalized.withColumn("verdict", validate_tax_id("digits"))


def find_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Find duplicate tax ids, reporting how their rows differ and which row each recency rule selects."""
    warehouse_sort_key = when(
        col("razao_social").isNotNull(), struct(*recency_order(undated_wins=False))
    )
    grouped = (
        _clean_registrations(registry)
        .groupBy("cnpj")
        .agg(
            count("*").alias("row_count"),
            count_distinct("registro_operadora").alias("id_count"),
            count_distinct("razao_social").alias("name_count"),
            count_distinct("uf").alias("state_count"),
            max_by("row_seq", struct(*recency_order(undated_wins=True))).alias(
                "enrich_row_seq"
            ),
            max_by("row_seq", warehouse_sort_key).alias("warehouse_row_seq"),
        )
    )
    return grouped.filter("row_count > 1").selectExpr(
        "*", "enrich_row_seq IS DISTINCT FROM warehouse_row_seq AS picks_differ"
    )


def history(registry: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's dated registrations, with an exclusive ``valid_to``."""
    versions = greatest_per_key(
        _get_dated_registrations(registry), ["cnpj", "valid_from"], ["row_seq"]
    )
    version_window = Window.partitionBy("cnpj").orderBy("valid_from")
    return versions.select(
        "cnpj",
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        row_number().over(version_window).alias("version_no"),
        "registro_operadora",
        "razao_social",
        "modalidade",
        "uf",
    )


def join_registry_as_of_quarter(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """As-of join each expense to the registration in effect on the last day of its quarter.

    To avoid joining every expense to every version, the two are unioned and the version is forward-filled
    per company. Only the last version in each quarter can match, which bounds the window partition size.
    """
    registrations = (
        _get_dated_registrations(registry)
        .drop("razao_social")
        .withColumn("quarter", period_index_from_date("valid_from"))
    )
    quarterly_versions = greatest_per_key(
        registrations, ["cnpj", "quarter"], ["valid_from", "row_seq"]
    ).selectExpr(
        "cnpj",
        "quarter",
        "struct(valid_from, registro_operadora, modalidade, uf) AS version",
    )
    filings = expenses.select(
        *EXPENSE_KEY, "valor_despesas", period_index().alias("quarter")
    )
    is_filing = col("version").isNull()
    fill_window = (
        Window.partitionBy("cnpj")
        .orderBy("quarter", is_filing)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = filings.unionByName(quarterly_versions, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "in_force", last("version", ignorenulls=True).over(fill_window)
    )
    return forward_filled.filter(is_filing).select(
        *EXPENSE_KEY, "valor_despesas", "in_force.*"
    )


def build_identity_groups(registry: DataFrame) -> DataFrame:
    """Group companies into connected components, linked transitively by shared registration ids."""
    normalized = registry.select(
        digits_only("cnpj").alias("cnpj"), strip("registro_operadora").alias("id")
    )
    companies = normalized.filter(is_full_length("cnpj") & ~is_repeated_digit("cnpj"))
    # Link each company to the smallest cnpj sharing its id, which connects them all without pairwise edges.
    companies_with_id = companies.filter("id != ''")
    hubs = companies_with_id.groupBy("id").agg(
        F.min("cnpj").alias("hub"), F.max("cnpj").alias("last")
    )
    edges = lookup(
        companies_with_id, hubs.filter("hub != last"), ["id"], "inner"
    ).select("cnpj", "hub")

    components = connected_components(edges).toDF("cnpj", "group_cnpj")
    group_sizes = components.groupBy("group_cnpj").agg(
        (count("*") + 1).alias("group_size")
    )
    labelled = companies.select("cnpj").distinct().join(components, "cnpj", "left")
    members = labelled.selectExpr("cnpj", "coalesce(group_cnpj, cnpj) AS group_cnpj")
    return lookup(members, group_sizes, ["group_cnpj"]).selectExpr(
        "cnpj", "group_cnpj", "coalesce(group_size, 1) AS group_size"
    )


def _clean_registrations(registry: DataFrame) -> DataFrame:
    trimmed_columns = [
        trim_to_null(name).alias(name)
        for name in ("registro_operadora", "razao_social", "modalidade", "uf")
    ]
    cleaned = registry.select(
        "row_seq",
        digits_only("cnpj").alias("cnpj"),
        *trimmed_columns,
        parse_date(REGISTRATION_DATE_COLUMN).alias(REGISTRATION_DATE_COLUMN)
    )
    return cleaned.filter(is_full_length("cnpj"))


def _get_dated_registrations(registry: DataFrame) -> DataFrame:
    dated = _clean_registrations(registry).dropna(subset=[REGISTRATION_DATE_COLUMN])
    return dated.withColumnRenamed(REGISTRATION_DATE_COLUMN, "valid_from").withColumn(
        "uf", upper("uf")
    )
