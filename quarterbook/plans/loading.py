"""Cleaning, validation and upsert logic for warehouse loads.

The ``clean_`` functions cast staged strings to their types and apply row-level checks. The
``validate_staged_`` functions add cross-row checks. Both preserve every input row and return ``row_seq``, the
table's columns, the ``raw`` values and a ``reason``, which is null for accepted rows and otherwise one of:

``format``      a required value is missing or malformed
``superseded``  the company has a more recent registry row
``constraint``  a value violates a table constraint
``duplicate``   another row in the batch has the same key, so neither can be trusted
``orphan``      the expense references an unknown operator
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    max_by,
    struct,
    trim,
    upper,
    when,
)

from quarterbook.functions.money import (
    format_amount,
    parse_strict_amount,
    percent_growth,
    sum_amounts,
)
from quarterbook.functions.periods import parse_date
from quarterbook.functions.text import digits_only, matches, trim_to_null
from quarterbook.operators.lookup import lookup
from quarterbook.operators.projection import with_columns_once
from quarterbook.operators.rules import first_failed_rule
from quarterbook.operators.sizing import materialize_if_large
from quarterbook.operators.upsert import upsert
from quarterbook.plans.registry import REGISTRATION_DATE_COLUMN, recency_order
from quarterbook.schemas import (
    EXPENSE_COLUMNS,
    EXPENSE_KEY,
    OPERATOR_COLUMNS,
    SUMMARY_KEY,
    SUMMARY_MEASURES,
    TOTAL_TYPE,
    require_columns,
)
from quarterbook.storage.warehouse import KEYS
from quarterbook.storage.workspace import materialize

# Format checks that a cleaned row must pass to be loaded.
FORMAT_RULES = {
    "operators": {
        "cnpj_has_14_digits": r"cnpj RLIKE r'^[0-9]{14}\z'",
        "name_is_given": "length(razao_social) > 0",
    },
    "expenses": {
        "cnpj_has_14_digits": r"cnpj RLIKE r'^[0-9]{14}\z'",
        "name_is_given": "length(razao_social) > 0",
        "quarter_is_1_to_4": "trimestre BETWEEN 1 AND 4",
        "year_is_given": "ano IS NOT NULL",
        "amount_is_positive": "valor_despesas > 0",
    },
    "summaries": {
        "name_is_given": "length(razao_social) > 0",
        "state_has_2_characters": "length(uf) = 2",
        "total_is_positive": "total_despesas > 0",
        "mean_is_positive": "media_despesas > 0",
        "deviation_is_not_negative": "desvio_padrao_despesas >= 0",
    },
}

# Additional constraints that every stored row must satisfy.
CONSTRAINTS = {
    "operators": {
        "id_has_1_to_20_digits": r"registro_operadora IS NULL OR registro_operadora RLIKE r'^[0-9]{1,20}\z'",
        "state_has_2_letters": r"uf IS NULL OR uf RLIKE r'^[A-Z]{2}\z'",
        "postcode_has_8_digits": r"cep IS NULL OR cep RLIKE r'^[0-9]{8}\z'",
        "area_code_has_2_digits": r"ddd IS NULL OR ddd RLIKE r'^[0-9]{2}\z'",
    },
    "expenses": {"year_is_2000_to_2100": "ano BETWEEN 2000 AND 2100"},
    "summaries": {"state_has_2_letters": r"uf RLIKE r'^[A-Z]{2}\z'"},
}


def clean_operators(registry: DataFrame) -> DataFrame:
    """Clean and cast raw registry rows. The tax id must have 14 digits, but its check digits are not verified."""
    cleaners = {
        "cnpj": digits_only,
        "cep": digits_only,
        "ddd": digits_only,
        "uf": lambda name: upper(trim_to_null(name)),
        REGISTRATION_DATE_COLUMN: parse_date,
    }
    columns = {
        name: cleaners.get(name, trim_to_null)(name) for name in OPERATOR_COLUMNS
    }
    return _clean_and_validate(registry, columns, "operators")


def clean_expenses(staged: DataFrame) -> DataFrame:
    """Clean and cast consolidated expense rows. Only the name is trimmed."""
    columns = {
        "cnpj": digits_only("cnpj"),
        "razao_social": trim("razao_social"),
        "trimestre": when(
            matches("trimestre", "[1-4]"), col("trimestre").try_cast("int")
        ),
        "ano": when(matches("ano", "[0-9]{4}"), col("ano").try_cast("int")),
        "valor_despesas": parse_strict_amount("valor_despesas"),
    }
    return _clean_and_validate(staged, columns, "expenses")


def clean_summaries(staged: DataFrame) -> DataFrame:
    """Clean and cast aggregated summary rows."""
    keys = {"razao_social": trim("razao_social"), "uf": upper(trim("uf"))}
    return _clean_and_validate(
        staged,
        keys | {name: parse_strict_amount(name) for name in SUMMARY_MEASURES},
        "summaries",
    )


def validate_staged_operators(registry: DataFrame) -> DataFrame:
    """Accept each company's latest row. If it violates a constraint, there is no fallback to an older row."""
    cleaned = materialize_if_large(clean_operators(registry))
    is_well_formed = expr("reason IS DISTINCT FROM 'format'")
    latest_row_seq = max_by(
        "row_seq", struct(*recency_order(undated_wins=False))
    ).alias("winner")
    latest_by_cnpj = (
        cleaned.filter(is_well_formed)
        .groupBy("cnpj")
        .agg(latest_row_seq, count("*").alias("rivals"))
    )
    joined = lookup(
        cleaned, latest_by_cnpj.filter("rivals > 1").drop("rivals"), ["cnpj"]
    )
    is_superseded = is_well_formed & (col("winner") != col("row_seq"))
    return joined.withColumn(
        "reason", when(is_superseded, "superseded").otherwise(col("reason"))
    ).drop("winner")


def validate_staged_expenses(staged: DataFrame, operators: DataFrame) -> DataFrame:
    """Accept well-formed rows that have a unique key and reference a row in ``operators``."""
    cleaned = materialize_if_large(clean_expenses(staged))
    keys = _validate_keys(cleaned, EXPENSE_KEY).join(
        _known_operator_keys(operators), "cnpj", "left"
    )
    return _propagate_key_rejections(
        cleaned, _reject_where(keys, isnull("known"), "orphan"), EXPENSE_KEY
    )


def validate_staged_summaries(staged: DataFrame) -> DataFrame:
    """Accept well-formed rows that have a unique key."""
    cleaned = materialize_if_large(clean_summaries(staged))
    return _propagate_key_rejections(
        cleaned, _validate_keys(cleaned, SUMMARY_KEY), SUMMARY_KEY
    )


def reject_orphans(screened: DataFrame, operators: DataFrame) -> DataFrame:
    """Reject currently accepted rows whose tax id is missing from ``operators``, which must be unique by tax id."""
    return _reject_where(
        lookup(screened, _known_operator_keys(operators), ["cnpj"]),
        isnull("known"),
        "orphan",
    ).drop("known")


def materialize_validated(screened: DataFrame) -> DataFrame:
    """Materialize validated rows so that reading accepted and rejected rows does not recompute them.

    Only rejected rows keep their ``raw`` values.
    """
    return materialize(
        screened.withColumn("raw", expr("IF(reason IS NULL, NULL, raw)"))
    )


def select_accepted(screened: DataFrame) -> DataFrame:
    """Return the accepted rows, with ``row_seq`` and the table's columns."""
    return screened.filter("reason IS NULL").drop("raw", "reason")


def rejected(screened: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw input values and ``reason``."""
    return screened.filter("reason IS NOT NULL").select("row_seq", "raw.*", "reason")


def merge(table: str, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert accepted rows into a table's stored rows, adding each row's ``outcome``. Nothing is deleted."""
    return upsert(
        stored, incoming, KEYS[table], _is_not_older if table == "operators" else None
    )


def to_staging_format(df: DataFrame) -> DataFrame:
    """Cast computed rows to the all-string staging schema. They have no source file, so ``row_seq`` is null."""
    cast_exprs = [f"CAST({name} AS string) AS {name}" for name in df.columns]
    return df.selectExpr("CAST(NULL AS bigint) AS row_seq", *cast_exprs)


def sum_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Sum well-formed rows by key, to handle companies that file one quarter under several ids.

    The result is in staging format and uses the last row's name and ``row_seq``. Other rows pass through unchanged.
    """
    cleaned = materialize_if_large(clean_expenses(staged))
    summed = (
        select_accepted(cleaned)
        .groupBy(
            "cnpj",
            *(col(name).cast("string").alias(name) for name in ("trimestre", "ano")),
        )
        .agg(
            F.max("row_seq").alias("row_seq"),
            max_by("razao_social", struct("row_seq", "razao_social")).alias(
                "razao_social"
            ),
            format_amount(sum_amounts("valor_despesas")).alias("valor_despesas"),
        )
    )
    return rejected(cleaned).select("row_seq", *EXPENSE_COLUMNS).unionByName(summed)


def find_duplicate_expense_keys(staged: DataFrame) -> DataFrame:
    """Return keys with more than one well-formed row, with statistics showing whether their amounts match."""
    grouped = (
        select_accepted(clean_expenses(staged))
        .groupBy(*EXPENSE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("valor_despesas").alias("amount_count"),
            F.min("valor_despesas").alias("min_amount"),
            F.max("valor_despesas").alias("max_amount"),
            sum_amounts("valor_despesas").alias("sum_amount"),
            F.max("row_seq").alias("last_row_seq"),
        )
    )
    return grouped.filter("row_count > 1")


def find_restatements(
    stored: DataFrame, staged: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return the stored expenses whose name or amount would change if ``staged`` were loaded.

    Rejected rows are not needed here, so rows with a unique key are taken directly from an aggregation.
    """
    old = stored.selectExpr(
        *EXPENSE_KEY, "razao_social AS old_name", "valor_despesas AS old_amount"
    )
    new = (
        select_accepted(clean_expenses(staged))
        .groupBy(*EXPENSE_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("razao_social").alias("new_name"),
            F.min("valor_despesas").alias("new_amount"),
        )
        .filter("copies = 1")
    )
    changed = old.join(new, list(EXPENSE_KEY)).filter(
        "old_name != new_name OR old_amount != new_amount"
    )
    return changed.join(operators, "cnpj", "left_semi").select(
        *EXPENSE_KEY,
        "old_name",
        "new_name",
        "old_amount",
        "new_amount",
        (col("new_amount") - col("old_amount")).cast(TOTAL_TYPE).alias("difference"),
        percent_growth("old_amount", "new_amount").alias("change_percent"),
    )


def find_overwritten_values(stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each stored operator value that loading ``registry`` would change or set to null, cast to string."""
    old = stored.selectExpr("cnpj", "struct(*) AS old")
    new = select_accepted(validate_staged_operators(registry)).selectExpr(
        "cnpj", "struct(*) AS new"
    )
    updates = old.join(new, "cnpj").filter(_is_not_older(col("old"), col("new")))
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in OPERATOR_COLUMNS
    )
    unpivoted = updates.selectExpr(
        "cnpj",
        f"stack({len(OPERATOR_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def _clean_and_validate(
    staged: DataFrame, columns: Mapping[str, Column], table: str
) -> DataFrame:
    require_columns(staged.columns, ("row_seq", *columns), f"the input for {table}")
    typed_columns = [column.alias(name) for name, column in columns.items()]
    rules = {
        "format": _passes_all_rules(FORMAT_RULES[table]),
        "constraint": _passes_all_rules(CONSTRAINTS[table]),
    }
    cleaned = staged.select(
        "row_seq", *typed_columns, expr(f"struct({', '.join(columns)}) AS raw")
    )
    return with_columns_once(cleaned, {"reason": first_failed_rule(rules)})


def _passes_all_rules(rules: Mapping[str, str]) -> Column:
    return expr(" AND ".join(f"({rule})" for rule in rules.values()))


def _reject_where(screened: DataFrame, condition: Column, reason: str) -> DataFrame:
    return screened.withColumn("reason", coalesce("reason", when(condition, reason)))


def _known_operator_keys(operators: DataFrame) -> DataFrame:
    return operators.selectExpr("cnpj", "true AS known")


def _validate_keys(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag duplicate keys separately from their rows, so partial aggregation reduces hot keys before the shuffle."""
    return (
        select_accepted(cleaned)
        .groupBy(*keys)
        .agg(when(count("*") > 1, "duplicate").alias("reason"))
    )


def _propagate_key_rejections(
    cleaned: DataFrame, validated_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rejected_keys = validated_keys.filter("reason IS NOT NULL").selectExpr(
        *keys, "reason AS inherited"
    )
    return (
        lookup(cleaned, rejected_keys, keys)
        .withColumn("reason", coalesce("reason", "inherited"))
        .drop("inherited")
    )


def _is_not_older(stored: Column, incoming: Column) -> Column:
    return incoming[REGISTRATION_DATE_COLUMN].isNotNull() & (
        stored[REGISTRATION_DATE_COLUMN].isNull()
        | (stored[REGISTRATION_DATE_COLUMN] <= incoming[REGISTRATION_DATE_COLUMN])
    )
