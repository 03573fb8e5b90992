"""DuckDB SQL equivalents of the ``loading`` queries."""

from quarterbook.queries.fragments_sql import (
    date,
    digits,
    growth,
    strict_amount,
    trim_to_null,
)
from quarterbook.queries.quarterly_sql import CONSOLIDATION_CTES
from quarterbook.schemas import OPERATOR_COLUMNS, SUMMARY_MEASURES

_CLEAN_REGISTRY = {name: trim_to_null(name) for name in OPERATOR_COLUMNS} | {
    "cnpj": digits("cnpj"),
    "cep": digits("cep"),
    "ddd": digits("ddd"),
    "uf": f"upper({trim_to_null('uf')})",
    "data_registro_ans": date("data_registro_ans"),
}

OPERATOR_CTES = f"""
typed_operators AS (
    SELECT row_seq, {", ".join(f"{expr} AS {name}" for name, expr in _CLEAN_REGISTRY.items())}
    FROM registry_rows
),
clean_operators AS (
    SELECT *, CASE
        WHEN coalesce(length(cnpj), 0) <> 14 OR razao_social IS NULL THEN 'format'
        WHEN NOT regexp_full_match(registro_operadora, '[0-9]{{1,20}}')
            OR NOT regexp_full_match(uf, '[A-Z]{{2}}') OR length(cep) <> 8 OR length(ddd) <> 2 THEN 'constraint'
    END AS reason
    FROM typed_operators
),
screened_operators AS (
    SELECT * REPLACE (CASE
        WHEN reason = 'format' THEN reason
        WHEN row_number() OVER (
            PARTITION BY cnpj, reason IS DISTINCT FROM 'format'
            ORDER BY data_registro_ans DESC NULLS LAST, row_seq DESC
        ) > 1 THEN 'superseded'
        ELSE reason
    END AS reason)
    FROM clean_operators
),
taken_operators AS (
    SELECT n.* EXCLUDE (row_seq, reason), if(s.cnpj IS NULL, 'inserted', 'updated') AS outcome
    FROM screened_operators n LEFT JOIN stored_operators s ON s.cnpj = n.cnpj
    WHERE reason IS NULL
        AND (s.cnpj IS NULL OR n.data_registro_ans >= coalesce(s.data_registro_ans, n.data_registro_ans))
),
merged_operators AS (
    SELECT * FROM taken_operators
    UNION ALL SELECT *, 'kept' FROM stored_operators ANTI JOIN taken_operators USING (cnpj)
)"""


def build_expense_ctes(staged_table: str, operators_table: str) -> str:
    """Build the CTEs that upsert ``staged_table`` into expenses, rejecting rows with no match in ``operators_table``."""
    return f"""
typed_expenses AS (
    SELECT row_seq, {digits("cnpj")} AS cnpj,
        CASE WHEN regexp_full_match(ano, '[0-9]{{4}}') THEN ano::INT END AS ano,
        CASE WHEN trimestre IN ('1', '2', '3', '4') THEN trimestre::INT END AS trimestre,
        {trim_to_null("razao_social")} AS razao_social, {strict_amount("valor_despesas")} AS valor_despesas
    FROM {staged_table}
),
clean_expenses AS (
    SELECT *, CASE
        WHEN (length(cnpj) = 14 AND valor_despesas > 0) IS NOT TRUE
            OR razao_social IS NULL OR trimestre IS NULL OR ano IS NULL THEN 'format'
        WHEN ano NOT BETWEEN 2000 AND 2100 THEN 'constraint'
    END AS reason
    FROM typed_expenses
),
screened_expenses AS (
    SELECT * REPLACE (CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN count(*) OVER (PARTITION BY cnpj, ano, trimestre, reason) > 1 THEN 'duplicate'
        WHEN cnpj NOT IN (SELECT cnpj FROM {operators_table}) THEN 'orphan'
    END AS reason)
    FROM clean_expenses
),
taken_expenses AS (
    SELECT n.* EXCLUDE (row_seq, reason), if(s.cnpj IS NULL, 'inserted', 'updated') AS outcome
    FROM screened_expenses n LEFT JOIN stored_expenses s USING (cnpj, ano, trimestre)
    WHERE reason IS NULL
),
merged_expenses AS (
    SELECT * FROM taken_expenses
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM stored_expenses ANTI JOIN taken_expenses USING (cnpj, ano, trimestre)
)"""


_SUMMARY_CTES = f"""
typed_summaries AS (
    SELECT row_seq, {trim_to_null("razao_social")} AS razao_social, upper({trim_to_null("uf")}) AS uf,
        {", ".join(f"{strict_amount(name)} AS {name}" for name in SUMMARY_MEASURES)}
    FROM staged_summaries
),
clean_summaries AS (
    SELECT *, CASE
        WHEN (razao_social <> '' AND length(uf) = 2 AND total_despesas > 0 AND media_despesas > 0
            AND desvio_padrao_despesas >= 0) IS NOT TRUE THEN 'format'
        WHEN NOT regexp_full_match(uf, '[A-Z]{{2}}') THEN 'constraint'
    END AS reason
    FROM typed_summaries
),
screened_summaries AS (
    SELECT * REPLACE (
        coalesce(reason, if(count(*) OVER (PARTITION BY razao_social, uf, reason) > 1, 'duplicate', NULL))
        AS reason
    )
    FROM clean_summaries
),
taken_summaries AS (
    SELECT n.* EXCLUDE (row_seq, reason), if(s.uf IS NULL, 'inserted', 'updated') AS outcome
    FROM screened_summaries n LEFT JOIN stored_summaries s USING (razao_social, uf)
    WHERE reason IS NULL
),
merged_summaries AS (
    SELECT * FROM taken_summaries
    UNION ALL SELECT *, 'kept' FROM stored_summaries ANTI JOIN taken_summaries USING (razao_social, uf)
)"""

EXPENSE_CTES = build_expense_ctes("staged_expenses", "stored_operators")

_ALL_CTES = f"""{OPERATOR_CTES}, {build_expense_ctes("staged_expenses", "merged_operators")}, {_SUMMARY_CTES},
rejects AS (
    SELECT * FROM (
        SELECT 'operators' AS table_name, 'registry_rows' AS source_table, row_seq, reason FROM screened_operators
        UNION ALL SELECT 'expenses', 'staged_expenses', row_seq, reason FROM screened_expenses
        UNION ALL SELECT 'summaries', 'staged_summaries', row_seq, reason FROM screened_summaries
    ) WHERE reason IS NOT NULL
)"""

LOAD_OPERATORS = f"WITH {OPERATOR_CTES} SELECT * FROM merged_operators"

LOAD_EXPENSES = f"WITH {EXPENSE_CTES} SELECT * FROM merged_expenses"

LOAD_SUMMARIES = f"WITH {_SUMMARY_CTES} SELECT * FROM merged_summaries"

LOAD_REJECTS = f"WITH {_ALL_CTES} SELECT source_table, row_seq, reason FROM rejects"

WAREHOUSE_LOAD = f"""
WITH {_ALL_CTES}
SELECT 'expenses' AS table_name, outcome, count(*) AS row_count, sum(valor_despesas) AS amount
FROM merged_expenses GROUP BY outcome
UNION ALL SELECT 'summaries', outcome, count(*), sum(total_despesas) FROM merged_summaries GROUP BY outcome
UNION ALL SELECT 'operators', outcome, count(*), NULL FROM merged_operators GROUP BY outcome
UNION ALL SELECT table_name, reason, count(*), NULL FROM rejects GROUP BY table_name, reason
"""

REFRESH_WAREHOUSE_FROM_LEDGER = f"""
WITH {CONSOLIDATION_CTES}, {OPERATOR_CTES},
as_text AS (
    SELECT 0 AS row_seq, cnpj, razao_social, trimestre::VARCHAR AS trimestre, ano::VARCHAR AS ano,
        valor_despesas::VARCHAR AS valor_despesas
    FROM consolidated
),
{build_expense_ctes("as_text", "merged_operators")}
SELECT * FROM merged_expenses
"""

RESTATED_EXPENSES = f"""
WITH {EXPENSE_CTES}
SELECT cnpj, ano, trimestre, s.razao_social AS old_name, n.razao_social AS new_name,
    s.valor_despesas AS old_amount, n.valor_despesas AS new_amount,
    n.valor_despesas::DECIMAL(38, 5) - s.valor_despesas AS difference,
    {growth("s.valor_despesas", "n.valor_despesas")} AS change_percent
FROM taken_expenses n JOIN stored_expenses s USING (cnpj, ano, trimestre)
WHERE s.razao_social <> n.razao_social OR s.valor_despesas <> n.valor_despesas
"""

DUPLICATE_EXPENSE_KEYS = f"""
WITH {EXPENSE_CTES}
SELECT cnpj, ano, trimestre, count(*) AS row_count, count(DISTINCT valor_despesas) AS amount_count,
    min(valor_despesas) AS min_amount, max(valor_despesas) AS max_amount, sum(valor_despesas) AS sum_amount,
    max(row_seq) AS last_row_seq
FROM screened_expenses WHERE reason = 'duplicate' GROUP BY cnpj, ano, trimestre
"""

OPERATOR_CHANGES = f"WITH {OPERATOR_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT cnpj, '{name}' AS column_name, s.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM stored_operators s JOIN merged_operators n USING (cnpj) WHERE s.{name} IS DISTINCT FROM n.{name}"""
    for name in OPERATOR_COLUMNS
)
