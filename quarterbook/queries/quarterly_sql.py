"""DuckDB SQL equivalents of the ``quarterly`` queries."""

from quarterbook.queries.fragments_sql import (
    LEDGER_CTES,
    date,
    digits,
    lenient_amount,
    strip_whitespace,
    verdict,
)

_REGISTRY_CTE = f"""
registry AS (
    SELECT row_seq, nullif(registro_operadora, '') AS registro_ans, nullif(cnpj, '') AS cnpj,
        nullif(razao_social, '') AS razao_social, nullif(modalidade, '') AS modalidade, nullif(uf, '') AS uf,
        {date("data_registro_ans")} AS registered
    FROM registry_rows
)"""

_NEWEST_FIRST = "ORDER BY registered DESC NULLS FIRST, row_seq DESC"

CONSOLIDATION_CTES = f"""{LEDGER_CTES}, {_REGISTRY_CTE},
chosen AS (SELECT DISTINCT ano, trimestre FROM lines ORDER BY ano DESC, trimestre DESC LIMIT 3),
recent AS (SELECT * FROM totals JOIN chosen USING (ano, trimestre)),
current_names AS (
    SELECT cnpj, razao_social FROM registry WHERE razao_social IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj {_NEWEST_FIRST}) = 1
),
consolidated AS (
    SELECT r.cnpj, coalesce(n.razao_social, r.razao_social) AS razao_social, trimestre, ano, valor_despesas
    FROM recent
    LEFT JOIN registry r ON r.registro_ans = recent.reg_ans
    LEFT JOIN current_names n ON n.cnpj = r.cnpj
)"""

# Requires two upstream CTEs: ``registry`` and ``delivered`` (consolidated rows with a numeric ``amount``).
_DOWNSTREAM_CTES = f"""
reduced AS (
    SELECT * REPLACE (coalesce({digits("cnpj")}, '') AS cnpj, coalesce(razao_social, '') AS razao_social)
    FROM delivered
),
checked AS (
    SELECT *, nullif(concat_ws(';',
        CASE WHEN {verdict("cnpj")} <> 'valid' THEN 'CNPJ_INVALIDO' END,
        CASE WHEN {strip_whitespace("razao_social")} = '' THEN 'RAZAO_SOCIAL_VAZIA' END,
        CASE WHEN amount <= 0 THEN 'VALOR_NAO_POSITIVO' END
    ), '') AS motivo
    FROM reduced
),
latest AS (
    SELECT {digits("cnpj")} AS tax_id, registro_ans, modalidade, uf, registered AS data_registro_ans
    FROM registry QUALIFY row_number() OVER (PARTITION BY tax_id {_NEWEST_FIRST}) = 1
),
enriched AS (
    SELECT * EXCLUDE (motivo, tax_id), registro_ans IS NULL AS unmatched
    FROM checked LEFT JOIN latest ON tax_id = cnpj WHERE motivo IS NULL
),
summary AS (
    SELECT {strip_whitespace("razao_social")} AS razao_social, {strip_whitespace("uf")} AS uf, sum(amount) AS total_despesas,
        avg(amount) AS media_despesas, stddev_pop(amount) AS desvio_padrao_despesas
    FROM enriched WHERE {strip_whitespace("uf")} <> '' GROUP BY 1, 2
)"""

_LEDGER_PIPELINE_CTES = f"""{CONSOLIDATION_CTES},
delivered AS (SELECT *, valor_despesas AS amount FROM consolidated), {_DOWNSTREAM_CTES}"""

STAGED_CTES = f"""{_REGISTRY_CTE},
delivered AS (SELECT *, coalesce({lenient_amount("valor_despesas")}, 0) AS amount FROM staged_expenses),
{_DOWNSTREAM_CTES}"""

_RANKED_SUMMARY_SELECT = "SELECT *, row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS rank_no FROM summary"

QUARTERLY_CLAIMS_TOTALS = f"WITH {LEDGER_CTES} SELECT * FROM totals"

QUARTERLY_CLAIMS_FLOW = f"""
WITH {LEDGER_CTES}
SELECT t.reg_ans, t.ano, t.trimestre, t.valor_despesas AS closing_balance,
    t.valor_despesas - if(t.trimestre = 1, 0, p.valor_despesas) AS quarter_expense
FROM totals t LEFT JOIN totals p ON p.reg_ans = t.reg_ans AND p.ano = t.ano AND p.trimestre = t.trimestre - 1
WHERE t.reg_ans <> ''
"""

CONSOLIDATE_LEDGER = f"WITH {CONSOLIDATION_CTES} SELECT * FROM consolidated"

LEDGER_TO_SUMMARY = f"WITH {_LEDGER_PIPELINE_CTES} {_RANKED_SUMMARY_SELECT}"

VALIDATE_EXPENSES = f"WITH {STAGED_CTES} SELECT * EXCLUDE (amount) FROM checked"

ENRICH_EXPENSES = f"WITH {STAGED_CTES} SELECT * EXCLUDE (amount) FROM enriched"

AGGREGATE_EXPENSES = f"WITH {STAGED_CTES} {_RANKED_SUMMARY_SELECT}"

EXPORT_EXPENSE_FILES = """
SELECT nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social, nullif(trimestre, '') AS trimestre,
    nullif(ano, '') AS ano, nullif(valor_despesas, '') AS valor_despesas
FROM staged_expenses
"""

_STAGES = {
    "claims_lines": ("valor", "claims JOIN chosen USING (ano, trimestre)"),
    "totals": ("valor_despesas", "recent"),
    "consolidated": ("valor_despesas", "consolidated"),
    "invalid": ("amount", "checked WHERE motivo IS NOT NULL"),
    "valid": ("amount", "checked WHERE motivo IS NULL"),
    "unmatched": ("amount", "enriched WHERE unmatched"),
    "no_state": (
        "amount",
        f"enriched WHERE coalesce({strip_whitespace('uf')}, '') = ''",
    ),
    "aggregated": ("total_despesas", "summary"),
}

ETL_RECONCILIATION = f"WITH {_LEDGER_PIPELINE_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count, coalesce(sum({amount_col}), 0) AS amount FROM {from_clause}"
    for stage, (amount_col, from_clause) in _STAGES.items()
)
