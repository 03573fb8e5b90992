"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from quarterbook.queries.fragments_sql import LEDGER_CTES
from quarterbook.queries.loading_sql import EXPENSE_CTES, OPERATOR_CTES
from quarterbook.queries.quarterly_sql import QUARTERLY_CLAIMS_TOTALS, STAGED_CTES

STREAM_CLAIMS_TOTALS = QUARTERLY_CLAIMS_TOTALS

STREAM_LATEST_BALANCES = f"""
WITH {LEDGER_CTES}
SELECT reg_ans, ano, trimestre, cd_conta_contabil, valor, file_path, landed_at
FROM lines WHERE reg_ans <> '' AND cd_conta_contabil <> ''
QUALIFY row_number() OVER (
    PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil ORDER BY landed_at DESC, file_path DESC, valor DESC
) = 1
"""

STREAM_LATE_FILINGS = f"""
WITH {LEDGER_CTES},
arrivals AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_on, ano, trimestre, count(*) AS line_count,
        coalesce(sum(valor) FILTER (is_claim), 0) AS claims_amount
    FROM lines GROUP BY ALL
)
SELECT *, (landed_on - last_day(make_date(ano, trimestre * 3, 1)))::INT AS days_after_close,
    year(landed_on) * 4 + quarter(landed_on) > ano * 4 + trimestre + 1 AS is_late
FROM arrivals
"""

STREAM_VALIDATE_ENRICH = f"""
WITH {STAGED_CTES}
SELECT row_seq, cnpj, if(unmatched, 'unmatched', 'enriched') AS outcome, NULL AS motivo, registro_ans,
    modalidade, uf
FROM enriched
UNION ALL SELECT row_seq, cnpj, 'invalid', motivo, NULL, NULL, NULL FROM checked WHERE motivo IS NOT NULL
"""

STREAM_EXPENSE_UPSERTS = f"""
WITH {EXPENSE_CTES}
SELECT * FROM (
    SELECT * EXCLUDE (row_seq, reason), row_seq AS source_row_seq
    FROM clean_expenses SEMI JOIN stored_operators USING (cnpj) WHERE reason IS NULL
    UNION ALL BY NAME SELECT * FROM stored_expenses
)
QUALIFY row_number() OVER (PARTITION BY cnpj, ano, trimestre ORDER BY source_row_seq DESC NULLS LAST) = 1
"""

# A row is applied if it is the first for its CNPJ, or its registration date is no earlier than any preceding row's.
STREAM_OPERATOR_UPSERTS = f"""
WITH {OPERATOR_CTES},
arrivals AS (
    SELECT * EXCLUDE (row_seq, reason), row_seq AS source_row_seq FROM clean_operators WHERE reason IS NULL
    UNION ALL BY NAME SELECT * FROM stored_operators
),
applied AS (
    SELECT * FROM arrivals WINDOW so_far AS (PARTITION BY cnpj ORDER BY source_row_seq NULLS FIRST)
    QUALIFY row_number() OVER so_far = 1 OR data_registro_ans = max(data_registro_ans) OVER so_far
)
SELECT * FROM applied
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY source_row_seq DESC NULLS LAST) = 1
"""
