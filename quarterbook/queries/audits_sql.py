"""DuckDB SQL equivalents of the ``audits`` queries, matching their results exactly."""

from quarterbook.queries.fragments_sql import (
    LEDGER_CTES,
    date,
    lenient_amount,
    strict_amount,
    strip_whitespace,
    workbook_amount,
)

AMOUNT_PARSER_AUDIT = f"""
WITH readings AS (
    SELECT file_path, {lenient_amount("vl_saldo_final")} AS a, {workbook_amount("vl_saldo_final")} AS b,
        {strict_amount("vl_saldo_final")} AS c
    FROM ledger_lines
)
SELECT file_path, count(*) AS line_count, count(*) - count(a) AS lenient_failures,
    count(*) - count(b) AS workbook_failures, count(*) - count(c) AS strict_failures,
    coalesce(sum(a), 0) AS lenient_sum, coalesce(sum(b), 0) AS workbook_sum, coalesce(sum(c), 0) AS strict_sum,
    count(*) FILTER (coalesce(a, 0) <> coalesce(b, 0) OR coalesce(b, 0) <> coalesce(c, 0)) AS disagreeing
FROM readings GROUP BY file_path
"""

PERIOD_DATE_MISMATCHES = f"""
WITH {LEDGER_CTES},
dated AS (
    SELECT *, {date("data_contabil")} AS booked,
        booked IS NOT NULL AND (year(booked) = ano AND quarter(booked) = trimestre) IS NOT TRUE AS misfiled
    FROM all_lines
)
SELECT file_path, ano, trimestre, count(*) AS line_count, count(*) - count(booked) AS undated_count,
    count(*) FILTER (misfiled) AS mismatched_count,
    coalesce(sum(valor) FILTER (misfiled AND is_claim), 0) AS mismatched_claims,
    min(booked) AS first_date, max(booked) AS last_date
FROM dated GROUP BY file_path, ano, trimestre
"""

UNREGISTERED_FILERS = f"""
WITH {LEDGER_CTES}
SELECT reg_ans, count(*) AS period_count, sum(line_count)::BIGINT AS line_count,
    sum(valor_despesas) AS valor_despesas,
    (
        SELECT min(registro_operadora) FROM registry_rows
        WHERE ltrim({strip_whitespace("registro_operadora")}, '0') = nullif(ltrim(reg_ans, '0'), '')
    ) AS suggested_id
FROM totals ANTI JOIN registry_rows ON registro_operadora = nullif(reg_ans, '')
GROUP BY reg_ans
"""

RESUBMISSION_OVERCOUNT = f"""
WITH {LEDGER_CTES},
marked AS (
    SELECT *, coalesce(cd_conta_contabil, '') = '' OR row_number() OVER (
        PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil
        ORDER BY landed_at DESC, file_path DESC, valor DESC
    ) = 1 AS stands
    FROM claims WHERE reg_ans <> ''
)
SELECT reg_ans, ano, trimestre, count(*) FILTER (NOT stands) AS surplus_lines, sum(valor) AS reported_total,
    sum(valor) FILTER (stands) AS standing_total
FROM marked GROUP BY reg_ans, ano, trimestre HAVING surplus_lines > 0
"""

LEAF_ACCOUNT_CLAIMS = f"""
WITH {LEDGER_CTES},
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM claims child
        WHERE child.reg_ans = own.reg_ans AND child.ano = own.ano AND child.trimestre = own.trimestre
            AND own.cd_conta_contabil NOT IN ('', child.cd_conta_contabil)
            AND starts_with(child.cd_conta_contabil, own.cd_conta_contabil)
    ) AS is_parent
    FROM claims own WHERE reg_ans <> ''
)
SELECT reg_ans, ano, trimestre, sum(valor) AS reported_total,
    coalesce(sum(valor) FILTER (NOT is_parent), 0) AS leaf_total, count(*) FILTER (is_parent) AS parent_lines
FROM marked GROUP BY reg_ans, ano, trimestre
"""

_LATEST_BALANCE_CTES = f"""{LEDGER_CTES},
standing AS (
    SELECT reg_ans, ano, trimestre, cd_conta_contabil, file_path, valor, {lenient_amount("vl_saldo_inicial")} AS opening
    FROM lines WHERE reg_ans <> '' AND cd_conta_contabil <> ''
    QUALIFY row_number() OVER (
        PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil
        ORDER BY landed_at DESC, file_path DESC, valor DESC, opening DESC NULLS LAST
    ) = 1
)"""

BALANCE_BREAKS = f"""
WITH {_LATEST_BALANCE_CTES}
SELECT reg_ans, ano, now.trimestre, cd_conta_contabil, now.file_path, earlier.valor AS previous_closing, now.opening,
    now.opening::DECIMAL(38, 5) - earlier.valor AS difference
FROM standing now JOIN standing earlier USING (reg_ans, ano, cd_conta_contabil)
WHERE earlier.trimestre = now.trimestre - 1 AND abs(difference) > 1
"""

ACCOUNT_ROLLUP_MISMATCHES = f"""
WITH {_LATEST_BALANCE_CTES},
children AS (
    SELECT reg_ans, ano, trimestre, parent.cd_conta_contabil, parent.valor AS balance, child.valor
    FROM standing parent JOIN standing child USING (reg_ans, ano, trimestre)
    WHERE starts_with(child.cd_conta_contabil, parent.cd_conta_contabil)
        AND child.cd_conta_contabil <> parent.cd_conta_contabil
    QUALIFY rank() OVER (
        PARTITION BY reg_ans, ano, trimestre, parent.cd_conta_contabil ORDER BY length(child.cd_conta_contabil)
    ) = 1
)
SELECT * EXCLUDE (valor), sum(valor) AS children_total, balance - sum(valor) AS difference
FROM children GROUP BY reg_ans, ano, trimestre, cd_conta_contabil, balance HAVING abs(difference) > 1
"""

LOSS_RATIOS = f"""
WITH {_LATEST_BALANCE_CTES},
highest AS (
    SELECT reg_ans, ano, trimestre, cd_conta_contabil[1] AS side, sum(valor) AS valor
    FROM standing WHERE cd_conta_contabil LIKE '41%' OR cd_conta_contabil LIKE '3%'
    GROUP BY reg_ans, ano, trimestre, side, length(cd_conta_contabil)
    QUALIFY rank() OVER (PARTITION BY reg_ans, ano, trimestre, side ORDER BY length(cd_conta_contabil)) = 1
)
SELECT reg_ans, ano, trimestre, spent.valor AS claims, earned.valor AS revenue,
    CASE WHEN earned.valor > 0 THEN spent.valor::DOUBLE / earned.valor END AS loss_ratio
FROM (SELECT * FROM highest WHERE side = '4') spent
FULL JOIN (SELECT * FROM highest WHERE side = '3') earned USING (reg_ans, ano, trimestre)
"""
