"""DuckDB SQL equivalents of the ``registry`` queries."""

from quarterbook.queries.fragments_sql import (
    date,
    digits,
    strip_whitespace,
    trim_to_null,
    verdict,
)

_COMPANIES_CTE = f"""
companies AS (
    SELECT row_seq, {digits("cnpj")} AS cnpj, {trim_to_null("registro_operadora")} AS registro_operadora,
        {trim_to_null("razao_social")} AS razao_social, {trim_to_null("modalidade")} AS modalidade,
        {trim_to_null("uf")} AS uf, {date("data_registro_ans")} AS registered
    FROM registry_rows WHERE length({digits("cnpj")}) = 14
)"""

TAX_ID_CHECK = f"""
SELECT *, {verdict("digits")} AS verdict
FROM (SELECT row_seq, coalesce({digits("cnpj")}, '') AS digits FROM registry_rows)
"""

REGISTRY_CONFLICTS = f"""
WITH {_COMPANIES_CTE}
SELECT cnpj, count(*) AS row_count, count(DISTINCT registro_operadora) AS id_count,
    count(DISTINCT razao_social) AS name_count, count(DISTINCT uf) AS state_count,
    first(row_seq ORDER BY registered DESC NULLS FIRST, row_seq DESC) AS enrich_row_seq,
    first(row_seq ORDER BY registered DESC NULLS LAST, row_seq DESC) FILTER (razao_social IS NOT NULL)
        AS warehouse_row_seq,
    enrich_row_seq IS DISTINCT FROM warehouse_row_seq AS picks_differ
FROM companies GROUP BY cnpj HAVING count(*) > 1
"""

REGISTRY_HISTORY = f"""
WITH {_COMPANIES_CTE},
versions AS (
    SELECT * FROM companies WHERE registered IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY cnpj, registered)
)
SELECT cnpj, registered AS valid_from, lead(registered) OVER by_date AS valid_to,
    (row_number() OVER by_date)::INT AS version_no, registro_operadora, razao_social, modalidade,
    upper(uf) AS uf
FROM versions WINDOW by_date AS (PARTITION BY cnpj ORDER BY registered)
"""

ENRICH_AS_OF_QUARTER = f"""
WITH expenses AS (SELECT *, last_day(make_date(ano, trimestre * 3, 1)) AS closed FROM stored_expenses)
SELECT e.cnpj, ano, trimestre, valor_despesas, valid_from, registro_operadora, modalidade, uf
FROM expenses e LEFT JOIN ({REGISTRY_HISTORY}) h
    ON h.cnpj = e.cnpj AND valid_from <= closed AND coalesce(valid_to > closed, true)
"""

OPERATOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE {_COMPANIES_CTE},
holders AS (
    SELECT DISTINCT cnpj, {strip_whitespace("registro_operadora")} AS id FROM companies WHERE cnpj <> repeat(cnpj[1], 14)
),
links AS (SELECT DISTINCT a.cnpj AS here, b.cnpj AS there FROM holders a JOIN holders b USING (id) WHERE id <> ''),
reach(cnpj, other) AS (
    SELECT cnpj, cnpj FROM holders UNION SELECT cnpj, there FROM reach JOIN links ON here = other
)
SELECT cnpj, min(other) AS group_cnpj, count(*) AS group_size FROM reach GROUP BY cnpj
"""

STALE_SUMMARIES = """
WITH bearers AS (
    SELECT razao_social, cnpj FROM stored_operators UNION SELECT razao_social, cnpj FROM stored_expenses
),
traced AS (
    SELECT razao_social, uf, total_despesas, count(cnpj) AS candidate_count,
        if(count(cnpj) = 1, min(cnpj), NULL) AS cnpj
    FROM stored_summaries ANTI JOIN stored_operators USING (razao_social, uf)
    LEFT JOIN bearers USING (razao_social)
    GROUP BY razao_social, uf, total_despesas
)
SELECT t.*, o.razao_social AS current_name, o.uf AS current_uf
FROM traced t LEFT JOIN stored_operators o USING (cnpj)
"""

# DuckDB's levenshtein counts bytes, so each pair of names is first mapped to single-byte characters.
ORPHAN_NAME_MATCHES = f"""
WITH filed AS (
    SELECT coalesce({digits("cnpj")}, '') AS cnpj, {trim_to_null("razao_social")} AS razao_social FROM staged_expenses
),
orphans AS (
    SELECT cnpj, razao_social, count(*) AS row_count FROM filed ANTI JOIN stored_operators USING (cnpj)
    WHERE razao_social IS NOT NULL GROUP BY cnpj, razao_social
),
pairs AS (
    SELECT f.razao_social, o.cnpj AS matched_cnpj, o.razao_social AS matched_name,
        lower(f.razao_social) AS a, lower(o.razao_social) AS b
    FROM (SELECT DISTINCT razao_social FROM orphans) f JOIN stored_operators o
        ON abs(length(lower(f.razao_social)) - length(lower(o.razao_social))) <= 2
    WHERE levenshtein(a, b) <= 8
),
measured AS (
    SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
    FROM pairs
),
nearest AS (
    SELECT razao_social, matched_cnpj, matched_name, distance FROM measured WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY razao_social ORDER BY distance, matched_cnpj) = 1
)
SELECT * FROM orphans LEFT JOIN nearest USING (razao_social)
"""
