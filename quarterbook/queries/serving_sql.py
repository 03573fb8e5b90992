"""DuckDB SQL equivalents of the ``serving`` queries."""

from quarterbook.queries.fragments_sql import digits

OPERATOR_DIRECTORY = """
SELECT cnpj, razao_social, modalidade, uf, row_number() OVER (ORDER BY razao_social, cnpj) AS row_no,
    (row_no + 9) // 10 AS page_no, (count(*) OVER () + 9) // 10 AS total_pages
FROM stored_operators
"""

OPERATOR_PAGES = f"""
WITH listed AS (SELECT * EXCLUDE (page_no, total_pages) FROM ({OPERATOR_DIRECTORY})),
asked AS (
    SELECT request_id, coalesce(page_no, 1) AS page, coalesce(page_size, 10) AS size,
        page >= 1 AND size BETWEEN 1 AND 100 AS ok
    FROM api_requests WHERE route = 'list'
),
filled AS (
    SELECT page, size, list(
        {{'cnpj': cnpj, 'razao_social': razao_social, 'modalidade': modalidade, 'uf': uf}} ORDER BY row_no
    ) AS found
    FROM (SELECT DISTINCT page, size FROM asked WHERE ok)
    JOIN listed ON row_no > (page - 1)::BIGINT * size AND row_no <= page::BIGINT * size
    GROUP BY page, size
)
SELECT request_id, if(ok, 200, 422) AS status, page AS page_no, size AS page_size,
    if(ok, (SELECT count(*) FROM listed), NULL) AS total,
    if(ok, ((SELECT count(*) FROM listed) + size - 1) // size, NULL) AS total_pages,
    if(ok, coalesce(found, []), NULL) AS entries
FROM asked LEFT JOIN filled USING (page, size)
"""

OPERATOR_DETAILS = f"""
SELECT request_id, if(o.cnpj IS NULL, 404, 200) AS status, o.*
FROM api_requests r LEFT JOIN stored_operators o ON o.cnpj = {digits("r.cnpj")}
WHERE route = 'detail'
"""

EXPENSE_HISTORIES = f"""
WITH asked AS (SELECT request_id, nullif({digits("cnpj")}, '') AS cnpj FROM api_requests WHERE route = 'history'),
series AS (
    SELECT cnpj, list(
        {{'ano': ano, 'trimestre': trimestre, 'valor_despesas': valor_despesas::DOUBLE}} ORDER BY ano, trimestre
    ) AS found
    FROM stored_expenses GROUP BY cnpj
)
SELECT request_id, if(cnpj IS NULL, 400, 200) AS status, cnpj,
    if(cnpj IS NULL, NULL, coalesce(found, [])) AS history
FROM asked LEFT JOIN series USING (cnpj)
"""
