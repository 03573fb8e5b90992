"""DuckDB SQL equivalents of the ``files`` queries that do not parse file contents."""

from quarterbook.queries.fragments_sql import PATH_TAG

_STATEMENTS_CTE = rf"""
statements AS (
    SELECT *, tag[3:6]::INT AS ano, tag[1]::INT AS trimestre FROM (SELECT *, {PATH_TAG} AS tag FROM ledger_files)
    WHERE tag IS NOT NULL AND regexp_matches(lower(file_path), '\.(csv|txt|xlsx)$')
)"""

FILE_CATALOG = f"""
WITH {_STATEMENTS_CTE}
SELECT file_path, if(lower(file_path) LIKE '%.xlsx', 'workbook', 'delimited') AS file_format, ano, trimestre,
    octet_length(file_bytes) AS size_bytes, dense_rank() OVER (ORDER BY ano DESC, trimestre DESC) <= 3 AS is_latest
FROM statements
"""

COPIED_STATEMENT_FILES = f"""
WITH {_STATEMENTS_CTE}
SELECT file_path, ano, trimestre, sha256(file_bytes) AS sha256, first(file_path) OVER alike AS original_path,
    upper(tag) = first(upper(tag)) OVER alike AS same_period
FROM statements WHERE octet_length(file_bytes) > 0
WINDOW alike AS (PARTITION BY file_bytes ORDER BY landed_at, file_path) QUALIFY file_path <> original_path
"""
