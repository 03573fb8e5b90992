"""DuckDB SQL fragments shared by the ``_sql`` modules. Each function returns a SQL expression."""

_WHITE_SPACE = r"[\t-\r \x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def trim_to_null(expr: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({expr}, ' '), '')"


def digits(expr: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def lenient_amount(expr: str) -> str:
    """Parse an amount with a decimal comma or point, returning null if invalid."""
    return _try_cast_decimal(_normalize_decimal_separator(strip_whitespace(expr)))


def workbook_amount(expr: str) -> str:
    """Parse an amount with dots always treated as thousands separators, returning null if invalid."""
    return _try_cast_decimal(
        f"replace(replace({strip_whitespace(expr)}, '.', ''), ',', '.')"
    )


def strict_amount(expr: str) -> str:
    """Parse an amount containing only digits, dots, commas and minus signs, returning null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9.,-]+') THEN {_try_cast_decimal(_normalize_decimal_separator(expr))} END"


def date(expr: str) -> str:
    """Parse a ``YYYY-MM-DD`` or ``DD/MM/YYYY`` date, returning null if invalid."""
    return f"""CASE
        WHEN {expr} LIKE '0000-%' OR {expr} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN try_strptime({expr}, '%d/%m/%Y')
    END::DATE"""


def verdict(tax_id: str) -> str:
    """Return the validation status of a tax ID (CNPJ) that is already normalized to digits."""

    def check_digit_matches(num_digits: int) -> str:
        terms = (
            f"(ascii({tax_id}[{num_digits - offset}]) - 48) * {2 + offset % 8}"
            for offset in range(num_digits)
        )
        remainder = f"({' + '.join(terms)}) % 11"
        return f"ascii({tax_id}[{num_digits + 1}]) - 48 = if({remainder} < 2, 0, 11 - {remainder})"

    return f"""CASE
        WHEN {tax_id} = '' THEN 'missing'
        WHEN length({tax_id}) <> 14 THEN 'length'
        WHEN {tax_id} = repeat({tax_id}[1], 14) THEN 'all_equal'
        WHEN {check_digit_matches(12)} AND {check_digit_matches(13)} THEN 'valid'
        ELSE 'check_digit'
    END"""


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide and round half away from zero to two decimal places, using integer arithmetic for an exact result."""
    numerator, denominator = (
        f"(({value})::DECIMAL(30, 5) * 100000)::HUGEINT"
        for value in (dividend, divisor)
    )
    hundredths = f"sign({numerator}) * ((abs({numerator}) * 200 + {denominator}) // (2 * {denominator}))"
    return f"(({hundredths})::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2)"


def growth(previous: str, current: str) -> str:
    """Compute the percentage change, rounded to two decimal places."""
    return rounded_quotient(f"({current}::DECIMAL(24, 5) - {previous}) * 100", previous)


def _normalize_decimal_separator(expr: str) -> str:
    return f"if(contains({expr}, ','), replace(replace({expr}, '.', ''), ',', '.'), {expr})"


def _try_cast_decimal(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DECIMAL(18, 5)) END"


# The quarter tag (e.g. 1T2024) extracted from ``file_path``, or null if there is none.
PATH_TAG = """list_filter(
    list_transform(string_split(file_path, '/'), lambda part: regexp_extract(part, '[1-4][Tt][0-9]{4}')),
    lambda found: found <> ''
)[-1]"""

# CTEs for all typed ledger lines, the lines with a period, the claims lines and the claims totals.
LEDGER_CTES = f"""
tagged AS (SELECT *, {PATH_TAG} AS tag FROM ledger_lines),
all_lines AS (
    SELECT file_path, landed_at, data_contabil, cd_conta_contabil, descricao, vl_saldo_inicial,
        tag[3:6]::INT AS ano, tag[1]::INT AS trimestre, {strip_whitespace("reg_ans")} AS reg_ans,
        {lenient_amount("vl_saldo_final")} AS parsed, coalesce(parsed, 0) AS valor,
        coalesce(
            lower(descricao) LIKE '%despesa%' AND regexp_matches(lower(descricao), 'evento|sinistro'), false
        ) AS is_claim
    FROM tagged
),
lines AS (SELECT * FROM all_lines WHERE ano IS NOT NULL),
claims AS (SELECT * FROM lines WHERE is_claim),
totals AS (
    SELECT reg_ans, ano, trimestre, sum(valor) AS valor_despesas, count(*) AS line_count,
        count(*) - count(parsed) AS unparsed_count
    FROM claims GROUP BY reg_ans, ano, trimestre
)"""
