"""DuckDB reference SQL for the queries in ``analytics``."""

from quarterbook.queries.fragments_sql import growth, rounded_quotient

_SERIES_CTE = "series AS (SELECT *, ano * 4 + trimestre - 1 AS t FROM stored_expenses)"

_ABOVE_MEAN_CTES = f"""{_SERIES_CTE},
recent AS (
    SELECT *,
        valor_despesas::DECIMAL(38, 5) * count(*) OVER () > sum(valor_despesas) OVER () AS over_pooled,
        valor_despesas::DECIMAL(38, 5) * count(*) OVER own > sum(valor_despesas) OVER own AS over_own
    FROM series WHERE t IN (SELECT DISTINCT t FROM series ORDER BY t DESC LIMIT 3)
    WINDOW own AS (PARTITION BY t)
),
counted AS (
    SELECT cnpj, arg_max(razao_social, t) AS razao_social, count(*)::INT AS quarters_filed,
        count_if(over_pooled)::INT AS above_pooled, count_if(over_own)::INT AS above_own_quarter
    FROM recent GROUP BY cnpj
)"""

TOP_GROWTH = f"""
WITH {_SERIES_CTE},
grown AS (
    SELECT cnpj, z.razao_social, a.valor_despesas AS valor_inicial, z.valor_despesas AS valor_final,
        {growth("a.valor_despesas", "z.valor_despesas")} AS crescimento_percentual
    FROM series a JOIN series z USING (cnpj)
    WHERE a.t = (SELECT min(t) FROM series) AND z.t = (SELECT max(t) FROM series) AND a.valor_despesas > 0
)
SELECT *, (row_number() OVER (ORDER BY crescimento_percentual DESC, cnpj))::INT AS rank_no
FROM grown QUALIFY rank_no <= 5
"""

STATE_DISTRIBUTION = f"""
WITH states AS (SELECT uf, sum(total_despesas) AS total, count(*) AS operators FROM stored_summaries GROUP BY uf)
SELECT uf, total AS total_despesas_uf, {rounded_quotient("total", "operators")} AS media_por_operadora_uf,
    (row_number() OVER (ORDER BY total DESC, uf))::INT AS rank_no
FROM states WHERE uf IS NOT NULL QUALIFY rank_no <= 5
"""

ABOVE_AVERAGE_COUNT = f"""
WITH {_ABOVE_MEAN_CTES} SELECT count(*) AS operadoras_acima_media_2_de_3 FROM counted WHERE above_pooled >= 2
"""

ABOVE_QUARTER_AVERAGE = f"""
WITH {_ABOVE_MEAN_CTES} SELECT * FROM counted WHERE above_pooled >= 2 OR above_own_quarter >= 2
"""

STATISTICS_SUMMARY = """
WITH spenders AS (
    SELECT cnpj, coalesce(o.razao_social, e.razao_social) AS known_as, sum(valor_despesas) AS spent
    FROM stored_expenses e LEFT JOIN stored_operators o USING (cnpj)
    GROUP BY ALL ORDER BY spent DESC, cnpj, known_as LIMIT 5
)
SELECT coalesce(sum(valor_despesas), 0)::DOUBLE AS total_despesas,
    coalesce(avg(valor_despesas), 0)::DOUBLE AS media_despesas,
    coalesce((
        SELECT list(
            {'cnpj': cnpj, 'razao_social': known_as, 'total_despesas': spent::DOUBLE}
            ORDER BY spent DESC, cnpj, known_as
        ) FROM spenders
    ), []) AS top_operadoras
FROM stored_expenses
"""

OPERATOR_RANKING = f"""
WITH {_SERIES_CTE},
totals AS (
    SELECT cnpj, coalesce(any_value(o.razao_social), arg_max(e.razao_social, t)) AS razao_social,
        sum(valor_despesas) AS total_despesas, count(*) AS quarter_count
    FROM series e LEFT JOIN stored_operators o USING (cnpj) GROUP BY cnpj
)
SELECT *, row_number() OVER ranked AS rank_no,
    total_despesas::DOUBLE / sum(total_despesas) OVER () AS share,
    (sum(total_despesas) OVER ranked)::DOUBLE / sum(total_despesas) OVER () AS cumulative_share
FROM totals WINDOW ranked AS (ORDER BY total_despesas DESC, cnpj)
"""

QUARTERLY_MARKET_TOTALS = f"""
WITH {_SERIES_CTE}, spans AS (SELECT cnpj, min(t) AS first_t, max(t) AS last_t FROM series GROUP BY cnpj)
SELECT ano, trimestre, count(*) AS operator_count, sum(valor_despesas) AS total_despesas,
    avg(valor_despesas) AS media_despesas, count(*) FILTER (t = first_t) AS entering,
    count(*) FILTER (t = last_t) AS leaving
FROM series JOIN spans USING (cnpj) GROUP BY ano, trimestre
"""

STATE_CATEGORY_CUBE = """
WITH placed AS (
    SELECT cnpj, uf, modalidade, trimestre || 'T' || ano AS quarter_label, valor_despesas
    FROM stored_expenses LEFT JOIN stored_operators USING (cnpj)
)
SELECT uf, modalidade, quarter_label, grouping(uf) = 1 AS all_states,
    grouping(modalidade) = 1 AS all_categories, grouping(quarter_label) = 1 AS all_quarters,
    sum(valor_despesas) AS total_despesas, count(DISTINCT cnpj) AS operator_count,
    sum(valor_despesas)::DOUBLE / count(DISTINCT cnpj) AS media_por_operadora
FROM placed GROUP BY CUBE (uf, modalidade, quarter_label) HAVING count(*) > 0
"""

STATE_MARKET_LEADERS = """
WITH shares AS (
    SELECT uf, ano, trimestre, (row_number() OVER (market ORDER BY valor_despesas DESC, cnpj))::INT AS rank_no,
        cnpj, o.razao_social, valor_despesas, valor_despesas::DOUBLE / sum(valor_despesas) OVER market AS share
    FROM stored_expenses JOIN stored_operators o USING (cnpj) WHERE uf IS NOT NULL
    WINDOW market AS (PARTITION BY uf, ano, trimestre)
)
SELECT *, sum(share * share) OVER whole AS concentration, count(*) OVER whole AS operator_count
FROM shares WINDOW whole AS (PARTITION BY uf, ano, trimestre) QUALIFY rank_no <= 5
"""

OPERATOR_GROWTH_SERIES = f"""
WITH {_SERIES_CTE},
paired AS (
    SELECT e.cnpj, e.ano, e.trimestre, e.valor_despesas,
        max(p.valor_despesas) FILTER (p.t = e.t - 1) AS quarter_before,
        max(p.valor_despesas) FILTER (p.t = e.t - 4) AS year_before,
        sum(p.valor_despesas) FILTER (p.t > e.t - 4) AS trailing_total,
        (count(*) FILTER (p.t > e.t - 4))::INT AS trailing_quarters
    FROM series e JOIN series p ON p.cnpj = e.cnpj AND p.t BETWEEN e.t - 4 AND e.t
    GROUP BY ALL
)
SELECT cnpj, ano, trimestre, valor_despesas, {growth("quarter_before", "valor_despesas")} AS quarter_growth,
    {growth("year_before", "valor_despesas")} AS year_growth, trailing_total, trailing_quarters
FROM paired
"""

OWN_SPAN_GROWTH = f"""
WITH {_SERIES_CTE}
SELECT cnpj, z.razao_social, a.trimestre || 'T' || a.ano AS first_period,
    z.trimestre || 'T' || z.ano AS last_period, a.valor_despesas AS valor_inicial,
    z.valor_despesas AS valor_final, z.t - a.t AS quarters_between,
    {growth("a.valor_despesas", "z.valor_despesas")} AS crescimento_percentual,
    pow(z.valor_despesas::DOUBLE / a.valor_despesas, 1 / (z.t - a.t)) AS quarterly_factor
FROM (SELECT * FROM series QUALIFY t = min(t) OVER (PARTITION BY cnpj)) a
JOIN (SELECT * FROM series QUALIFY t = max(t) OVER (PARTITION BY cnpj)) z USING (cnpj)
WHERE z.t > a.t
"""

FILING_GAPS = f"""
WITH {_SERIES_CTE},
due AS (SELECT cnpj, unnest(generate_series(min(t), (SELECT max(t) FROM series)))::INT AS t FROM series GROUP BY cnpj),
missed AS (
    SELECT cnpj, t, t - row_number() OVER (PARTITION BY cnpj ORDER BY t) AS run
    FROM due ANTI JOIN series USING (cnpj, t)
)
SELECT cnpj, min(t) // 4 AS from_ano, min(t) % 4 + 1 AS from_trimestre, max(t) // 4 AS to_ano,
    max(t) % 4 + 1 AS to_trimestre, count(*)::INT AS missing_quarters,
    max(t) = (SELECT max(t) FROM series) AS ongoing
FROM missed GROUP BY cnpj, run
"""

EXPENSE_OUTLIERS = """
WITH centred AS (
    SELECT *, median(valor_despesas::DECIMAL(30, 8)) OVER (PARTITION BY cnpj) AS centre
    FROM stored_expenses QUALIFY count(*) OVER (PARTITION BY cnpj) >= 6
),
measured AS (SELECT *, median(abs(valor_despesas - centre)) OVER (PARTITION BY cnpj) AS spread FROM centred)
SELECT cnpj, ano, trimestre, valor_despesas, centre::DOUBLE AS median_amount,
    spread::DOUBLE AS median_deviation, if(valor_despesas > centre, 'high', 'low') AS direction
FROM measured WHERE abs(valor_despesas - centre) > 5 * spread
"""

EXPENSE_TRENDS = f"""
WITH {_SERIES_CTE}
SELECT cnpj, count(*)::INT AS quarter_count, exp(regr_slope(ln(valor_despesas), t)) AS quarterly_factor,
    exp(regr_intercept(ln(valor_despesas), t - (SELECT max(t) + 1 FROM series))) AS projected_amount
FROM series GROUP BY cnpj HAVING count(*) >= 4
"""
