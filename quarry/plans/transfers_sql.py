"""DuckDB statements that state what the transfer reports return.

They run over a view named ``transfers`` and serve as an independent statement of each
report's result in the tests. The field rule uses DuckDB's ``strip_accents`` for the
accent folding, so agreement also checks the generated translation table.
"""

from __future__ import annotations


def _norm(col: str) -> str:
    folded = rf"regexp_replace(strip_accents(coalesce({col}, '--')), '[^\x00-\x7F]', '', 'g')"
    printable = rf"regexp_replace({folded}, '[^\x20-\x7E]', '', 'g')"
    return f"trim(upper(regexp_replace({printable}, ' {{2,}}', '', 'g')))"


def _period(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}(0[1-9]|1[0-2])') "
            f"AND substr({col}, 1, 4) <> '0000' "
            f"THEN make_date(CAST(substr({col}, 1, 4) AS INTEGER), "
            f"CAST(substr({col}, 5, 2) AS INTEGER), 1) END")


def _amount(col: str, thousands: bool = False) -> str:
    text = (f"CASE WHEN contains({col}, ',') THEN replace({col}, '.', '') ELSE {col} END"
            if thousands else col)
    pointed = f"replace({text}, ',', '.')"
    return (rf"CASE WHEN regexp_full_match({pointed}, '-?[0-9]+(\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({pointed} AS DECIMAL(18,2)) END")


def _grouped(x: str) -> str:
    return f"rtrim(rtrim(format('{{:,.3f}}', CAST({x} AS DOUBLE)), '0'), '.')"


def _grouped_ratio(total: str, n: str) -> str:
    """``#,##0.###`` of the exact ratio total / n, rounded half-even in integer arithmetic."""
    num = f"(CAST(round({total} * 100) AS HUGEINT) * 10)"
    a = f"abs({num})"
    q = f"({a} // {n})"
    r = f"({a} % {n})"
    milli = f"({q} + CASE WHEN 2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    frac = f"CAST({milli} % 1000 AS INTEGER)"
    text = (f"format('{{:,}}', CAST({milli} // 1000 AS BIGINT)) || CASE WHEN {frac} = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 3, '0'), '0') END")
    return (f"CASE WHEN {n} > 0 AND {total} IS NOT NULL THEN "
            f"(CASE WHEN {num} < 0 AND {milli} > 0 THEN '-' ELSE '' END) || {text} END")


_FIELDS = ["ano_mes", "uf", "codigo_siafi_municipio", "nome_municipio", "nome_funcao",
           "nome_programa", "nome_acao", "linguagem_cidada", "tipo_transferencia",
           "valor_transferido"]


def _clean_cte(thousands: bool = False) -> str:
    fields = ",\n       ".join(f"{_norm(c)} AS {c}" for c in _FIELDS)
    return f"""n AS (
  SELECT source_file,
       {fields}
  FROM transfers
), c AS (
  SELECT *, {_period('ano_mes')} AS periodo,
         {_amount('valor_transferido', thousands)} AS valor
  FROM n
)"""


def _monthly_cte(thousands: bool = False) -> str:
    return f"""WITH {_clean_cte(thousands)}, m AS (
  SELECT uf AS state, CAST(year(periodo) AS INTEGER) AS year,
         CAST(month(periodo) AS INTEGER) AS month,
         sum(valor) AS total_exact, count(*) AS n_rows
  FROM c GROUP BY 1, 2, 3
)"""


_YEARLY = """, y AS (
  SELECT state, year, sum(total_exact) AS total_exact, count(total_exact) AS n_totals,
         count(*) AS n_months
  FROM m GROUP BY 1, 2
)"""

TRANSFERS_CLEAN_SQL = f"""WITH {_clean_cte()}
SELECT source_file, {", ".join(_FIELDS)}, periodo,
       CAST(year(periodo) AS INTEGER) AS ano, CAST(month(periodo) AS INTEGER) AS mes, valor
FROM c"""

TRANSFERS_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM transfers"

TRANSFERS_INVALID_ROWS_SQL = f"""WITH {_clean_cte()}, r AS (
  SELECT t.*, {_period(_norm('t.ano_mes'))} IS NULL AS bad_period,
         {_amount(_norm('t.valor_transferido'))} IS NULL AS bad_amount
  FROM transfers t
)
SELECT source_file, {", ".join(_FIELDS)},
       CASE WHEN bad_period AND bad_amount THEN 'period,amount'
            WHEN bad_period THEN 'period' ELSE 'amount' END AS reason
FROM r WHERE bad_period OR bad_amount"""

TRANSFERS_MONTHLY_TOTALS_SQL = f"""{_monthly_cte()}
SELECT state, year, month, CAST(total_exact AS DOUBLE) AS total, n_rows FROM m"""

TRANSFERS_MONTHLY_TOTALS_THOUSANDS_SQL = f"""{_monthly_cte(thousands=True)}
SELECT state, year, month, CAST(total_exact AS DOUBLE) AS total, n_rows FROM m"""

TRANSFERS_MONTHLY_TOTALS_BY_MUNICIPALITY_SQL = f"""WITH {_clean_cte()}
SELECT uf AS state, codigo_siafi_municipio AS municipality_code,
       CAST(year(periodo) AS INTEGER) AS year, CAST(month(periodo) AS INTEGER) AS month,
       CAST(sum(valor) AS DOUBLE) AS total, count(*) AS n_rows
FROM c GROUP BY 1, 2, 3, 4"""

TRANSFERS_RJ_MONTHLY_REPORT_SQL = f"""{_monthly_cte()}
SELECT state, year, month, CAST(total_exact AS DOUBLE) AS total, n_rows,
       {_grouped('total_exact')} AS total_text
FROM m WHERE state = 'RJ'
ORDER BY year NULLS FIRST, month NULLS FIRST"""

TRANSFERS_YEARLY_SUMMARY_SQL = f"""{_monthly_cte()}{_YEARLY}
SELECT state, year, CAST(total_exact AS DOUBLE) AS total,
       CAST(total_exact AS DOUBLE) / nullif(n_totals, 0) AS mean, n_months
FROM y"""

TRANSFERS_TOP_STATE_YEARS_SQL = f"""{_monthly_cte()}{_YEARLY}
SELECT state, year, CAST(total_exact AS DOUBLE) AS total,
       {_grouped_ratio('total_exact', 'n_totals')} AS mean_text,
       n_months, {_grouped('total_exact')} AS total_text
FROM y
ORDER BY total_exact DESC NULLS LAST, state ASC, year ASC NULLS FIRST
LIMIT 10"""

TRANSFERS_YEARLY_TOTALS_BRL_SQL = f"""{_monthly_cte()}{_YEARLY}
SELECT state, year, CAST(total_exact AS DOUBLE) AS total,
       CASE WHEN total_exact IS NOT NULL THEN
         (CASE WHEN total_exact < 0 THEN '-' ELSE '' END) || 'R$ ' ||
         translate(format('{{:,.2f}}', abs(CAST(total_exact AS DOUBLE))), ',.', '.,')
       END AS total_brl
FROM y"""

TRANSFERS_TOP_MUNICIPALITIES_SQL = f"""WITH {_clean_cte()}, y AS (
  SELECT uf AS state, CAST(year(periodo) AS INTEGER) AS year,
         codigo_siafi_municipio AS municipality_code, sum(valor) AS total_exact
  FROM c GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY state, year
                               ORDER BY total_exact DESC NULLS LAST, municipality_code) AS rank
  FROM y
)
SELECT state, year, CAST(rank AS INTEGER) AS rank, municipality_code,
       CAST(total_exact AS DOUBLE) AS total
FROM r WHERE rank <= 10"""

TRANSFERS_FILE_AUDIT_SQL = f"""WITH {_clean_cte()}
SELECT source_file, count(*) AS n_rows, count(periodo) AS n_valid_period,
       count(valor) AS n_valid_amount,
       count(*) FILTER (WHERE periodo < {_period('substr(source_file, 1, 6)')}) AS n_late,
       CAST(sum(valor) AS DOUBLE) AS total
FROM c GROUP BY source_file"""

TRANSFERS_MUNICIPALITY_NAME_VARIANTS_SQL = f"""WITH {_clean_cte()}, p AS (
  SELECT uf AS state, codigo_siafi_municipio AS municipality_code, nome_municipio AS name,
         count(*) AS n
  FROM c GROUP BY 1, 2, 3
)
SELECT state, municipality_code, count(*) AS n_names, list_sort(list(name)) AS names,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM p GROUP BY 1, 2"""
