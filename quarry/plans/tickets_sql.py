"""DuckDB statements that state what the ticket reports return, over a view named
``ticket_export``. Repair is stated with plain per-file windows (running separator
counts and a window per segment), independently of the chunked scan the jobs use."""

from __future__ import annotations

_JAVA_WS = " || ".join(f"chr({i})" for i in range(33))


def _jtrim(x: str) -> str:
    return f"trim({x}, {_JAVA_WS})"


def _clean_field(i: int) -> str:
    f = f"f[{i + 1}]"
    if i in (1, 17, 18):
        body = f"regexp_replace({f}, '[^0-9]', '', 'g')"
    elif i == 4:
        body = f"lower({_jtrim(f)})"
    else:
        body = _jtrim(f)
    return f"CASE WHEN {f} = '' THEN '--' ELSE {body} END"


def _typed_field(i: int, name: str) -> str:
    f = f"f[{i + 1}]"
    if i in (1, 17, 18):
        body = f"regexp_replace({f}, '[^0-9]', '', 'g')"
    elif i == 4:
        body = f"lower({_jtrim(f)})"
    else:
        body = _jtrim(f)
    return f"nullif({body}, '') AS {name}"


def _split(x: str) -> str:
    folded = rf"regexp_replace(strip_accents({x}), '[^\x00-\x7F]', '', 'g')"
    return f"string_split_regex(upper({folded}), '[\";]')"


_NAMES = ["protocolo", "cpf", "nome", "nome_social", "email", "assunto", "canal", "categoria",
          "subcategoria", "situacao", "abertura", "encerramento", "atendente", "equipe", "cidade",
          "uf", "descricao", "telefone", "telefone2", "prioridade", "sla_horas", "produto",
          "pedido", "origem_uf", "nota", "comentario", "sistema", "codigo_encerramento"]

_VALUE = " || ';' || ".join(f"({_clean_field(i)})" for i in range(28))

TICKET_EXPORT_CLEAN_SQL = f"""WITH s AS (
  SELECT file_name, line_no, {_split('line')} AS f
  FROM ticket_export WHERE NOT contains(line, 'protocolo')
)
SELECT file_name, line_no, {_VALUE} AS value FROM s WHERE len(f) >= 28"""

TICKET_LINE_AUDIT_SQL = """SELECT file_name, line_no,
       CAST(length(line) - length(replace(line, '"', '')) + 1 AS INTEGER) AS n_fields,
       length(line) - length(replace(line, '"', '')) + 1 >= 28 AS complete,
       contains(line, 'protocolo') AS is_header
FROM ticket_export"""

_GROUPS = """l AS (
  SELECT file_name, line_no, line, length(line) - length(replace(line, '"', '')) AS n
  FROM ticket_export WHERE NOT contains(line, 'protocolo')
), w AS (
  SELECT *, coalesce(sum(CASE WHEN n >= 27 THEN 1 ELSE 0 END) OVER (PARTITION BY file_name
             ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM l
), x AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY file_name, seg
             ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM w
), g AS (
  SELECT *, CASE WHEN n >= 27 THEN ceil(s / 27) ELSE floor(s / 27) END AS grp FROM x
), r AS (
  SELECT file_name, min(line_no) AS line_no, CAST(count(*) AS INTEGER) AS n_lines,
         string_agg(line, '' ORDER BY line_no) AS value, CAST(sum(n) AS INTEGER) AS n_separators,
         max(n >= 27) OR sum(n) = 27 AS is_record
  FROM g GROUP BY file_name, seg, grp
)"""

TICKET_EXPORT_REPAIR_SQL = f"""WITH {_GROUPS}
SELECT file_name, line_no, n_lines, value FROM r WHERE is_record"""

TICKET_REPAIR_REJECTS_SQL = f"""WITH {_GROUPS}
SELECT file_name, line_no, n_lines, value, n_separators FROM r WHERE NOT is_record"""

_CLEANED = f"""WITH {_GROUPS}, s AS (
  SELECT file_name, line_no, {_split('value')} AS f FROM r WHERE is_record
), c AS (
  SELECT file_name, line_no, {_VALUE} AS value FROM s WHERE len(f) >= 28
)"""

TICKET_REPAIR_THEN_CLEAN_SQL = f"{_CLEANED} SELECT file_name, line_no, value FROM c"

TICKET_COUNTS_BY_EMAIL_SQL = f"""{_CLEANED}, e AS (
  SELECT string_split(value, ';')[5] AS email, string_split(value, ';')[1] AS protocolo FROM c
)
SELECT email, count(DISTINCT protocolo) AS n_tickets, count(*) AS n_records
FROM e WHERE email NOT IN ('--', '') GROUP BY email"""

TICKET_RECORDS_SQL = f"""WITH {_GROUPS}, s AS (
  SELECT file_name, line_no, {_split('value')} AS f FROM r WHERE is_record
)
SELECT file_name, line_no, {", ".join(_typed_field(i, n) for i, n in enumerate(_NAMES))}
FROM s WHERE len(f) >= 28"""

TICKET_REPAIR_STATS_SQL = f"""WITH {_GROUPS}
SELECT file_name, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       count(*) FILTER (WHERE is_record AND n_lines = 1) AS n_whole,
       count(*) FILTER (WHERE is_record AND n_lines > 1) AS n_repaired,
       count(*) FILTER (WHERE NOT is_record) AS n_rejected,
       count(*) FILTER (WHERE is_record AND len({_split('value')}) < 28) AS n_short
FROM r GROUP BY file_name"""
