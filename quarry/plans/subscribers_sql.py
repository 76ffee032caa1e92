"""DuckDB statements that state what the subscriber reports return, over a view named
``subscriber_export``."""

from __future__ import annotations

_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def _f(i: int) -> str:
    return f"f[{i + 1}]"


def _long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _epoch_ok(x: str) -> str:
    return f"({x} = '' OR coalesce({_long(x)} BETWEEN {_MIN_MS} AND {_MAX_MS}, false))"


def _iso(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}Z') "
            f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%gZ') END)")


def _fill(x: str) -> str:
    return f"CASE WHEN {x} = '' THEN '--' ELSE {x} END"


def _epoch_text(x: str) -> str:
    return f"CASE WHEN {x} = '' THEN '--' ELSE strftime(epoch_ms({_long(x)} + 2), '%Y-%m-%d %H:%M:%S.%g') END"


_ID = "'[0-9]+[A-Za-z0-9_]+'"

_SPLIT = """s AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f
  FROM subscriber_export WHERE NOT contains(line, '_id')
)"""

_REASON = f"""k AS (
  SELECT *, CASE
    WHEN len(f) < 28 THEN 'fields'
    WHEN {_f(0)} <> '' AND nullif(regexp_extract({_f(0)}, {_ID}), '') IS NULL THEN 'id'
    WHEN NOT ({_epoch_ok(_f(2))} AND {_epoch_ok(_f(24))}) THEN 'epoch'
    WHEN length({_f(5)}) = 1 THEN 'phone'
    WHEN {_f(14)} <> '' AND {_f(14)} <> 'unknown' AND {_long(_f(14))} IS NULL THEN 'tax_id'
    WHEN {_f(27)} <> '' AND {_f(27)} <> 'info' AND {_iso(_f(27))} IS NULL THEN 'timestamp'
  END AS reason
  FROM s
)"""


def _kind(x: str) -> str:
    return f"CASE WHEN length({x}) BETWEEN 12 AND 14 THEN 'PJ' ELSE 'PF' END"


def _padded(x: str) -> str:
    return (f"CASE WHEN {_long(x)} IS NULL THEN NULL WHEN {_kind(x)} = 'PJ' "
            f"THEN printf('%014d', {_long(x)}) ELSE printf('%011d', {_long(x)}) END")


_OUT = [
    ("record_id", f"CASE WHEN {_f(0)} = '' THEN '--' ELSE regexp_extract({_f(0)}, {_ID}) END"),
    ("f1", _fill(_f(1))), ("ts2", _epoch_text(_f(2))), ("f3", _fill(_f(3))),
    ("simcards", f"CASE WHEN {_f(4)} = '' THEN '--' ELSE translate({_f(4)}, ',\"', '|') END"),
    ("area_code", f"CASE WHEN {_f(5)} = '' THEN '--' ELSE substr({_f(5)}, 1, 2) END"),
    ("phone", f"CASE WHEN {_f(5)} = '' THEN '--' ELSE substr({_f(5)}, 3) END"),
    *[(f"f{i}", _fill(_f(i))) for i in range(6, 14)],
    ("tax_kind", f"CASE WHEN {_f(14)} = '' THEN '--' ELSE {_kind(_f(14))} END"),
    ("tax_id", f"CASE WHEN {_f(14)} = '' OR {_f(14)} = 'unknown' THEN '--' ELSE {_padded(_f(14))} END"),
    *[(f"f{i}", _fill(_f(i))) for i in range(15, 24)],
    ("ts24", _epoch_text(_f(24))), ("f25", _fill(_f(25))), ("f26", _fill(_f(26))),
    ("ts27", f"CASE WHEN {_f(27)} = '' OR {_f(27)} = 'info' THEN '--' "
             f"ELSE substr({_f(27)}, 1, 10) || ' ' || substr({_f(27)}, 12, 12) END"),
]


def _value() -> str:
    parts = []
    for i, (name, expr) in enumerate(_OUT):
        parts.append(f"({expr})")
        if i < len(_OUT) - 1:
            parts.append("';'" if name in ("phone", "tax_kind", "tax_id") else "'; '")
    return " || ".join(parts)


_ACCEPTED = f"""WITH {_SPLIT}, {_REASON}, a AS (
  SELECT file_name, line_no, f, {_value()} AS value,
         {", ".join(f"{e} AS {n}" for n, e in _OUT if n in ("record_id", "area_code", "tax_kind", "tax_id"))}
  FROM k WHERE reason IS NULL
)"""

SUBSCRIBER_EXPORT_CLEAN_SQL = f"{_ACCEPTED} SELECT file_name, line_no, value FROM a"

SUBSCRIBER_EXPORT_REJECTS_SQL = f"""WITH {_SPLIT}, {_REASON}
SELECT file_name, line_no, line, reason FROM k WHERE reason IS NOT NULL"""

SUBSCRIBER_COUNTS_BY_AREA_SQL = f"""{_ACCEPTED}
SELECT area_code, tax_kind, count(*) AS n_lines,
       count(DISTINCT CASE WHEN record_id <> '--' THEN record_id END) AS n_records
FROM a GROUP BY 1, 2"""

SUBSCRIBER_COUNTS_BY_TAX_ID_SQL = f"""{_ACCEPTED}
SELECT tax_id, tax_kind, count(DISTINCT CASE WHEN record_id <> '--' THEN record_id END) AS n_records,
       count(*) AS n_lines
FROM a WHERE tax_id <> '--' GROUP BY 1, 2"""


def _sims(x: str) -> str:
    items = rf"list_transform(string_split(regexp_replace({x}, '[\[\]\"]', '', 'g'), ','), lambda y: trim(y))"
    return f"CASE WHEN coalesce({x}, '') <> '' THEN list_filter({items}, lambda y: y <> '') END"


SUBSCRIBER_SIMCARDS_SQL = f"""{_ACCEPTED}, e AS (
  SELECT unnest(list_distinct({_sims(_f(4))})) AS iccid, record_id FROM a WHERE record_id <> '--'
)
SELECT iccid, record_id, count(*) AS n_lines FROM e GROUP BY 1, 2"""


def _n(x: str) -> str:
    return f"nullif({x}, '')"


def _ts(x: str) -> str:
    ms = _long(_n(x))
    return f"CASE WHEN {ms} BETWEEN {_MIN_MS} AND {_MAX_MS} THEN epoch_ms({ms}) END"


_NAMES = ["_id", "status", "created_at", "plan", "simcards", "msisdn", "name", "email", "street",
          "number", "complement", "district", "city", "state", "cpf_cnpj", "zip", "carrier", "imsi",
          "imei", "device", "apn", "ip", "segment", "channel", "updated_at", "seller", "notes",
          "last_event"]


def _records_select() -> str:
    cols = ["file_name", "line_no",
            f"nullif(regexp_extract({_n(_f(0))}, {_ID}), '') AS record_id",
            f"{_n(_f(1))} AS status", f"{_ts(_f(2))} AS created_at", f"{_n(_f(3))} AS plan",
            f"{_sims(_n(_f(4)))} AS simcards",
            f"nullif(substr({_n(_f(5))}, 1, 2), '') AS area_code",
            f"nullif(substr({_n(_f(5))}, 3), '') AS msisdn"]
    cols += [f"{_n(_f(i))} AS \"{_NAMES[i]}\"" for i in range(6, 14)]
    cols += [f"CASE WHEN {_n(_f(14))} IS NOT NULL THEN {_kind(_f(14))} END AS tax_kind",
             f"{_padded(_n(_f(14)))} AS tax_id"]
    cols += [f"{_n(_f(i))} AS \"{_NAMES[i]}\"" for i in range(15, 24)]
    cols += [f"{_ts(_f(24))} AS updated_at", f"{_n(_f(25))} AS seller", f"{_n(_f(26))} AS notes",
             f"{_iso(_n(_f(27)))} AS last_event"]
    return ",\n       ".join(cols)


SUBSCRIBER_RECORDS_SQL = f"""WITH {_SPLIT}
SELECT {_records_select()}
FROM s"""

SUBSCRIBER_SNAPSHOT_SQL = f"""WITH {_SPLIT}, r AS (
  SELECT {_records_select()} FROM s
), o AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
      ORDER BY updated_at DESC NULLS LAST, file_name DESC, line_no DESC) AS pick
  FROM r WHERE record_id IS NOT NULL
)
SELECT record_id, file_name, line_no, updated_at, status, plan, simcards, area_code, msisdn,
       tax_kind, tax_id, last_event
FROM o WHERE pick = 1"""
