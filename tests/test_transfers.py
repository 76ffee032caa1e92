from __future__ import annotations

import pytest
from pyspark.sql import Row

from quarry.plans import transfers as T
from quarry.plans import transfers_sql as Q
from tests.compare import assert_same

CASES = [
    (T.transfers_clean, Q.TRANSFERS_CLEAN_SQL, False),
    (T.transfers_row_count, Q.TRANSFERS_ROW_COUNT_SQL, False),
    (T.transfers_invalid_rows, Q.TRANSFERS_INVALID_ROWS_SQL, False),
    (T.transfers_monthly_totals, Q.TRANSFERS_MONTHLY_TOTALS_SQL, False),
    (T.transfers_monthly_totals_thousands, Q.TRANSFERS_MONTHLY_TOTALS_THOUSANDS_SQL, False),
    (T.transfers_monthly_totals_by_municipality, Q.TRANSFERS_MONTHLY_TOTALS_BY_MUNICIPALITY_SQL, False),
    (T.transfers_rj_monthly_report, Q.TRANSFERS_RJ_MONTHLY_REPORT_SQL, True),
    (T.transfers_yearly_summary, Q.TRANSFERS_YEARLY_SUMMARY_SQL, False),
    (T.transfers_top_state_years, Q.TRANSFERS_TOP_STATE_YEARS_SQL, True),
    (T.transfers_yearly_totals_brl, Q.TRANSFERS_YEARLY_TOTALS_BRL_SQL, False),
    (T.transfers_top_municipalities, Q.TRANSFERS_TOP_MUNICIPALITIES_SQL, False),
    (T.transfers_file_audit, Q.TRANSFERS_FILE_AUDIT_SQL, False),
    (T.transfers_municipality_name_variants, Q.TRANSFERS_MUNICIPALITY_NAME_VARIANTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered)


def _raw(spark, rows):
    cols = ["source_file", "ano_mes", "uf", "nome_municipio", "valor_transferido"]
    full = [dict(zip(cols, r)) for r in rows]
    data = [Row(**{c: d.get(c) for c in T.TRANSFER_COLUMNS}) for d in full]
    return spark.createDataFrame(data, schema=", ".join(f"{c} string" for c in T.TRANSFER_COLUMNS))


SAMPLE = [
    ("201801_x.csv", "201801", "RJ", "Niterói", "1000,50"),
    ("201801_x.csv", "201801", "rj", "São Gonçalo", "234,25"),
    ("201801_x.csv", "201802", "RJ", "Rio  de Janeiro", "100,00"),
    ("201801_x.csv", "201801", "SP", "São Paulo", "5000,00"),
    ("201801_x.csv", "201801", "SP", "Santos", "1.234,56"),
    ("201801_x.csv", "201901", "SP", "Santos", None),
    ("201801_x.csv", "201801", None, "Brasília", "10,00"),
    ("201801_x.csv", None, "RJ", "Macaé", "7,00"),
]


def test_state_report_golden(spark):
    rows = T.state_monthly_report(_raw(spark, SAMPLE)).collect()
    got = [(r.state, r.year, r.month, r.total, r.n_rows, r.total_text) for r in rows]
    assert got == [("RJ", None, None, 7.0, 1, "7"), ("RJ", 2018, 1, 1234.75, 2, "1,234.75"),
                   ("RJ", 2018, 2, 100.0, 1, "100")]


def test_yearly_ranking_golden(spark):
    rows = T.top_state_years(_raw(spark, SAMPLE)).collect()
    got = [(r.state, r.year, r.total, r.mean_text, r.n_months, r.total_text) for r in rows]
    assert got == [("SP", 2018, 5000.0, "5,000", 1, "5,000"),
                   ("RJ", 2018, 1334.75, "667.375", 2, "1,334.75"),
                   ("--", 2018, 10.0, "10", 1, "10"),
                   ("RJ", None, 7.0, "7", 1, "7"),
                   ("SP", 2019, None, None, 1, None)]


def test_field_rule_examples(spark):
    rows = T.clean_transfers(_raw(spark, [
        ("f.csv", " 201813", "Rio  de Janeiro", "a\tb", "-0,5"),
        ("f.csv", "2018-01", "Straße nº 1", "a – b", "1.234,56"),
    ])).collect()
    assert rows[0].uf == "RIODE JANEIRO" and rows[0].nome_municipio == "AB"
    assert rows[0].periodo is None and float(rows[0].valor) == -0.5
    assert rows[1].uf == "STRAE N 1" and rows[1].nome_municipio == "AB"
    assert rows[1].valor is None
    thousands = T.clean_transfers(_raw(spark, [("f.csv", "201801", "SP", "x", "1.234,56")]),
                                  thousands=".").collect()
    assert float(thousands[0].valor) == 1234.56


def test_brl_rendering(spark):
    from pyspark.sql import functions as F
    from quarry.functions.numbers import format_brl
    df = spark.createDataFrame([(1234.5,), (0.5,), (-12.0,), (None,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(format_brl(F.col("x"))).collect()]
    assert got == ["R$ 1.234,50", "R$ 0,50", "-R$ 12,00", None, "R$ 1.234.567,89"]


def test_grouped_rendering(spark):
    from pyspark.sql import functions as F
    from quarry.functions.numbers import format_grouped
    df = spark.createDataFrame([("1234567.891",), ("1000",), ("0.0625",), ("0.1875",), (None,)],
                               "x string")
    got = [r[0] for r in df.select(format_grouped(F.col("x").cast("decimal(20,4)"))).collect()]
    assert got == ["1,234,567.891", "1,000", "0.062", "0.188", None]


def test_laws(spark, sf001):
    monthly = T.transfers_monthly_totals(spark, sf001)
    count = T.transfers_row_count(spark, sf001).first().n_rows
    assert monthly.agg({"n_rows": "sum"}).first()[0] == count
    audit = T.transfers_file_audit(spark, sf001)
    assert audit.agg({"n_rows": "sum"}).first()[0] == count
    total_a = audit.agg({"total": "sum"}).first()[0]
    total_m = monthly.agg({"total": "sum"}).first()[0]
    assert abs(total_a - total_m) < 1e-6 * abs(total_m)
    invalid = T.transfers_invalid_rows(spark, sf001).count()
    valid = T.valid_rows(T._raw(spark, sf001)).count()
    assert invalid + valid == count


def test_yearly_mean_keeps_all_decimals(spark):
    from quarry.plans import transfers as T
    months = [("RJ", f"2019{m:02d}", v) for m, v in ((1, "0,01"), (2, "0,01"), (3, "0,02"))]
    rows = [{"source_file": "f", **dict.fromkeys(T.TRANSFER_COLUMNS, "x"), "ano_mes": p, "uf": s, "valor_transferido": v}
            for s, p, v in months]
    schema = ", ".join(f"{c} string" for c in rows[0])
    got = T.yearly_summary(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert [(r.total, r.mean, r.n_months) for r in got] == [(0.04, 0.04 / 3, 3)]
