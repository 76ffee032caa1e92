from __future__ import annotations

import pytest

from quarry.operators.repair import reassemble, split_fused
from quarry.plans import tickets as P
from quarry.plans import tickets_sql as Q
from tests.compare import assert_same

CASES = [
    (P.ticket_line_audit, Q.TICKET_LINE_AUDIT_SQL),
    (P.ticket_export_clean, Q.TICKET_EXPORT_CLEAN_SQL),
    (P.ticket_export_repair, Q.TICKET_EXPORT_REPAIR_SQL),
    (P.ticket_repair_rejects, Q.TICKET_REPAIR_REJECTS_SQL),
    (P.ticket_repair_then_clean, Q.TICKET_REPAIR_THEN_CLEAN_SQL),
    (P.ticket_counts_by_email, Q.TICKET_COUNTS_BY_EMAIL_SQL),
    (P.ticket_records, Q.TICKET_RECORDS_SQL),
    (P.ticket_repair_stats, Q.TICKET_REPAIR_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _lines(spark, lines, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no long, line string")


# Made-up ticket lines for the test; names, ids and addresses are not real.
GOLDEN_IN = [
    'protocolo"rest of the header',
    '2018001"123.456.789-09" José da Conceição ""José@Example.COM " "f6"f7"f8"f9"f10"f11"f12"f13"f14"f15"f16"(21) 90000-0001"n/a"f19"f20"f21"f22"f23"f24"f25"f26"',
    '2018002""Protocolo;two""f5"f6"f7"f8"f9"f10"f11"f12"f13"f14"f15"f16"""f19"f20"f21"f22"f23"f24"f25"f26"f27"extra',
    '2018003"short"line',
]
GOLDEN_OUT = [
    "2018001;12345678909;JOSE DA CONCEICAO;--;jose@example.com;;F6;F7;F8;F9;F10;F11;F12;F13;F14;F15;F16;21900000001;;F19;F20;F21;F22;F23;F24;F25;F26;--",
    "2018002;--;PROTOCOLO;TWO;--;F5;F6;F7;F8;F9;F10;F11;F12;F13;F14;F15;F16;--;--;F19;F20;F21;F22;F23;F24;F25;F26;F27",
]


def test_golden_clean(spark):
    rows = P.clean_values(P.data_lines(_lines(spark, GOLDEN_IN))).orderBy("line_no").collect()
    assert [r.value for r in rows] == GOLDEN_OUT
    short = P.short_records(P.data_lines(_lines(spark, GOLDEN_IN))).collect()
    assert [r.line_no for r in short] == [3]


def test_golden_clean_without_header_filter(spark):
    df = _lines(spark, GOLDEN_IN[2:3])
    got = [r.value for r in P.clean_values(df).collect()]
    assert got == ["2018002;--;PROTOCOLO;TWO;--;F5;F6;F7;F8;F9;F10;F11;F12;F13;F14;F15;F16;--;--;"
                   "F19;F20;F21;F22;F23;F24;F25;F26;F27"]


BROKEN = ['a"b"c"d', 'e"f', 'f"g"h', 'i"j', 'j', 'j"k"l', 'm"n"o"p"q', 'r"s"t"u', 'u', 'v"w"x"y']
REPAIRED = ['a"b"c"d', 'e"ff"g"h', 'i"jjj"k"l', 'm"n"o"p"q', 'r"s"t"u', 'uv"w"x"y']


@pytest.mark.parametrize("chunk_rows", [1, 2, 3, 100])
def test_reassemble_golden_any_chunking(spark, chunk_rows):
    out = reassemble(_lines(spark, BROKEN), width=4, chunk_rows=chunk_rows).orderBy("line_no").collect()
    assert [r.value for r in out if r.is_record] == REPAIRED
    assert all(r.is_record for r in out)
    assert sum(r.n_lines for r in out) == len(BROKEN)


@pytest.mark.parametrize("lines,records,rejects", [
    (['a"b"c"d', 'g"h'], ['a"b"c"d'], ['g"h']),
    (['a"b', 'b"c'], [], ['a"bb"c']),
    (['a"b', 'c"d"e"f'], ['c"d"e"f'], ['a"b']),
])
def test_reassemble_failures(spark, lines, records, rejects):
    out = reassemble(_lines(spark, lines), width=4, chunk_rows=2).orderBy("line_no").collect()
    assert [r.value for r in out if r.is_record] == records
    assert [r.value for r in out if not r.is_record] == rejects


def test_split_fused(spark):
    out = split_fused(_lines(spark, ['a"b', 'b"c"dE"f', 'f"g"h']), width=4, chunk_rows=2)
    got = [(r.value, r.fused, r.complete) for r in out.orderBy("record_no").collect()]
    assert got == [('a"bb"c"dE', True, True), ('dE"ff"g"h', True, True)]
    whole = split_fused(_lines(spark, BROKEN[:3]), width=4).orderBy("record_no").collect()
    assert [r.value for r in whole] == ['a"b"c"d', 'e"ff"g"h']


def test_repair_is_chunking_invariant(spark, sf001):
    lines = P._lines(spark, sf001)
    small = P.repaired_groups(lines, chunk_rows=7)
    large = P.repaired_groups(lines)
    assert sorted(small.collect()) == sorted(large.collect())
    n_lines = P.data_lines(lines).count()
    assert small.agg({"n_lines": "sum"}).first()[0] == n_lines


def test_fused_split_keeps_exact_records(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.operators.records import count_separators
    lines = P.data_lines(P._lines(spark, sf001))
    exact = lines.where(count_separators(F.col("line"), '"') == 27)
    out = split_fused(exact, width=28, chunk_rows=64)
    got = sorted((r.file_name, r.line_no, r.value) for r in out.collect())
    want = sorted((r.file_name, r.line_no, r.line) for r in exact.collect())
    assert got == want
    assert out.where(F.col("fused") | ~F.col("complete")).count() == 0
