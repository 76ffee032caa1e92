from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.dates import epoch_millis_to_timestamp, parse_iso_millis, parse_year_month, render_millis, render_period
from quarry.functions.text import fill_blank, java_trim, keep_digits, normalize_email, normalize_text
from quarry.plans import sites


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_year_month(spark):
    got = _one(spark, ["201801", "--", "201813", "20181", "000001", None], parse_year_month)
    assert got == [dt.date(2018, 1, 1), None, None, None, None, None]
    lenient = _one(spark, ["201813", "201801"], lambda c: parse_year_month(c, lenient=True))
    assert lenient == [dt.date(2019, 1, 1), dt.date(2018, 1, 1)]
    assert _one(spark, ["201803", "201813", None], render_period) == ["01-03-2018", None, None]
    assert _one(spark, ["201813"], lambda c: render_period(c, lenient=True)) == ["01-01-2019"]


def test_blanks_and_trim(spark):
    assert _one(spark, ["", " ", None, " a "], fill_blank) == ["--", " ", "--", " a "]
    assert _one(spark, ["", " ", "\t a \n"], lambda c: fill_blank(c, trim=True)) == ["--", "", "a"]
    assert _one(spark, ["\x01 x\x1f "], java_trim) == ["x"]
    assert _one(spark, ["(21) 9000-1", "n/a", ""], keep_digits) == ["2190001", "", ""]
    assert _one(spark, [" José@Example.COM "], normalize_email) == ["josé@example.com"]


def test_space_runs_option(spark):
    got = _one(spark, ["Rio  de Janeiro", "a\tb\nc", "a – b", "   "], normalize_text)
    assert got == ["RIODE JANEIRO", "ABC", "AB", ""]
    kept = _one(spark, ["Rio  de Janeiro"], lambda c: normalize_text(c, space_runs=" "))
    assert kept == ["RIO DE JANEIRO"]


def test_epochs_and_iso(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _one(spark, ["1514764800000", "N/A", "9223372036854775807"],
               lambda c: render_millis(epoch_millis_to_timestamp(c, offset_ms=2)))
    assert got == ["2018-01-01 00:00:00.002", None, None]
    cut = _one(spark, ["1514764800999", ""], lambda c: render_millis(epoch_millis_to_timestamp(c), fraction=False))
    assert cut == ["2018-01-01 00:00:00", None]
    iso = _one(spark, ["2018-03-01T10:20:30.123Z", "2018-02-30T10:20:30.123Z", "2018-03-01T10:20:30Z"],
               parse_iso_millis)
    assert iso == [dt.datetime(2018, 3, 1, 10, 20, 30, 123000), None, None]


def test_explicit_pivot(spark):
    visits = spark.createDataFrame([(1, "b"), (1, "b"), (2, "a")], "site_id long, user_id string")
    got = {r.site_id: (r.a, r.b) for r in sites.pivot_counts(visits, ["a", "b"]).collect()}
    assert got == {1: (0, 2), 2: (1, 0)}


def test_generic_record_operators(spark):
    from quarry.operators.ordering import sort_by_period, top_k
    from quarry.operators.records import apply_column_rules, fill_nulls, filter_equals, serialize_records
    df = spark.createDataFrame([("a", None, 2018, 2), ("b", "", None, None), ("c", "x", 2018, 1)],
                               "k string, v string, year int, month int")
    filled = fill_nulls(df, "--", ["v"])
    assert [r.v for r in filled.orderBy("k").collect()] == ["--", "", "x"]
    line = filled.select(serialize_records([F.col("k"), F.col("v"), F.col("k")], "; ", {1: ";"}).alias("l"))
    assert sorted(r.l for r in line.collect()) == ["a; --;a", "b; ;b", "c; x;c"]
    ruled = apply_column_rules(df, {"upper": F.upper("k"), "again": F.upper("k")}, keep=["k"])
    assert ruled.columns == ["k", "upper", "again"]
    assert filter_equals(df, "k", "b").count() == 1
    assert [r.k for r in sort_by_period(df).collect()] == ["b", "c", "a"]
    assert [r.k for r in top_k(df, [F.col("k").desc()], 2).collect()] == ["c", "b"]
