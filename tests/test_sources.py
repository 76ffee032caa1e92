from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import tickets, transfers
from quarry.sources.delimited import csv_scan, write_delimited
from quarry.sources.text import text_scan, write_ordered_text, write_text, write_text_per_file


def test_text_scan_positions_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 17) for i in range(5000 + f)]
        with open(os.path.join(folder, f"part{f}.txt"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected.update({(f"part{f}.txt", i): l for i, l in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = text_scan(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_text_scan_same_names_in_different_folders(spark, scratch_dir):
    for folder, lines in (("a", ["a0", "a1", "a2"]), ("b", ["b0", "b1"])):
        os.makedirs(os.path.join(scratch_dir, folder))
        with open(os.path.join(scratch_dir, folder, "same.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted((r.line_no, r.line) for r in text_scan(spark, os.path.join(scratch_dir, "*")).collect())
    assert got == [(0, "a0"), (0, "b0"), (1, "a1"), (1, "b1"), (2, "a2")]
    paths = {r.file_name for r in text_scan(spark, os.path.join(scratch_dir, "*"), file_value="path").collect()}
    assert len(paths) == 2


def test_text_round_trip_and_ordered_sinks(spark, scratch_dir):
    df = spark.createDataFrame([(f"f{i % 3}", i, f"v{i:03d}") for i in range(60)],
                               "file_name string, line_no long, value string")
    write_text(df, os.path.join(scratch_dir, "plain"))
    back = sorted(r.value for r in spark.read.text(os.path.join(scratch_dir, "plain")).collect())
    assert back == sorted(r.value for r in df.collect())
    write_text_per_file(df, os.path.join(scratch_dir, "per_file"))
    for f in range(3):
        part = os.path.join(scratch_dir, "per_file", f"file_name=f{f}")
        files = [p for p in os.listdir(part) if p.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(part, files[0]), encoding="utf-8") as fh:
            assert fh.read().split() == [f"v{i:03d}" for i in range(60) if i % 3 == f]
    write_ordered_text(df, os.path.join(scratch_dir, "ordered"), ["line_no"], num_files=4)
    parts = sorted(p for p in os.listdir(os.path.join(scratch_dir, "ordered")) if p.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(scratch_dir, "ordered", p), encoding="utf-8") as fh:
            text += fh.read().split()
    assert text == [f"v{i:03d}" for i in range(60)]


def test_latin1_files_round_trip(spark, scratch_dir):
    rows = [("201801_x.csv", "201801", " rj", "0001", "São Gonçalo", "Saúde", "1 - A", "2 - ação; longa",
             None, "Específica\t", "1.234,56")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in transfers.TRANSFER_COLUMNS))
    folder = os.path.join(scratch_dir, "latin1")
    out = raw.select(*[F.col(c).alias(h) for h, c in transfers.HEADER_NAMES.items()])
    write_delimited(out, folder, sep=";", encoding="ISO-8859-1")
    blob = b""
    for part in sorted(p for p in os.listdir(folder) if p.endswith(".csv")):
        with open(os.path.join(folder, part), "rb") as fh:
            blob += fh.read()
    assert "São".encode("latin-1") in blob and b'"2 - a' in blob
    back = transfers.read_transfer_files(spark, folder).drop("source_file").collect()
    assert [tuple(r) for r in back] == [rows[0][1:]]
    plain = csv_scan(spark, folder, encoding="ISO-8859-1")
    assert plain.columns[0] == "ANO / MÊS"


def test_repair_from_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tickets")
    os.makedirs(folder)
    # Made-up ticket lines for the test: one record broken over three lines.
    record = '"'.join(f"f{i}" for i in range(28))
    broken = [record[:20], record[20:41], record[41:]]
    with open(os.path.join(folder, "chamados.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(["protocolo\"header", record] + broken + [record]) + "\n")
    lines = text_scan(spark, folder)
    got = tickets.repaired_records(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.n_lines, r.value) for r in got] == [(1, 1, record), (2, 3, record), (5, 1, record)]


def test_csv_values_with_quotes_separators_and_backslashes(spark, scratch_dir):
    from quarry.sources.delimited import csv_scan
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8") as f:
        f.write('x;y\n"say ""hi""; ok";1\n"ends in \\";2\n')
    rows = [tuple(r) for r in csv_scan(spark, scratch_dir).collect()]
    assert rows == [('say "hi"; ok', "1"), ("ends in \\", "2")]
