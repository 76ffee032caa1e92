from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry import jobs
from quarry.plans import sites, transfers
from quarry.sources.delimited import write_delimited


def test_transfer_job_from_files(spark, sf0001, scratch_dir):
    table = transfers.read_table(spark, sf0001, "transfers").select(*transfers.TRANSFER_COLUMNS)
    files = os.path.join(scratch_dir, "files")
    header = table.select(*[F.col(c).alias(h) for h, c in transfers.HEADER_NAMES.items()])
    write_delimited(header, files, sep=";", encoding="ISO-8859-1")
    out = os.path.join(scratch_dir, "out")
    jobs.run_transfers(spark, files, out)
    got = spark.read.parquet(f"{out}/monthly_totals")
    want = transfers.transfers_monthly_totals(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.read.parquet(f"{out}/row_count").first().n_rows == table.count()


def test_sites_job_from_csv(spark, sf0001, scratch_dir):
    visits = transfers.read_table(spark, sf0001, "site_visits").select(
        "site_id", "user_id", F.col("visited_at").cast("string"), F.col("logged_at").cast("string"))
    path = os.path.join(scratch_dir, "visits")
    write_delimited(visits, path, sep=";")
    out = os.path.join(scratch_dir, "out")
    jobs.run_sites(spark, path, out)
    for name, want in (("similarity", sites.site_similarity_overlap(spark, sf0001)),
                       ("similarity_once", sites.site_similarity_once_overlap(spark, sf0001)),
                       ("visits", sites.site_visits_clean(spark, sf0001).withColumns(
                           {c: F.col(c).cast("timestamp") for c in ("visited_at", "logged_at")}))):
        assert _rows(spark.read.parquet(f"{out}/{name}"), want.columns) == _rows(want, want.columns)


def _write_export_files(table, folder):
    """Lay the export lines out as one text file per export file, in line order."""
    os.makedirs(folder)
    for r in table.orderBy("file_name", "line_no").collect():
        with open(os.path.join(folder, r.file_name), "a", encoding="utf-8") as out:
            out.write(f"{r.line}\n")
    return folder


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_ticket_job_from_text_files(spark, sf0001, scratch_dir):
    from quarry.plans import tickets
    table = transfers.read_table(spark, sf0001, "ticket_export")
    files = _write_export_files(table, os.path.join(scratch_dir, "files"))
    out = os.path.join(scratch_dir, "out")
    jobs.run_tickets(spark, files, out)
    repaired = sorted(r.value for r in spark.read.text(f"{out}/repaired").collect())
    assert repaired == sorted(r.value for r in tickets.ticket_export_repair(spark, sf0001).collect())
    cleaned = sorted(r.value for r in spark.read.text(f"{out}/clean_text").collect())
    assert cleaned == sorted(r.value for r in tickets.ticket_repair_then_clean(spark, sf0001).collect())
    for name, want in (("records", tickets.ticket_records(spark, sf0001)),
                       ("clean_lines", tickets.ticket_export_clean(spark, sf0001)),
                       ("repair_rejects", tickets.ticket_repair_rejects(spark, sf0001))):
        assert _rows(spark.read.parquet(f"{out}/{name}"), want.columns) == _rows(want, want.columns)
    short = spark.read.parquet(f"{out}/short_lines").count()
    assert short + tickets.ticket_export_clean(spark, sf0001).count() == tickets.data_lines(table).count()
