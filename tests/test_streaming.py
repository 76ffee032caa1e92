from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from quarry.plans import transfers
from quarry.sources.delimited import write_delimited
from quarry.streaming import exports
from quarry.streaming import transfers as transfer_streams


def _land_csv(spark, rows, folder, name):
    """Write one made-up transfer file into ``folder`` (a file stream treats each new
    part file as a new arrival)."""
    cols = transfers.TRANSFER_COLUMNS[1:]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).coalesce(1)
    staged = os.path.join(folder + "-staged", name)
    write_delimited(df.select(*[F.col(c).alias(h) for h, c in transfers.HEADER_NAMES.items()]),
                    staged, sep=";", encoding="ISO-8859-1")
    os.makedirs(folder, exist_ok=True)
    part = [p for p in os.listdir(staged) if p.endswith(".csv")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, name))
    time.sleep(0.01)


def _row(period, state, amount):
    return (period, state, "0001", "Cidade", "Saude", "1 - A", "2 - B", None, "Legal", amount)


def test_monthly_stream_with_restart_and_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    first = [_row("201801", "RJ", "10,00"), _row("201801", "rj", "5,50"), _row(None, "SP", "1,00")]
    second = [_row("201802", "RJ", "1.234,56"), _row("201801", " RJ", "2,25"), _row("201802", "SP", None)]
    _land_csv(spark, first, landing, "201801_Transferencias_000.csv")
    transfer_streams.run_monthly_totals_stream(spark, landing, out, ck)
    after_first = {(r.state, r.year, r.month): (r.total, r.n_rows)
                   for r in transfer_streams.read_monthly_totals(spark, out).collect()}
    assert after_first == {("RJ", 2018, 1): (15.5, 2), ("SP", None, None): (1.0, 1)}
    # A restart from the same checkpoint picks up only the new file; its late row for
    # 2018-01 updates that month instead of adding a row.
    _land_csv(spark, second, landing, "201802_Transferencias_000.csv")
    transfer_streams.run_monthly_totals_stream(spark, landing, out, ck)
    got = {(r.state, r.year, r.month): (r.total, r.n_rows)
           for r in transfer_streams.read_monthly_totals(spark, out).collect()}
    raw = spark.createDataFrame([("f", *r) for r in first + second],
                                ", ".join(f"{c} string" for c in transfers.TRANSFER_COLUMNS))
    want = {(r.state, r.year, r.month): (r.total, r.n_rows) for r in transfers.monthly_totals(raw).collect()}
    assert got == want
    assert got[("RJ", 2018, 1)] == (17.75, 3)


def test_hourly_counts_keep_rows_after_a_visit_far_in_the_future(spark, scratch_dir):
    from datetime import datetime

    from quarry.streaming import sites as streams
    schema = "site_id string, user_id string, visited_at timestamp, logged_at timestamp"
    log = datetime(2019, 1, 5)
    for name, rows in (("a", [("1", "u", datetime(2099, 1, 1, 5), log)]),
                       ("b", [("1", "u", datetime(2019, 1, 1, 5, 10), log), ("1", "u", datetime(2019, 1, 1, 5, 50), log)]),
                       ("c", [("1", "v", datetime(2019, 1, 1, 5, 20), log)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        streams.run_hourly_counts_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {(r.window_start.year, r.n_visits, r.n_users) for r in streams.read_hourly_counts(spark, f"{scratch_dir}/out").collect()}
    assert got == {(2099, 1, 1), (2019, 3, 2)}


def test_waiting_transfer_files_share_a_batch_and_keep_their_own_changes(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    names = [f"2018{month:02d}_Transferencias_000.csv" for month in range(1, 7)]
    for month, name in enumerate(names, 1):
        _land_csv(spark, [_row(f"2018{month:02d}", "RJ", "10,00"), _row("201801", "RJ", "0,50")], landing, name)
    transfer_streams.run_monthly_totals_stream(spark, landing, out, ck)
    assert [x for x in os.listdir(os.path.join(ck, "commits")) if x.isdigit()] == ["0"]
    for month, name in enumerate(names, 1):
        got = {r.month: (r.total, r.n_rows) for r in transfer_streams.read_monthly_totals(spark, out, after_file=name).collect()}
        assert got == {1: (10 + 0.5 * month, 1 + month)} | {m: (10.0, 1) for m in range(2, month + 1)}
    current = transfer_streams.read_monthly_totals(spark, out)
    assert current.exceptAll(transfer_streams.read_monthly_totals(spark, out, after_file=names[-1])).count() == 0 and current.count() == 6


def test_waiting_ticket_files_share_a_batch_but_no_record(spark, scratch_dir):
    """Each made-up file ends inside a record; the next file's first line must not complete it."""
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    for n in range(6):
        whole = '"'.join(f"{n}{k}" for k in range(28))
        with open(os.path.join(landing, f"chamados_{n}.csv"), "w") as f:
            f.write(f'{whole}\n{"x" + chr(34) * 13}\n')
    exports.run_ticket_stream(spark, landing, out, ck)
    assert [x for x in os.listdir(os.path.join(ck, "commits")) if x.isdigit()] == ["0"]
    assert sorted((r.file_name, r.line_no) for r in exports.read_records(spark, out).collect()) == [(f"chamados_{n}.csv", 0) for n in range(6)]
    assert spark.read.parquet(os.path.join(out, "rejects")).where("reason = 'unfinished'").count() == 6
