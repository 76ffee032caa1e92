"""Small made-up inputs with results worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

from quarry.plans import sites, tickets, transfers
from quarry.streaming import exports
from quarry.streaming import sites as site_streams


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


# --------------------------------------------------------------------------- transfers

def transfer(spark, *given):
    """Rows of (file, month, state, function, programme, amount, municipality code, name)."""
    values = [(f, m, uf, code, name, fn, prog, None, None, None, amount) for f, m, uf, fn, prog, amount, code, name in given]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in transfers.TRANSFER_COLUMNS))


def test_transfer_reports(spark):
    raw = transfer(
        spark,
        ("201802_a.csv", "201802", "RJ", "Saúde", "A", "10,00", "1", "Niterói"),
        ("201802_a.csv", "201802", "RJ", "Saúde", "A", "10,00", "1", "Niterói"),
        ("201802_a.csv", "201801", "rj", "SAUDE", "B", "5,50", "2", "Rio"),
        ("201802_a.csv", "201712", "RJ", "Obras", "B", None, "1", "NITEROI"),
        ("201803_a.csv", "201802", "RJ", "Saúde", "A", "-2,00", "1", "Niteroi RJ"),
        ("201803_a.csv", "x", "RJ", "Saúde", "A", "1,00", "1", "Niterói"))
    assert rows(transfers.late_corrections(raw)) == [
        ("201802_a.csv", 2017, 12, 1, None), ("201802_a.csv", 2018, 1, 1, 5.5), ("201803_a.csv", 2018, 2, 1, -2.0)]
    assert rows(transfers.repeat_impact(raw)) == sorted([
        ("RJ", None, 1, 0, None, 1.0), ("RJ", 2017, 1, 0, None, None), ("RJ", 2018, 4, 1, 10.0, 13.5)], key=str)
    assert rows(transfers.function_rollup(raw)) == sorted([
        ("all", None, None, None, 24.5, 6),
        ("year", None, None, None, 1.0, 1), ("year", 2017, None, None, None, 1), ("year", 2018, None, None, 23.5, 4),
        ("function", None, "SAUDE", None, 1.0, 1), ("function", 2017, "OBRAS", None, None, 1),
        ("function", 2018, "SAUDE", None, 23.5, 4),
        ("programme", None, "SAUDE", "A", 1.0, 1), ("programme", 2017, "OBRAS", "B", None, 1),
        ("programme", 2018, "SAUDE", "A", 18.0, 3), ("programme", 2018, "SAUDE", "B", 5.5, 1)], key=str)
    assert rows(transfers.municipality_name_variants(raw)) == [
        ("RJ", "1", 2, ["NITEROI", "NITEROI RJ"], 5), ("RJ", "2", 1, ["RIO"], 1)]
    assert rows(transfers.top_municipalities(raw, k=1)) == sorted([
        ("RJ", None, 1, "1", 1.0), ("RJ", 2017, 1, "1", None), ("RJ", 2018, 1, "1", 18.0)], key=str)


# --------------------------------------------------------------------------- subscribers

def subscriber(key, updated=0, phone="21900000001", tax="191", cards='["1"]', status="ATIVO"):
    return f"ObjectId({key});{status};0;;{cards};{phone}" + ";x" * 8 + f";{tax}" + ";y" * 9 + f";{updated};;;info"


def lines(spark, files):
    return spark.createDataFrame([(n, i, t) for n, own in files.items() for i, t in enumerate(own)],
                                 "file_name string, line_no long, line string")


def land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, own in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.writelines(f"{line}\n" for line in own)


def test_history_from_text_files_with_late_lines_and_a_restart(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    land(landing, {"b.csv": ["_id;header", subscriber("1a", 1000), subscriber("1a", 4000)]})
    exports.run_history_stream(spark, landing, out, ck)
    land(landing, {"c.csv": [subscriber("1a", 2000), subscriber("1a", 4000), subscriber("1a", 4000, status="INATIVO")],
                   "a.csv": [subscriber("1a", 1000, status="OLD"), subscriber("2b", "")]})
    exports.run_history_stream(spark, landing, out, ck, files_per_batch=5)
    at = [datetime.fromtimestamp(s) for s in range(5)]
    assert rows(exports.read_history(spark, out), "record_id", "valid_from", "valid_to", "status") == [
        ("1a", at[1], at[2], "ATIVO"), ("1a", at[2], at[4], "ATIVO"), ("1a", at[4], None, "INATIVO")]


# --------------------------------------------------------------------------- tickets

def ticket(key, team="N1", opened="01/02/2019 10:00", closed="", email="a@b.c"):
    fields = [""] * tickets.WIDTH
    fields[0], fields[4], fields[10], fields[11], fields[13] = key, email, opened, closed, team
    return '"'.join(fields)


def test_ticket_reports(spark):
    table = lines(spark, {
        "a": ["protocolo", ticket("1", closed="03/02/2019"), ticket("1", closed="05/02/2019"), ticket("2", closed="02/02/2019"),
              ticket("3", closed="31/02/2019"), ticket("", closed="01/02/2019"), ticket("", closed="01/02/2019")],
        "b": [ticket("4", team="", opened="01/02/2019 25:00", closed="01/02/2019"), ticket("5", email="A@B.C")[:20],
              ticket("5", email="A@B.C")[20:], "lost"]})
    got = tickets.resolution_by_team(tickets.typed_values(tickets.repaired_records(table)))
    assert rows(got) == sorted([("N1", date(2019, 2, 1), 6, 4, 1.25, 0.5), (None, None, 1, 1, None, None)], key=str)
    assert rows(tickets.counts_by_email(table)) == [("a@b.c", 6, 8)]
    assert rows(tickets.repair_stats(table)) == [("a", 6, 6, 0, 0, 0), ("b", 4, 1, 1, 1, 0)]


def test_ticket_lines_from_text_files_across_a_restart(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    land(landing, {"a.csv": ["protocolo", ticket("1"), "short"]})
    exports.run_ticket_lines_stream(spark, landing, out, ck)
    land(landing, {"b.csv": [ticket("1")]})
    exports.run_ticket_lines_stream(spark, landing, out, ck)
    clean = rows(tickets.clean_values(lines(spark, {"a.csv": [ticket("1")]})), "value")[0][0]
    assert rows(exports.read_ticket_lines(spark, out)) == [
        ("a.csv", False, "short"), ("a.csv", True, clean), ("b.csv", True, clean)]


# --------------------------------------------------------------------------- sites

VISITS = "site_id string, user_id string, visited_at timestamp, logged_at timestamp"


def visits(spark, *given):
    """Rows of (site, user, day of 2019)."""
    day = [None if d is None else datetime.fromordinal(date(2019, 1, 1).toordinal() + d) for _, _, d in given]
    return spark.createDataFrame([(s, u, d, d) for (s, u, _), d in zip(given, day, strict=True)], VISITS)


def test_rejected_visits(spark):
    raw = visits(spark, ("1", "u", 0), (" 1", "u", 0), (None, None, 0), ("2", None, None), ("3", "", None))
    assert rows(sites.quarantined_visits(raw), "site_id", "user_id", "reason") == sorted([
        (" 1", "u", "site"), (None, None, "site,user"), ("2", None, "user")], key=str)


def test_transitions(spark):
    raw = visits(spark, ("1", "u", 0), ("1", "u", 0), ("1", "u", 1), ("2", "u", 30), ("1", "u", 31), ("2", "u", 32),
                 ("3", "v", 5), ("1", "v", 5), ("9", "v", None))
    assert rows(sites.transitions(sites.clean_visits(raw))) == [(1, 2, 2, 1, 2 / 3), (1, 3, 1, 1, 1 / 3), (2, 1, 1, 1, 1.0)]


def test_similar_sites_and_recommendations(spark):
    raw = visits(spark, ("1", "a", 0), ("1", "b", 0), ("2", "a", 1), ("2", "b", 1), ("2", "b", 2), ("3", "b", 3), ("3", "c", 0))
    clean = sites.clean_visits(raw)
    third = 1 / 3
    assert rows(sites.overlap_scores(clean, membership="once"), "left_id", "right_id", "jaccard") == [
        (1, 2, 0.5), (1, 3, third), (2, 1, 0.5), (3, 1, third)]
    assert rows(sites.top_similar(sites.overlap_scores(clean), k=1)) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 1, third)]
    assert rows(sites.recommendations(clean)) == [("a", 1, 3, 2 * third), ("c", 1, 1, third), ("c", 2, 2, third)]
    # Without their newest sites (2 for a, 3 for b), only b links sites 1 and 2, so a gets 2 back.
    assert rows(sites.recommendation_holdout(clean)) == [(2, 1, 1, 1.0), (3, 1, 0, 0.0)]


def test_similarity_stream_adds_to_known_sites(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    batches = [[("1", "a", 0), ("2", "a", 0), ("3", "b", 0)], [("3", "a", 1), ("4", "a", 1), ("1", "a", 1)], [("1", "b", 2)]]
    for batch in batches:
        visits(spark, *batch).coalesce(1).write.mode("append").parquet(landing)
        site_streams.run_similarity_stream(spark, landing, out, ck)
    want = sites.overlap_scores(sites.clean_visits(visits(spark, *[v for b in batches for v in b])))
    assert rows(site_streams.read_scores(spark, out)) == rows(want, "left_id", "right_id", "jaccard")
