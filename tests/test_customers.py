"""Reports over both exports, against plain Python over small made-up histories and tickets."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from quarry.plans import customers, tickets

UTC = timezone.utc
DAY0 = datetime(2019, 1, 1, tzinfo=UTC)
HISTORY = "record_id string, valid_from timestamp, valid_to timestamp, simcards array<string>, email string, status string, plan string"


def made_up_history(choose):
    rows = []
    for k in range(30):
        times = sorted(choose.sample(range(0, 400, 3), choose.randint(1, 8)))
        for start, end in zip(times, [*times[1:], None], strict=True):
            cards = choose.choice([None, [], ["a"], ["a", "b"], ["b", "c", "b"], ["d"]])
            rows.append((f"r{k}", DAY0 + timedelta(days=start), None if end is None else DAY0 + timedelta(days=end), cards,
                         choose.choice(["x@a", "y@a", None]), f"s{start}", "p"))
    return rows


def seconds(row):
    return tuple(int(v.replace(tzinfo=v.tzinfo or UTC).timestamp()) if isinstance(v, datetime) else v for v in row)


def test_card_overlaps_equal_a_day_by_day_search(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = made_up_history(random.Random(1))
    got = customers.sim_overlaps(spark.createDataFrame(rows, HISTORY)).selectExpr(
        "iccid", "left_id", "right_id", "unix_seconds(starts_at)", "unix_seconds(ends_at)").collect()
    last, want = 410, []
    held = {(card, r[0], day) for r in rows for card in r[3] or []
            for day in range((r[1] - DAY0).days, (r[2] - DAY0).days if r[2] else last)}
    names = sorted({r[0] for r in rows})
    for card in "abcd":
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                days = [d for d in range(last) if (card, a, d) in held and (card, b, d) in held]
                for d in days:
                    if d - 1 not in days:
                        end = next(e for e in range(d, last + 1) if e not in days)
                        at = [int((DAY0 + timedelta(days=x)).timestamp()) for x in (d, end)]
                        want.append((card, a, b, at[0], None if end == last else at[1]))
    assert len(want) > 50
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_ticket_states_equal_a_search_of_all_versions(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    choose = random.Random(2)
    rows = made_up_history(choose)
    opened = [DAY0 + timedelta(days=choose.randint(-9, 450), minutes=choose.choice([0, 1])) for _ in range(200)]
    given = [("f", i, f"t{i}", choose.choice(["x@a", "y@a", "z@a", None]), t.strftime("%d/%m/%Y %H:%M")) for i, t in enumerate(opened)]
    given += [("f", 900, None, "x@a", "31/02/2019 10:00"), ("f", 901, None, "x@a", None), ("f", 902, None, "x@a", "01/05/2019 24:00")]
    table = spark.createDataFrame(given, "file_name string, line_no long, protocolo string, email string, abertura string")
    got = {r.line_no: r for r in customers.ticket_states(table, spark.createDataFrame(rows, HISTORY)).selectExpr(
        "line_no", "unix_seconds(opened_at) AS at", "record_id", "unix_seconds(valid_from) AS since", "status").collect()}
    assert len(got) == len(given)
    assert all(tuple(got[i])[1:] == (None,) * 4 for i in (900, 901, 902))
    for (_, i, _, email, _), t in zip(given, opened, strict=False):
        valid = [(-r[1].timestamp(), r[0], int(r[1].timestamp()), r[5]) for r in rows
                 if r[4] is not None and r[4] == email and r[1] <= t and (r[2] is None or t < r[2])]
        want = min(valid)[1:] if valid else (None,) * 3
        assert tuple(got[i])[1:] == (int(t.timestamp()), *want)


def test_identities_follow_chains(spark):
    records = spark.createDataFrame(
        [("1a", "00000000191", " José@X.com"), ("2b", None, "jose@x.com"), ("3c", "", None), (None, None, ""), ("2b", None, "jose@x.com")],
        "record_id string, tax_id string, email string")
    given = spark.createDataFrame([("t1", "191", "new@x.com"), ("t2", None, "new@x.com"), ("t3", None, None)],
                                  "protocolo string, cpf string, email string")
    got = {(r.kind, r.value): (r.customer_id, r.customer_size) for r in customers.customer_identities(records, given).collect()}
    first = ("email:jose@x.com", 7)
    assert got == {("record", "1a"): first, ("record", "2b"): first, ("tax_id", "00000000191"): first, ("email", "jose@x.com"): first,
                   ("ticket", "t1"): first, ("email", "new@x.com"): first, ("ticket", "t2"): first,
                   ("record", "3c"): ("record:3c", 1), ("ticket", "t3"): ("ticket:t3", 1)}


def test_repeat_contacts(spark):
    given = [("1", "a@x", "BILL", "01/03/2019 10:00"), ("2", "a@x", "BILL", "01/03/2019 10:00"), ("3", "a@x", "BILL", "31/03/2019 10:00"),
             ("4", "a@x", "BILL", "30/04/2019 10:01"), ("5", "b@x", "BILL", "02/03/2019 10:00"), ("6", None, "BILL", "02/03/2019 10:00"),
             ("7", "a@x", None, "01/03/2019 10:00"), ("8", "a@x", None, "02/03/2019 22:00"), ("8", "a@x", None, "01/03/2019 22:00")]
    table = spark.createDataFrame([("f", i, *g) for i, g in enumerate(given)],
                                  "file_name string, line_no long, protocolo string, email string, assunto string, abertura string")
    got = {r.subject: tuple(r)[1:] for r in tickets.repeat_contacts(table).collect()}
    assert got == {"BILL": (5, 2, 0.4, 30.0), None: (2, 1, 0.5, 0.5)}
