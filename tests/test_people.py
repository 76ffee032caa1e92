"""Rows of one person, over made-up people with misspelt and missing fields."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from quarry.plans import people

ROWS = "source string, file_name string, line_no long, name string, email string, tax_id string, phone string"


def made_up_people(choose, count):
    """Rows of ``count`` invented people, a few each, and the person of every row."""
    rows, truth = [], []
    for k in range(count):
        name = "".join(choose.choices("ABCDEFGHIJKLMNOP", k=12))
        whole = [name, f"{name[:7]}{k}@X.EXAMPLE", "".join(choose.choices("0123456789", k=11)), "".join(choose.choices("0123456789", k=11))]
        for _ in range(choose.randint(1, 4)):
            fields = list(whole)
            if choose.random() < 0.5:
                fields[choose.randrange(4)] = None
            if choose.random() < 0.5 and fields[0]:
                at = choose.randrange(12)
                fields[0] = name[:at] + name[at + 1:]
            rows.append(fields)
            truth.append(k)
    return rows, truth


def linked(spark, rows):
    table = spark.createDataFrame([("ticket" if i % 2 else "subscriber", "f", i, *r) for i, r in enumerate(rows)], ROWS)
    got = people.link_people(table).collect()
    assert sorted(r.line_no for r in got) == list(range(len(rows)))
    return {r.line_no: r for r in got}


def test_rows_of_a_person_are_found(spark):
    """The placeholder e-mail in a third of the rows must not join their people."""
    rows, truth = made_up_people(random.Random(5), 400)
    for i in range(0, len(rows), 3):
        rows[i][1] = "N@O.EXAMPLE"
    got = linked(spark, rows)
    groups = defaultdict(list)
    for i, k in enumerate(truth):
        groups[k].append(got[i].person_id)
    true_pairs = sum(a == b for ids in groups.values() for a, b in combinations(ids, 2))
    all_pairs = sum(len(ids) * (len(ids) - 1) // 2 for ids in groups.values())
    found_pairs = sum(n * (n - 1) // 2 for n in Counter(r.person_id for r in got.values()).values())
    assert true_pairs / all_pairs > 0.95 and true_pairs / found_pairs > 0.99


def test_candidates_equal_a_search_of_all_pairs(spark):
    choose = random.Random(6)
    rows = sorted({tuple(choose.choice([None, *"abcdef"]) for _ in range(4)) for _ in range(300)}, key=str)
    rows += [(f"n{i}", None, None, "1") for i in range(60)]
    table = spark.createDataFrame([(f"{i:04}", *r) for i, r in enumerate(rows)], "id string, name string, email string, tax_id string, phone string")
    got = {(int(r.src), int(r.dst)) for r in people.telling_pairs(table).collect()}
    held = Counter((f, r[f]) for r in rows for f in range(4))
    want = {(i, j) for (i, a), (j, b) in combinations(enumerate(rows), 2)
            if any(a[f] is not None and a[f] == b[f] and held[f, a[f]] <= people.TELLING for f in range(4))}
    assert got == want and want


def test_odd_rows(spark):
    assert linked(spark, []) == {}
    got = linked(spark, [[None] * 4, [None] * 4, ["A", None, None, None], ["A", None, None, None], ["", "", "", ""]])
    assert len({r.person_id for r in got.values()}) == 4
    assert got[2].person_id == got[3].person_id
    assert all(r.probability is None for r in got.values())
