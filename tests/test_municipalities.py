"""Names and levels of municipalities, against searches of all pairs and all divisions."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from quarry.plans import municipalities, transfers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_close_names_equal_a_search_of_all_pairs(spark):
    """Short names, and long ones on both sides of the length where the method changes."""
    choose = random.Random(3)
    names = {"A", "B", "AB", "ABC", "X", "XYZ", "É"}
    for size in (4, 9, 39, 41, 43, 60):
        base = "".join(choose.choice("ABCDE ") for _ in range(size))
        for _ in range(12):
            name = list(base)
            for _ in range(choose.choice([1, 2, 3])):
                at = choose.randrange(len(name))
                name[at:at + 1] = choose.choice([[], ["Z"], [name[at], "Y"]])
            names.add("".join(name))
    got = municipalities.close_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    want = {(a, b, d) for a, b in combinations(sorted(names), 2) if (d := edits(a, b)) <= 2}
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_name_typos(spark):
    given = [("Niterói", "1"), ("NITEROI", "1"), ("Niteroy", "1"), ("Niteroy", None), ("Miteroi", "2"), ("Rio", None), (None, "1")]
    rows = [["f", "201801", "RJ", code, name, *[None] * 5, "1,00"] for name, code in given]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in transfers.TRANSFER_COLUMNS))
    assert sorted(map(tuple, municipalities.name_typos(raw).collect())) == [
        ("MITEROI", "NITEROI", 1, 1, 2, False), ("MITEROI", "NITEROY", 2, 1, 2, False), ("NITEROI", "NITEROY", 1, 2, 2, True)]


def test_level_cuts_equal_a_search_of_all_divisions():
    choose = np.random.default_rng(2)
    for trial in range(60):
        n = int(choose.integers(1, 17))
        series = choose.integers(0, 4, n) + np.where(np.arange(n) >= choose.integers(0, n + 1), 9.0 * (trial % 3), 0)
        whole = ((series - series.mean()) ** 2).sum()
        best = []
        for k in range(n // 3):
            for cut in combinations(range(3, n - 2), k):
                edges = [0, *cut, n]
                parts = [series[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
                if min(map(len, parts)) >= 3:
                    best.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.2 * whole * k, 6), k, cut))
        assert municipalities.level_cuts(series, least=3) == (list(min(best)[2]) if best else [])


def test_level_shifts(spark):
    rows = [["f", f"2018{m:02}", "RJ", "1", "N", *[None] * 5, "10,00" if m < 7 else "30,00"] for m in range(1, 13)]
    rows += [["f", f"2018{m:02}", "RJ", "2", "N", *[None] * 5, "10,00"] for m in (1, 12)]
    rows += [["f", "x", "RJ", "1", "N", *[None] * 5, "10,00"]]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in transfers.TRANSFER_COLUMNS))
    got = municipalities.level_shifts(raw).collect()
    assert [tuple(r) for r in got] == [("RJ", "1", date(2018, 7, 1), pytest.approx(10.0), pytest.approx(30.0))]
