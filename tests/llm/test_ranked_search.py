"""Ranked search against a plain scoring of every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, top):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in set(items):
        found = []
        for doc_id, own in counts:
            if own:
                m = 100 - 75 + 75 * own.total() * n_docs // n_terms
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                            for t in _terms(text))
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(found)[:top], 1) if score < 0]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("items_at_once", [2, 5000])
def test_ranks_equal_plain_scoring(spark, monkeypatch, items_at_once):
    """Common and rare words, ties, repeated rows, and an item with over 64 different terms."""
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(ranked_search, "FIRST_GROUPS", 2)
    choose = random.Random(5)
    words = [f"W{int(choose.paretovariate(0.6)) % 400}é" for _ in range(3000)]
    docs = [(i, " ".join(choose.choices(words, k=choose.choice([1, 3, 30, 200])))) for i in range(400)]
    docs += [(i + 1000, docs[i][1]) for i in range(40)] + [docs[3], docs[3], (None, docs[3][1]), (-7, docs[3][1])]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1é " * 50_000)]
    items = [(i, "_".join(choose.choices(words, k=k))) for i, k in enumerate([1, 2, 8, 40, 300])]
    items += [(3, items[3][1]), (8, None), (9, ""), (10, "nowhere"), (None, docs[3][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = ranked_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    want = _expected(docs, [(i, t) for i, t in items if t], 7)
    assert len(want) > 30
    assert sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in got), key=repr) == want


def test_empty_tables_give_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(some.limit(0), item).collect() == []
    assert ranked_search.rank_documents(some, item.limit(0)).collect() == []
