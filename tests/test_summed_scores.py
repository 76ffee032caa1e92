"""The best new items per member, against adding up the scores in Python."""

from __future__ import annotations

import random

import pyarrow as pa

from quarry.operators import summed_scores
from quarry.plans import sites


def expected(pairs, scores, k):
    had, sums = {}, {}
    for item, member in pairs:
        had.setdefault(member, set()).add(item)
    for member, items in had.items():
        total = {}
        for left, right, score in scores:
            if left in items and right not in items:
                total[right] = total.get(right, 0.0) + score
        ranked = sorted(total.items(), key=lambda x: (-x[1], x[0]))[:k]
        sums |= {(member, rank): x for rank, x in enumerate(ranked, 1)}
    return sums


def test_equals_adding_up(spark, monkeypatch):
    """Items in several blocks, many equal scores, a member with every item and one whose items have no scores."""
    choose = random.Random(3)
    items = [7 * n for n in range(600)]
    linked = items[:-5]
    scores = {(choose.choice(linked), choose.choice(linked)): choose.choice([0.25, 0.5, 1.0]) for _ in range(9000)}
    scores = [(a, b, s) for (a, b), s in scores.items() if a != b]
    pairs = {(choose.choice(items), f"m{choose.randrange(80)}") for _ in range(700)}
    pairs |= {(i, "all") for i in items} | {(i, "most") for i in items[9:]} | {(items[-1], "alone"), (items[3], "")}
    monkeypatch.setattr(summed_scores, "STEP_PAIRS", 50)
    got = summed_scores.best_new_items(spark.createDataFrame(sorted(pairs), "site long, user string"),
                                       spark.createDataFrame(scores, "left_id long, right_id long, jaccard double"), "site", "user", 10)
    rows = got.collect()
    assert {(r.user, r["rank"]): (r.site, r.score) for r in rows} == expected(pairs, scores, 10)
    assert len({(r.user, r["rank"]) for r in rows}) == len(rows)


def test_recommendations_make_no_row_per_user_and_candidate(spark):
    """Every user has one of 300 sites, and a guide has them all, so each user has 299 candidates."""
    visits = [(site, f"u{site}-{n}") for site in range(300) for n in range(4)] + [(site, "guide") for site in range(300)]
    found = sites.recommendations(spark.createDataFrame(visits, "site_id long, user_id string"))
    assert found.count() == 1200 * 10
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan
    assert not any(step in plan.split("FlatMapGroupsInArrow")[0] for step in ("HashAggregate", "Window", "Exchange hash"))


def test_no_visits(spark):
    assert sites.recommendations(spark.createDataFrame([], "site_id long, user_id string")).count() == 0


def test_hidden_site_is_found_again_without_a_row_per_candidate(spark):
    """Ten users share sites 1 and 2; the newest site of each is hidden, and site 2 is found again through the lone user."""
    visits = [(site, f"u{n}", f"2020-01-0{site} 00:00:00") for n in range(10) for site in (1, 2)]
    visits += [(1, "lone", "2020-01-05 00:00:00"), (2, "lone", "2020-01-04 00:00:00"), (3, "lone", "2020-01-09 00:00:00")]
    frame = spark.createDataFrame(visits, "site_id long, user_id string, visited_at string").selectExpr("site_id", "user_id", "timestamp(visited_at) AS visited_at")
    found = sites.recommendation_holdout(frame)
    assert {r.site_id: (r.n_users, r.n_hits) for r in found.collect()} == {2: (10, 10), 3: (1, 0)}
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()


def test_shared_counts_rank_like_their_scores(spark):
    """300 users of 300 sites, in two blocks of items."""
    choose = random.Random(5)
    visits = sorted({(choose.randrange(300) * 3, f"u{n}") for n in range(300) for _ in range(choose.randrange(1, 9))})
    frame = spark.createDataFrame(visits, "site_id long, user_id string")
    scores = [(r.left_id, r.right_id, r.jaccard) for r in sites.overlap_scores(frame).collect()]
    got = {(r.user_id, r["rank"]): r.score for r in sites.recommendations(frame).collect()}
    want = {key: score for key, (_, score) in expected(visits, scores, 10).items()}
    assert got.keys() == want.keys() and all(abs(got[key] - want[key]) < 1e-9 for key in want)


def test_copied_scores_are_packed():
    """A block of 256 shared counts takes less than two bytes each, and comes back whole."""
    choose = random.Random(7)
    counts = [choose.randrange(1, 40) for _ in range(256)]
    row = pa.RecordBatch.from_pydict({"block": pa.array([1], pa.int32()), "item": pa.array([256], pa.int32()), "size": pa.array([90]),
                                      "items": pa.array([list(range(256, 512))], pa.list_(pa.int32())), "values": pa.array([counts])})
    packed = pa.Table.from_batches(summed_scores._pack(iter([row])))
    assert len(packed["packed"][0].as_py()) < 512
    lefts, scores = summed_scores._unpack(packed, 256)
    assert lefts.tolist() == [256]
    assert scores[0, 1:].tolist() == [n / (90 + 1 - n) for n in counts[1:]]
