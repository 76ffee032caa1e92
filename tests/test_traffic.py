"""Visitor reports against plain Python over made-up visits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import sites, traffic
from quarry.streaming import sites as streams

START = datetime(2019, 1, 30, 22, tzinfo=timezone.utc)
VISITS = "site_id long, user_id string, visited_at timestamp"


@pytest.fixture(scope="module")
def visits():
    """Pauses of exactly 30 minutes, repeated rows, and visits without a time."""
    choose = random.Random(4)
    rows = []
    for k in range(60):
        at = START + timedelta(minutes=choose.randint(0, 200))
        for _ in range(choose.choice([1, 4, 40])):
            at += timedelta(minutes=choose.choice([0, 5, 29, 30, 30, 31, 90, 3000]), seconds=choose.choice([0, 0, 1]))
            rows.append((int(choose.paretovariate(0.8)) % 12, f"u{k}", at))
    return rows + rows[:20] + [(99, "u1", None), (7, "only", None)]


def expected_sessions(rows):
    own = defaultdict(list)
    for site, user, at in rows:
        if at is not None:
            own[user].append((at, site))
    out = []
    for user, seen in own.items():
        seen.sort()
        cut = [0, *(i for i in range(1, len(seen)) if seen[i][0] - seen[i - 1][0] > timedelta(minutes=30)), len(seen)]
        out += [(user, int(seen[a][0].timestamp()), int(seen[b - 1][0].timestamp()), b - a, len({s for _, s in seen[a:b]}))
                for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return sorted(out)


def session_rows(df):
    return sorted(map(tuple, df.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_visits", "n_sites").collect()))


def test_late_visits_join_sessions_across_a_restart(spark, scratch_dir, visits):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    dealt = list(visits)
    random.Random(1).shuffle(dealt)
    schema = "site_id string, user_id string, visited_at timestamp, logged_at timestamp"
    for part in (dealt[::3], dealt[1::3], dealt[2::3]):
        rows = [(str(s), u, at, START) for s, u, at in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        streams.run_sessions_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state")
    assert session_rows(streams.read_sessions(spark, f"{scratch_dir}/out")) == expected_sessions(visits)


def test_importance_equals_the_solved_equations(spark, visits):
    table = spark.createDataFrame(visits, VISITS)
    moves = sites.transitions(table).collect()
    names = sorted({s for s, _, _ in visits})
    follow = np.zeros((len(names), len(names)))
    for m in moves:
        follow[names.index(m.to_id), names.index(m.from_id)] = m.share
    jump = np.where(follow.sum(axis=0) > 0, 0.15, 1.0) / len(names)
    step = 0.85 * follow + jump
    share = np.linalg.solve(np.vstack([(step - np.eye(len(names)))[:-1], np.ones(len(names))]), np.eye(len(names))[-1])
    got = {r.site_id: r.importance for r in traffic.site_importance(table).collect()}
    assert sorted(got) == names
    assert [got[n] for n in names] == pytest.approx(share.tolist(), rel=1e-7)


def test_bundles_equal_a_count_of_all_sets(spark, visits):
    baskets = defaultdict(set)
    for site, user, _ in visits:
        baskets[user].add(site)
    counts = Counter(c for own in baskets.values() for k in range(1, len(own) + 1) for c in combinations(sorted(own), k))
    got = {tuple(r.sites): r for r in traffic.site_bundles(spark.createDataFrame(visits, VISITS), percent=10).collect()}
    want = {c: n for c, n in counts.items() if len(c) > 1 and 100 * n >= 10 * len(baskets)}
    assert len(want) > 20 and {c: r.n_users for c, r in got.items()} == want
    for c, r in got.items():
        chance = np.prod([counts[(s,)] / len(baskets) for s in c])
        assert r.share == want[c] / len(baskets) and r.lift == pytest.approx(r.share / chance)


def test_retention_by_hand(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    def day(month, d=5):
        return datetime(2019, month, d, tzinfo=timezone.utc)

    rows = [(1, "a", day(1)), (1, "a", day(1, 31)), (1, "a", day(3)), (1, "b", day(1)), (1, "c", day(2)), (2, "a", day(4)), (1, "b", None)]
    got = traffic.retention(spark.createDataFrame(rows, VISITS)).collect()
    assert sorted((r.site_id, r.first_month.month, r.months_later, r.n_users, r.share) for r in got) == [
        (1, 1, 0, 2, 1.0), (1, 1, 2, 1, 0.5), (1, 2, 0, 1, 1.0), (2, 4, 0, 1, 1.0)]


def test_no_visits_give_no_rows(spark):
    table = spark.createDataFrame([], VISITS)
    for report in (traffic.site_importance, traffic.site_bundles, traffic.retention):
        assert report(table).collect() == []


def test_waiting_visit_files_share_a_batch(spark, scratch_dir):
    """A session over midnight, whose visits wait in several files, is one session after one batch."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = START.replace(hour=23, minute=10)
    moments = [first + timedelta(minutes=20 * k) for k in range(5)]
    for k, at in enumerate(moments):
        rows = spark.createDataFrame([(str(k % 2), "u", at, at)], "site_id string, user_id string, visited_at timestamp, logged_at timestamp")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    streams.run_sessions_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state")
    assert session_rows(streams.read_sessions(spark, f"{scratch_dir}/out")) == expected_sessions([(k % 2, "u", at) for k, at in enumerate(moments)])
    assert len([x for x in (spark.read.text(f"{scratch_dir}/state/commits").inputFiles()) if x.rsplit("/", 1)[1].isdigit()]) == 1
