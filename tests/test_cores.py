"""Cores of a graph, against peeling it node by node."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.graph import core_numbers
from quarry.plans import sites


def peeled(nodes, edges):
    around = {n: set() for n in nodes}
    for a, b in edges:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    cores, k = {}, 0
    while around:
        n = min(around, key=lambda x: len(around[x]))
        k = max(k, len(around[n]))
        cores[n] = k
        for other in around.pop(n):
            around[other].discard(n)
    return cores


def test_cores_equal_peeling(spark):
    """Dense and sparse parts, a star, a chain, loops, repeated edges and lone nodes."""
    choose = random.Random(8)
    edges = [(choose.randrange(25), choose.randrange(25)) for _ in range(150)]
    edges += [(choose.randrange(60), choose.randrange(60)) for _ in range(60)]
    edges += [(60, k) for k in range(61, 80)] + [(k, k + 1) for k in range(80, 88)] + [(3, 3), *edges[:9]]
    nodes = list(range(95))
    got = core_numbers(spark.createDataFrame([(n,) for n in nodes + [5]], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    rows = got.collect()
    assert len(rows) == len(nodes) and {r.id: r.core for r in rows} == peeled(nodes, edges)


def test_site_cores(spark, sf001):
    visits = sites.site_visits_clean(spark, sf001)
    pairs = sites.overlap_scores(visits).where((F.col("left_id") < F.col("right_id")) & (F.col("jaccard") >= 0.1)).collect()
    edges = [(r.left_id, r.right_id) for r in pairs]
    got = {r.site_id: (r.n_similar, r.core) for r in sites.site_cores(spark, sf001).collect()}
    assert {n: core for n, (_, core) in got.items()} == peeled(got, edges) and max(core for _, core in got.values()) > 1
    assert sum(n for n, _ in got.values()) == 2 * len(edges)


def test_no_visits(spark):
    assert sites.similarity_cores(spark.createDataFrame([], "site_id long, user_id string")).count() == 0
