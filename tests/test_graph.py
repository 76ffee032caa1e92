from __future__ import annotations

import random

import pytest

from quarry.operators.graph import connected_components


def _by_search(nodes, edges):
    near = {n: {n} for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        waiting = [] if start in found else [start]
        while waiting:
            if (at := waiting.pop()) not in found:
                found[at] = start
                waiting += near[at]
    return found


def _components(spark, nodes, edges):
    labelled = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                    spark.createDataFrame(edges, "src string, dst string")).collect()
    got = {r.id: r.component for r in labelled}
    assert len(got) == len(labelled)
    return got


@pytest.mark.parametrize("edges", [30, 70])
def test_components_of_random_graphs(spark, edges):
    """Edges may repeat, in either direction, or lead back to their own node; nodes may repeat too."""
    draw = random.Random(edges)
    nodes = [f"{draw.choice('abé')}{n}" for n in range(70)]
    links = [tuple(draw.choices(nodes, k=2)) for _ in range(edges)]
    links += [(b, a) for a, b in links[:5]] + links[5:10] + [(nodes[0], nodes[0])]
    assert _components(spark, nodes + nodes[:9], links) == _by_search(nodes, links)


def test_components_of_hubs_and_without_edges(spark):
    leaves = [f"m{n:02d}" for n in range(30)]
    links = [("z", leaf) for leaf in leaves[:15]] + [("a", leaf) for leaf in leaves[14:29]]
    want = {n: "a" for n in ["a", "z", *leaves[:29]]} | {"m29": "m29"}
    assert _components(spark, ["a", "z", *leaves], links) == want
    assert _components(spark, ["a", "b"], []) == {"a": "a", "b": "b"}


def test_no_step_shuffles_more_than_the_edges_and_their_parents(spark, monkeypatch):
    shuffles, frame = [], type(spark.range(1))
    kept = frame.checkpoint

    def checkpoint(df, *args, **named):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return kept(df, *args, **named)
    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    assert _components(spark, "abcd", [("c", "b"), ("b", "a")]) == {"a": "a", "b": "a", "c": "a", "d": "d"}
    assert len(shuffles) > 2 and max(shuffles) <= 2
