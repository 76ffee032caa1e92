from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import sites as P
from quarry.plans import sites_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (P.site_visits_clean, Q.SITE_VISITS_CLEAN_SQL),
    (P.site_user_visit_counts, Q.SITE_USER_VISIT_COUNTS_SQL),
    (P.site_visitor_counts, Q.SITE_VISITOR_COUNTS_SQL),
    (P.site_candidate_pairs, Q.SITE_CANDIDATE_PAIRS_SQL),
    (P.site_similarity_overlap, Q.SITE_SIMILARITY_OVERLAP_SQL),
    (P.site_pairs_above_threshold, Q.SITE_PAIRS_ABOVE_THRESHOLD_SQL),
    (P.site_top_similar, Q.SITE_TOP_SIMILAR_SQL),
    (P.site_similarity, Q.SITE_SIMILARITY_SQL),
    (P.site_user_postings, Q.SITE_USER_POSTINGS_SQL),
    (P.site_feature_vectors, Q.SITE_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_recommendations_match_sql(spark, sf001):
    assert_same(P.site_recommendations(spark, sf001), sf001, Q.SITE_RECOMMENDATIONS_SQL)


def _visits(spark, rows):
    return spark.createDataFrame(rows, "site_id string, user_id string")


# The five sites and four users of the original similarity example.
EXAMPLE = [("1", "a"), ("1", "b"), ("1", "c"), ("2", "b"), ("2", "c"), ("2", "d"),
           ("3", "a"), ("3", "a"), ("3", "d"), ("4", "b"), ("4", "b"), ("5", "c"), ("5", "c")]


def test_example_once_membership(spark):
    visits = P.clean_visits(_visits(spark, EXAMPLE))
    got = {(r.left_id, r.right_id): r.jaccard for r in P.similarity_all_pairs(visits).collect()}
    assert len(got) == 20
    for a, b in [(1, 2), (2, 1)]:
        assert got[(a, b)] == 0.5
    assert got[(2, 3)] == got[(3, 2)] == pytest.approx(1 / 3)
    assert math.isnan(got[(4, 5)]) and math.isnan(got[(5, 4)])
    assert sum(1 for v in got.values() if v == 0.0) == 14
    vectors = {r.site_id: list(r.indices) for r in P.feature_vectors(visits).collect()}
    assert vectors == {1: [0, 1, 2], 2: [1, 2, 3], 3: [3], 4: [], 5: []}


def test_empty_sets_as_null(spark):
    visits = P.clean_visits(_visits(spark, EXAMPLE))
    got = {(r.left_id, r.right_id): r.jaccard for r in P.similarity_all_pairs(visits, empty=None).collect()}
    assert got[(4, 5)] is None and got[(1, 2)] == 0.5
    scored = {(r.left_id, r.right_id): r.jaccard
              for r in P.similarity_all_pairs(visits, membership="any").collect()}
    assert scored[(1, 3)] == 0.25 and scored[(4, 5)] == 0.0


def test_example_any_membership(spark):
    visits = P.clean_visits(_visits(spark, EXAMPLE))
    got = {(r.left_id, r.right_id): r.jaccard for r in P.overlap_scores(visits).collect()}
    assert got[(1, 3)] == 0.25 and got[(2, 3)] == 0.25


def test_validation_rules(spark):
    raw = _visits(spark, [("0103", "u"), ("103", "u"), (" 5", "x"), ("home", "y"), (None, "z"),
                          ("+7", ""), ("7", None), ("99999999999999999999", "w"), ("-2", "U")])
    got = sorted((r.site_id, r.user_id) for r in P.clean_visits(raw).collect())
    assert got == [(-2, "U"), (7, ""), (103, "u"), (103, "u")]
    reasons = sorted(r.reason for r in P.quarantined_visits(raw).collect())
    assert reasons == ["site"] * 4 + ["user"]


def test_salted_pairs_equal_plain(spark):
    from quarry.operators import similarity as S
    rows = [(s, "hot") for s in range(40)] + [(s, f"u{s % 7}") for s in range(40)]
    members = spark.createDataFrame(rows, "site_id long, user_id string")
    plain = S.candidate_pairs(members, "site_id", "user_id", hot_degree=10**9)
    salted = S.candidate_pairs(members, "site_id", "user_id", hot_degree=5, salt_buckets=4)
    assert sorted(plain.collect()) == sorted(salted.collect())
    assert plain.count() == 40 * 39


def test_dense_index_many_slices(spark):
    from quarry.operators.ranking import dense_index
    values = [f"v{i:04d}" for i in range(500)] + ["", "A", "a"]
    df = spark.createDataFrame([(v,) for v in values * 2], "x string")
    got = {r["x"]: r["index"] for r in dense_index(df, "x", num_partitions=7).collect()}
    assert got == {v: i for i, v in enumerate(sorted(set(values)))}


def test_clusters_match_brute_force(spark, sf001):
    got = {r.site_id: (r.cluster_id, r.cluster_size) for r in P.site_similarity_clusters(spark, sf001).collect()}
    _, sites = duck(sf001, Q.SITE_VISITOR_COUNTS_SQL)
    _, edges = duck(sf001, Q.SITE_PAIRS_ABOVE_THRESHOLD_SQL)
    parent = {s[0]: s[0] for s in sites}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {s: find(s) for s in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {s: (c, sizes[c]) for s, c in comp.items()}


def test_minhash_error_bounds(spark, sf001):
    est = {(r.left_id, r.right_id): r.jaccard_est for r in P.site_similarity_minhash(spark, sf001).collect()}
    exact = {(r.left_id, r.right_id): r.jaccard
             for r in P.site_similarity_overlap(spark, sf001).where(F.col("left_id") < F.col("right_id")).collect()}
    strong = [p for p, j in exact.items() if j >= 0.7]
    assert sum(1 for p in strong if p in est) >= 0.95 * len(strong)
    assert all(exact.get(p, 0.0) >= 0.3 for p in est)
    close = sum(1 for p, e in est.items() if abs(e - exact.get(p, 0.0)) <= 0.1)
    assert close >= 0.95 * len(est)
    again = {(r.left_id, r.right_id): r.jaccard_est for r in P.site_similarity_minhash(spark, sf001).collect()}
    assert again == est


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {r.site_id: (r.n_visits, r.n_users_approx)
              for r in P.site_distinct_visitors_approx(spark, sf001).collect()}
    exact = {r.site_id: (r.n_visits, r.n_users) for r in P.site_visitor_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for s, (n, u) in exact.items():
        assert approx[s][0] == n and abs(approx[s][1] - u) <= 0.05 * u


def test_count_matrix_blocks_restore_the_full_matrix(spark):
    visits = P.clean_visits(_visits(spark, EXAMPLE))
    got = {}
    for r in P.count_matrix(visits, block_users=2).collect():
        assert {i // 2 for i in r.user_index} == {r.block}
        for i, n in zip(r.user_index, r.counts):
            got.setdefault(r.site_id, [0] * 4)[i] = n
    assert got == {1: [1, 1, 1, 0], 2: [0, 1, 1, 1], 3: [2, 0, 0, 1], 4: [0, 2, 0, 0], 5: [0, 0, 2, 0]}


def test_components_on_a_long_chain(spark):
    from quarry.operators.graph import connected_components
    n = 40
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(100,), (101,)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(101, 100)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(n)}, 100: 100, 101: 100}


def test_site_ids_with_a_line_break_are_invalid(spark):
    visits = _visits(spark, [("103", "a"), ("103\n", "b"), ("103\r", "c")])
    assert [r.user_id for r in P.clean_visits(visits).collect()] == ["a"]


def test_recommendations_are_not_shuffled_after_scoring(spark):
    visits = P.clean_visits(_visits(spark, EXAMPLE))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = P.recommendations(visits)._jdf.queryExecution().sparkPlan().toString()
        physical = P.recommendations(visits)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    above_scores = physical.split("BroadcastHashJoin")[0]
    assert "Exchange hashpartitioning" not in above_scores
