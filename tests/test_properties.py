"""Properties on small random graphs, checked against brute force in Python."""

import itertools
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidegraph.operators import graph as G
from tidegraph.operators.jaccard import dense_index, jaccard_recommendations
from tidegraph.operators.recommend import mutual_friends, two_hop_paths

edge_lists = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _adjacency(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


@SETTINGS
@given(edges=edge_lists)
def test_degrees_sum_to_twice_the_edges(spark, edges):
    df = spark.createDataFrame(edges, "user_a bigint, user_b bigint")
    rows = G.degrees(df).collect()
    assert sum(r.total_connections for r in rows) == 2 * len(edges)
    assert sum(r.out_degree for r in rows) == len(edges)


@SETTINGS
@given(edges=edge_lists)
def test_triangles_match_brute_force(spark, edges):
    adj = _adjacency(edges)
    expected = {v: sum(1 for x, y in itertools.combinations(sorted(n), 2) if y in adj[x]) for v, n in adj.items()}
    pairs = G.undirected_edges(spark.createDataFrame(edges, "user_a bigint, user_b bigint"))
    got = {r.user_id: r.triangles for r in G.clustering_coefficients(pairs).collect()}
    assert got == expected


@SETTINGS
@given(edges=edge_lists, heavy=st.integers(1, 6))
def test_jaccard_top_k_matches_brute_force(spark, edges, heavy):
    adj = _adjacency(edges)
    expected = {}
    for u in adj:
        cands = []
        for v in adj:
            if v == u or v in adj[u]:
                continue
            union = len(adj[u] | adj[v])
            common = len(adj[u] & adj[v])
            if union and common:
                cands.append((-common / union, v))
        expected[u] = [v for _, v in sorted(cands)[:3]]
    pairs = G.undirected_edges(spark.createDataFrame(edges, "user_a bigint, user_b bigint"))
    got = {}
    for r in sorted(jaccard_recommendations(pairs, 3, heavy_degree=heavy).collect(),
                    key=lambda r: (r.user_id, -r.jaccard, r.recommended_user_id)):
        got.setdefault(r.user_id, []).append(r.recommended_user_id)
    assert got == {u: v for u, v in expected.items() if v}


@SETTINGS
@given(edges=edge_lists)
def test_mutual_friends_count_paths(spark, edges):
    mult = Counter(edges)
    expected = Counter()
    for (a, b), m1 in mult.items():
        for (b2, c), m2 in mult.items():
            if b2 == b and a != c and (a, c) not in mult:
                expected[(a, c)] += m1 * m2
    df = spark.createDataFrame(edges, "user_a bigint, user_b bigint")
    got = {(r.user_id, r.recommended_user_id): r.mutual_friends for r in mutual_friends(df).collect()}
    assert got == dict(expected)
    summed = Counter()
    for r in two_hop_paths(df).collect():
        summed[(r.src, r.dst)] += r.paths
    assert dict(summed) == dict(expected)


def test_dense_index_numbers_ids_in_order(spark):
    ids = spark.createDataFrame([(i,) for i in [50, 3, 7, 3, 1000, 12]], "user_id bigint")
    got = sorted((r.idx, r.user_id) for r in dense_index(ids, "user_id").collect())
    assert got == [(0, 3), (1, 7), (2, 12), (3, 50), (4, 1000)]


def test_followers_of_one_account_recommend_the_smallest_ids(spark):
    leaves = 3000
    star = spark.range(1, leaves + 1).selectExpr("0L AS u", "id AS v")
    got = {}
    for r in jaccard_recommendations(star, 3).collect():
        got.setdefault(r.user_id, set()).add((r.recommended_user_id, r.jaccard))
    assert got == {u: {(v, 1.0) for v in [v for v in range(1, 5) if v != u][:3]} for u in range(1, leaves + 1)}
