import math

import pytest
from pyspark.sql import functions as F

from tests import golden
from tidegraph.operators import graph as G
from tidegraph.operators import pagerank as PR
from tidegraph.operators.community import louvain, partition_modularity
from tidegraph.operators.evaluate import per_arm_metrics, top_k_predictions, truth_sets, user_precision_recall
from tidegraph.operators.experiment import ab_ctr
from tidegraph.operators.features import user_metrics
from tidegraph.operators.jaccard import jaccard_padded_recommendations, jaccard_recommendations
from tidegraph.operators.recommend import recommend
from tidegraph.sources.tables import SCHEMAS


def test_degrees_and_features(spark):
    users, edges, posts = golden.frames(spark)
    deg = {r.user_id: r for r in G.degrees(edges).collect()}
    feats = {r.user_id: r for r in user_metrics(users, edges, posts, golden.AS_OF).collect()}
    for uid, (out, inn, n_posts, recency, *_rest) in golden.EXPECTED.items():
        assert (deg[uid].out_degree, deg[uid].in_degree) == (out, inn)
        assert feats[uid].total_connections == out + inn
        assert feats[uid].post_count == n_posts
        assert feats[uid].recency_score == pytest.approx(recency)
    assert feats[7].total_connections == 0 and 7 not in deg


def test_directed_pagerank_loses_dangling_mass(spark):
    _, edges, _ = golden.frames(spark)
    ranks = {r.user_id: r.pagerank for r in PR.pagerank(edges, rounds=5).collect()}
    assert set(ranks) == set(golden.EXPECTED)
    for uid, expected in golden.EXPECTED.items():
        assert ranks[uid] == pytest.approx(expected[4], abs=1e-6)
    assert sum(ranks.values()) == pytest.approx(0.472584, abs=1e-6)


def test_redistributed_pagerank_sums_to_one(spark):
    _, edges, _ = golden.frames(spark)
    ranks = [r.pagerank for r in PR.pagerank(edges, rounds=5, dangling="redistribute").collect()]
    assert sum(ranks) == pytest.approx(1.0, abs=1e-12)


def test_undirected_pagerank(spark):
    _, edges, _ = golden.frames(spark)
    ranks = {r.user_id: r.pagerank for r in PR.pagerank_undirected(edges).collect()}
    for uid, expected in golden.EXPECTED.items():
        assert ranks[uid] == pytest.approx(expected[5], abs=1e-4)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)


def test_recommendations_match_hand_computed_scores(spark):
    users, edges, posts = golden.frames(spark)
    ranks = PR.pagerank(edges, rounds=5)
    metrics = user_metrics(users, edges, posts, golden.AS_OF)
    got = sorted((r.user_id, r.recommended_user_id, r.mutual_friends, r.experiment_variant,
                  r.recommendation_score) for r in recommend(edges, ranks, metrics, golden.WEIGHTS).collect())
    assert len(got) == len(golden.RECOMMENDATIONS)
    for g, e in zip(got, golden.RECOMMENDATIONS):
        assert g[:4] == e[:4]
        assert g[4] == pytest.approx(e[4], abs=1e-5)


def test_clustering_and_triangles(spark):
    _, edges, _ = golden.frames(spark)
    cc = {r.user_id: r for r in G.clustering_coefficients(G.undirected_edges(edges)).collect()}
    for uid, expected in golden.EXPECTED.items():
        assert cc[uid].coefficient == pytest.approx(expected[6])
    summary = G.clustering_summary(G.clustering_coefficients(G.undirected_edges(edges))).first()
    # users 1-4 form a complete graph: four triangles
    assert summary.vertices == 6 and summary.triangles == 4


def test_jaccard(spark):
    _, edges, _ = golden.frames(spark)
    pairs = G.undirected_edges(edges)
    got = {(r.user_id, r.recommended_user_id): r.jaccard for r in jaccard_recommendations(pairs).collect()}
    expected = {**golden.JACCARD, **{(v, u): s for (u, v), s in golden.JACCARD.items()}}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)
    padded = jaccard_padded_recommendations(pairs).collect()
    # every account has four non-neighbours at most; zeros fill the rest
    per_user = {}
    for r in padded:
        per_user.setdefault(r.user_id, []).append((r.recommended_user_id, r.jaccard))
    assert per_user[1] == [(5, 0.25), (6, 0.25)]
    assert per_user[5] == [(4, 0.5), (1, 0.25), (2, 0.25)]


def test_louvain_finds_best_partition(spark):
    _, edges, _ = golden.frames(spark)
    pairs = G.undirected_edges(edges)
    communities = {r.user_id: r.community for r in louvain(pairs).collect()}
    assert communities == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5}
    mod = partition_modularity(pairs, louvain(pairs)).collect()
    assert mod[0].modularity == pytest.approx(10 / 81)
    assert sorted((r.community, r.members, r.internal_edges, r.degree_sum) for r in mod) == [
        (1, 4, 6, 14), (5, 2, 1, 4)]


def test_evaluation_keeps_ties_and_drops_cold_viewers(spark):
    preds = spark.createDataFrame(
        [(2, 10, .9), (2, 11, .5), (2, 12, .5), (2, 13, .1), (3, 10, .7), (5, 10, .3)],
        "user_id bigint, recommended_user_id bigint, recommendation_score double")
    test = spark.createDataFrame([(2, 10), (2, 11), (2, 12), (2, 14), (3, 11), (4, 10)],
                                 "user_a bigint, user_b bigint")
    per_user = user_precision_recall(top_k_predictions(preds, 2), truth_sets(test), 2)
    got = {r.experiment_variant: (r.precision_at_k, r.recall) for r in per_arm_metrics(per_user, 2).collect()}
    assert got == {"control": (1.5, 0.75), "treatment": (0.0, 0.0)}


def test_evaluation_with_ties_broken_and_cold_viewers(spark):
    preds = spark.createDataFrame(
        [(2, 10, .9), (2, 11, .5), (2, 12, .5), (2, 13, .1), (3, 10, .7), (5, 10, .3)],
        "user_id bigint, recommended_user_id bigint, recommendation_score double")
    test = spark.createDataFrame([(2, 10), (2, 11), (2, 12), (2, 14), (3, 11), (4, 10)],
                                 "user_a bigint, user_b bigint")
    per_user = user_precision_recall(top_k_predictions(preds, 2, ties="break"), truth_sets(test), 2,
                                     include_cold=True)
    got = {r.experiment_variant: (r.precision_at_k, r.recall) for r in per_arm_metrics(per_user, 2).collect()}
    assert got == {"control": (0.5, 0.25), "treatment": (0.0, 0.0)}


def test_click_through_rate_trusts_the_logged_arm(spark):
    rows = [(1, 2, 10, "treatment", "impression", None), (2, 2, 10, "treatment", "click", None),
            (3, 4, 12, "control", "impression", None), (4, 4, 12, "control", "click", None),
            (5, 6, 15, "control", "impression", None)]
    log = spark.createDataFrame(rows, SCHEMAS["engagements"])
    got = [tuple(r) for r in ab_ctr(log).collect()]
    assert got == [("treatment", 1, 1, 100.0), ("control", 2, 1, 50.0)]


def test_ctr_rounds_half_away_from_zero(spark):
    # 1 click in 8 impressions is 12.5 exactly; 1 in 3 is 33.333...
    rows = [(i, 2, 3, "a", "impression", None) for i in range(8)] + [(9, 2, 3, "a", "click", None)]
    rows += [(20 + i, 2, 3, "b", "impression", None) for i in range(3)] + [(30, 2, 3, "b", "click", None)]
    got = {r.experiment_variant: r.ctr_percentage for r in ab_ctr(spark.createDataFrame(rows, SCHEMAS["engagements"])).collect()}
    assert got == {"a": 12.5, "b": 33.33}
    assert not math.isnan(got["a"])


def test_empty_graph_gives_no_ranks(spark):
    empty = spark.createDataFrame([], "user_a bigint, user_b bigint")
    assert PR.pagerank(empty).count() == 0
    assert G.degrees(empty).count() == 0
