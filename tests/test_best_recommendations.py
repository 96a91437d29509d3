"""The cut to each viewer's best recommendations scores few pairs and loses none of them."""

import random

import pytest

from tidegraph.functions.weights import resolve_weights
from tidegraph.operators import recommend as module
from tidegraph.operators.recommend import mutual_friends, promising_candidates, recommend, top_per_user


def test_same_rows_from_fewer_pairs_around_hubs(spark):
    rng = random.Random(12)
    hubs = range(4)
    rows = [(rng.randrange(400), rng.choice(hubs)) for _ in range(500)] + [(h, rng.randrange(400)) for h in hubs for _ in range(200)]
    rows += [(rng.randrange(400), int(400 * rng.random() ** 3)) for _ in range(900)]
    edges = spark.createDataFrame(rows, "user_a long, user_b long")
    ids = sorted({v for row in rows for v in row})
    followers = {v: sum(b == v for _, b in rows) for v in ids}
    ranks = spark.createDataFrame([(v, followers[v] / len(rows)) for v in ids if v % 50], "user_id long, pagerank double")
    metrics = spark.createDataFrame([(v, 20 * followers[v], v % 3, 1.0) for v in ids if v % 7], "user_id long, total_connections long, post_count long, recency_score double")
    weights = resolve_weights(overrides={"treatment": {"w_mutual": 2.0, "w_influence": 0.0, "w_activity": 0.0, "w_recency": 0.5}})
    best = lambda df: sorted(tuple(r) for r in df.collect())
    assert best(recommend(edges, ranks, metrics, weights, 5)) == best(top_per_user(recommend(edges, ranks, metrics, weights), "recommendation_score", 5))
    control = "user_id % 2 = 0"
    scored = promising_candidates(edges, ranks, metrics, weights, 5).where(control).count()
    assert scored < mutual_friends(edges).where(control).count() / 3


@pytest.mark.parametrize("length, dealt", [(1_000, 10_000), (6, 12)])
def test_only_the_best_pairs_are_moved_on(spark, monkeypatch, length, dealt):
    monkeypatch.setattr(module, "LIST_LENGTH", length)
    monkeypatch.setattr(module, "DEALT_FOLLOWERS", dealt)
    rng = random.Random(5)
    edges = spark.createDataFrame([(int(300 * rng.random() ** 2), int(300 * rng.random() ** 2)) for _ in range(3000)], "user_a long, user_b long")
    ranks = spark.createDataFrame([(v, rng.random()) for v in range(300)], "user_id long, pagerank double")
    metrics = spark.createDataFrame([(v, v % 9, v % 3, rng.random()) for v in range(280)], "user_id long, total_connections long, post_count long, recency_score double")
    weights = resolve_weights()
    best = sorted(tuple(r) for r in recommend(edges, ranks, metrics, weights, 5).collect())
    assert best == sorted(tuple(r) for r in top_per_user(recommend(edges, ranks, metrics, weights), "recommendation_score", 5).collect())
    if dealt > 3000:
        assert promising_candidates(edges, ranks, metrics, weights, 5).count() == len(best)
