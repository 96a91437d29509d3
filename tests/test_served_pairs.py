"""Candidate pairs are stored side by side and know whether they are served already."""

import random

from pyspark.sql import functions as F

from tidegraph.operators.recommend import mutual_friends
from tidegraph.operators.serving import upsert_recommendations


def made_up_follows(spark, accounts=400, follows=6_000):
    rng = random.Random(11)
    return spark.createDataFrame([(rng.randrange(accounts), rng.randrange(accounts)) for _ in range(follows)], "user_a long, user_b long")


def test_pairs_of_a_candidate_lie_side_by_side(spark):
    pairs = mutual_friends(made_up_follows(spark)).withColumn("at", F.monotonically_increasing_id())
    in_order = [r["recommended_user_id"] for r in pairs.collect()]
    runs = 1 + sum(a != b for a, b in zip(in_order, in_order[1:]))
    assert runs < len(in_order) / 20


def test_served_pairs_are_marked_and_replaced(spark):
    follows = made_up_follows(spark, 60, 300)
    plain = {tuple(r) for r in mutual_friends(follows).collect()}
    pairs = sorted((a, c) for a, c, _ in plain)
    old = {**{p: 1.0 for p in pairs[::3]}, (1, 1): 2.0, (1, 9_999): 3.0, (9_999, 1): 4.0}
    rec_state = spark.createDataFrame([(*p, s) for p, s in old.items()], "user_id long, recommended_user_id long, score double")
    marked = mutual_friends(follows, served=rec_state)
    rows = marked.collect()
    assert {tuple(r)[:3] for r in rows} == plain and len(rows) == len(plain)
    assert {(r["user_id"], r["recommended_user_id"]) for r in rows if r["served"]} == set(pairs[::3])

    viewers = spark.createDataFrame([(i,) for i in range(50)], "user_id long")
    recs = marked.withColumn("recommendation_score", F.lit(7.0))
    merged = {(r[0], r[1]): r[2] for r in upsert_recommendations(rec_state, recs, viewers).collect()}
    assert merged == old | {p: 7.0 for p in pairs if p[0] < 50}
