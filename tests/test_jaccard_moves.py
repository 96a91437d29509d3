"""Pairs of accounts with a shared neighbour are counted where they are formed."""

import re

from pyspark.sql import functions as F

from tidegraph.operators import jaccard


def test_pairs_are_not_shuffled_for_counting(spark, monkeypatch):
    plans = []
    materialize = jaccard.materialize

    def noted(df):
        if df.columns == ["user_id", "recommended_user_id", "jaccard"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(jaccard, "materialize", noted)
    monkeypatch.setattr(jaccard, "PART_PAIRS", 50)  # deals out the ring's lists and its busiest accounts
    ring = spark.range(300).select(F.col("id").alias("u"), F.explode(F.array(*[F.col("id") + step for step in (1, 2, 3, 4)])).alias("v"))
    got = {(r["user_id"], r["recommended_user_id"]): r["jaccard"] for r in jaccard.jaccard_recommendations(ring, 2).collect()}
    # 95 and 100 share 96 to 99; each has eight neighbours.
    assert got[100, 95] == got[100, 105] == 4 / 12
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, recommended_user_id#", plans[0])


def test_padding_computes_the_positive_scores_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def noted(user_id):
        seen.add(1)
        return user_id

    best = jaccard.jaccard_recommendations
    monkeypatch.setattr(jaccard, "jaccard_recommendations", lambda pairs, k: best(pairs, k).withColumn("user_id", F.udf(noted, "long")("user_id")))
    pairs = spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "u long, v long")
    got = {(r["user_id"], r["recommended_user_id"]) for r in jaccard.jaccard_padded_recommendations(pairs, 1).collect()}
    assert got == {(1, 3), (2, 4), (3, 1), (4, 1), (5, 1)}
    assert seen.value == 2
