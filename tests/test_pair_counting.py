"""Candidate pairs are counted alike when hubs are split and dealt out, and learn their facts on the way."""

import random
from collections import Counter

from tidegraph.operators import recommend
from tidegraph.operators.learn import TERMS, labelled_examples
from tidegraph.operators.evaluate import user_precision_recall
from tidegraph.operators.serving import upsert_recommendations


def test_split_hubs_facts_and_communities(spark, monkeypatch):
    monkeypatch.setattr(recommend, "LIST_LENGTH", 3)
    monkeypatch.setattr(recommend, "DEALT_FOLLOWERS", 5)
    rng = random.Random(3)
    rows = [(rng.randrange(40), int(40 * rng.random() ** 2)) for _ in range(260)]
    facts, groups = {v: v / 7 for v in range(40) if v % 9}, {v: v % 3 for v in range(40)}
    want = Counter()
    for a, b in rows:
        for b2, c in rows:
            if b == b2 and a != c and (a, c) not in set(rows) and c in facts:
                want[a, c] += 1
    edges = spark.createDataFrame(rows, "user_a long, user_b long")
    about = spark.createDataFrame(list(facts.items()), "recommended_user_id long, pagerank double")
    got = recommend.mutual_friends(edges, facts=about).collect()
    assert sorted(map(tuple, got)) == sorted((a, c, n, facts[c]) for (a, c), n in want.items())
    communities = spark.createDataFrame(list(groups.items()), "user_id long, community long")
    inside = recommend.mutual_friends(edges, facts=about, communities=communities).collect()
    assert sorted(map(tuple, inside)) == sorted((a, c, n, facts[c], groups[a]) for (a, c), n in want.items() if groups[a] == groups[c])


def test_follows_mark_examples_and_add_none(spark):
    terms = spark.createDataFrame([(1, 2, 1.0, 2.0, 3.0, 4.0), (1, 3, 1.0, 0.0, 0.0, 0.0)], "user_id long, recommended_user_id long, " + ", ".join(f"{t} double" for t in TERMS))
    follows = spark.createDataFrame([(1, 2), (1, 9), (5, 2)], "user_id long, recommended_user_id long")
    assert sorted((r[1], r["followed"]) for r in labelled_examples(terms, follows).collect()) == [(2, True), (3, False)]


def test_predictions_are_computed_once(spark):
    drawn = spark.sparkContext.accumulator(0)
    predictions = spark.createDataFrame(spark.sparkContext.parallelize([(1, 2), (1, 3), (4, 5)], 1).map(lambda r: (drawn.add(1), r)[1]), "user_id long, recommended_user_id long")
    truth = spark.createDataFrame([(1, 3), (1, 7), (6, 5)], "user_id long, recommended_user_id long")
    assert [tuple(r) for r in user_precision_recall(predictions, truth, 10).collect()] == [(1, 1, 0.1, 0.5)]
    assert drawn.value == 3


def test_only_unknown_viewers_are_left_out(spark):
    old = spark.createDataFrame([(1, 2, 0.5), (1, 9, 0.1)], "user_id long, recommended_user_id long, score double")
    new = spark.createDataFrame([(1, 2, 0.7), (3, 2, 0.9)], "user_id long, recommended_user_id long, recommendation_score double")
    merged = upsert_recommendations(old, new, spark.createDataFrame([(1,)], "user_id long"))
    assert sorted(map(tuple, merged.collect())) == [(1, 2, 0.7), (1, 9, 0.1)]
    assert "LeftSemi" not in merged._jdf.queryExecution().optimizedPlan().toString()
