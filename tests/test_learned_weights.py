"""Weights learned from follows bring back the ones that made them."""

import numpy as np

from tidegraph.functions.weights import WEIGHT_NAMES
from tidegraph.operators.learn import learn_weights

SCHEMA = "user_id long, mutual double, influence double, activity double, recency double, followed boolean"


def test_recovers_the_weights_behind_the_follows(spark):
    rng = np.random.default_rng(2)
    true = np.array([0.5, -0.2, 0.02, 0.28])
    terms = rng.standard_normal((40_000, 4)) * [1, 2, 20, 1] + [3, 5, 100, 0]
    viewers = rng.integers(0, 400, len(terms))
    chance = 1 / (1 + np.exp(-(terms - terms.mean(axis=0)) @ true * 4 + 2))
    followed = rng.random(len(terms)) < chance
    rows = [(int(u), *map(float, t), bool(f)) for u, t, f in zip(viewers, terms, followed)]
    learned = learn_weights(spark.createDataFrame(rows, SCHEMA))
    assert np.allclose([learned[name] for name in WEIGHT_NAMES], true, atol=0.02)


def test_nothing_to_learn_from(spark):
    assert learn_weights(spark.createDataFrame([], SCHEMA)) is None
    assert learn_weights(spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0, False)], SCHEMA)) is None
    same = learn_weights(spark.createDataFrame([(1, 1.0, 1.0, 1.0, 1.0, False), (1, 1.0, 1.0, 1.0, 1.0, True)], SCHEMA))
    assert set(same.values()) == {0.0}
