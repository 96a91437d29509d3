"""Ranking weights learned from follows that happened.

Each candidate pair is an example with the four terms of its recommendation
score; those that became follows are positive.  A logistic model separates them
from the viewer's other candidates: terms count as differences from the viewer's
mean, so that only the order within a list matters.  Newton's method needs one
pass of sums over all examples per step and nothing else.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.functions.weights import WEIGHT_NAMES
from tidegraph.session import materialize

TERMS = ["mutual", "influence", "activity", "recency"]
STEPS = 25
# Keeps weights finite where a term separates the examples perfectly, as a share of all examples.
RIDGE = 1e-6


def score_terms(candidates: DataFrame) -> DataFrame:
    """``user_id, recommended_user_id`` and what each ranking weight is multiplied with, from pairs with ``candidate_features``."""
    return candidates.select("user_id", "recommended_user_id", F.col("mutual_friends").cast("double").alias("mutual"),
                             (F.col("pagerank") * 100).alias("influence"), (F.col("tc") + F.col("pc")).cast("double").alias("activity"),
                             F.col("rs").alias("recency"))


def labelled_examples(terms: DataFrame, follows: DataFrame) -> DataFrame:
    """``score_terms`` with ``followed``: whether the pair is in ``follows (user_id, recommended_user_id)``.

    Pairs and follows meet by viewer, where the viewer's means are taken too.
    """
    pair = ["user_id", "recommended_user_id"]
    marks = follows.select(*pair, *[F.lit(None).cast("double").alias(t) for t in TERMS], F.lit(1).alias("mark"))
    return (terms.select(*pair, *TERMS, F.lit(0).alias("mark")).unionByName(marks).repartition("user_id")
            .groupBy(*pair).agg(*[F.max(t).alias(t) for t in TERMS], (F.max("mark") > 0).alias("followed"))
            .where(F.col("mutual").isNotNull()))


def learn_weights(examples: DataFrame) -> dict | None:
    """Ranking weights from ``examples (user_id, mutual, influence, activity, recency, followed)``.

    Weights add up to one without their signs.  Without both positive and
    negative examples there is nothing to learn, and the result is None.
    """
    viewer = Window.partitionBy("user_id")
    # Terms and means repeat, so they take less room than their differences.
    centred = (materialize(examples.select(*TERMS, "followed", *[F.avg(t).over(viewer).alias(f"{t}_mean") for t in TERMS]))
               .select(F.col("followed").cast("double").alias("y"), *[(F.col(t) - F.col(f"{t}_mean")).alias(t) for t in TERMS]))
    first = centred.agg(F.count("*").alias("n"), F.sum("y").alias("positive"), *[F.sqrt(F.avg(F.col(t) * F.col(t))).alias(t) for t in TERMS]).first()
    if not first["n"] or not 0 < first["positive"] < first["n"]:
        return None
    scale = np.array([first[t] or 1.0 for t in TERMS] + [1.0])
    x = [F.col(t) / float(s) for t, s in zip(TERMS, scale)] + [F.lit(1.0)]
    size = len(x)
    weights = np.zeros(size)
    weights[-1] = np.log(first["positive"] / (first["n"] - first["positive"]))
    for _ in range(STEPS):
        chance = 1 / (1 + F.exp(-sum(float(w) * c for w, c in zip(weights, x))))
        sums = centred.withColumn("p", chance).agg(
            *[F.sum((F.col("y") - F.col("p")) * c) for c in x],
            *[F.sum(F.col("p") * (1 - F.col("p")) * x[i] * x[j]) for i in range(size) for j in range(size)]).first()
        ridge = RIDGE * first["n"] * np.append(np.ones(size - 1), 0)
        step = np.linalg.solve(np.array(sums[size:]).reshape(size, size) + np.diag(ridge + 1e-12), np.array(sums[:size]) - ridge * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-8:
            break
    learned = (weights / scale)[:-1]
    return dict(zip(WEIGHT_NAMES, (learned / (np.abs(learned).sum() or 1.0)).tolist()))
