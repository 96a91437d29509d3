"""Engagement scoring, the weighted interaction graph, composite influence,
the time-decayed feed and the daily score trend."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.functions.columns import interaction_type, interaction_weight, salted_self_join
from tidegraph.operators.features import as_of_literal
from tidegraph.session import materialize

# An author's feed rows are dealt out to tasks in parts of about the square of this.
FEED_FANOUT = 1_000


def _post_counts(posts: DataFrame, interactions: DataFrame, *post_cols: str) -> DataFrame:
    t = interaction_type("type")
    counts = (interactions.where(F.col("post_id").isNotNull())
              .groupBy("post_id")
              .agg(F.count_if(t == "like").alias("likes"),
                   F.count_if(t == "comment").alias("comments"),
                   F.count_if(t == "share").alias("shares")))
    zero = F.lit(0).cast("long")
    return (posts.select("post_id", "user_id", *post_cols).join(counts, "post_id", "left")
            .select("post_id", "user_id",
                    F.coalesce("likes", zero).alias("likes"),
                    F.coalesce("comments", zero).alias("comments"),
                    F.coalesce("shares", zero).alias("shares"), *post_cols)
            .withColumn("engagement_score",
                        F.col("likes") + F.col("comments") * 2 + F.col("shares") * 3))


def post_engagement_scores(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Likes, comments, shares and ``likes + 2*comments + 3*shares`` per post.

    Interactions are counted per post first (a hot post collapses map-side),
    then attached to every post; posts without interactions get zeros and
    interactions on unknown posts are ignored.
    """
    return _post_counts(posts, interactions)


def author_engagement_scores(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Posts and total engagement received per non-null author."""
    return (post_engagement_scores(posts, interactions)
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("posts"),
                 F.sum("engagement_score").cast("long").alias("engagement_score")))


def interaction_graph(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Weighted actor -> author graph ``(user_a, user_b, weight)``.

    Interaction weights are summed per ``(actor, post)`` before the join to
    posts, self-links are dropped and only positive totals are kept.
    """
    per_post = (interactions.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
                .groupBy(F.col("user_id").alias("user_a"), "post_id")
                .agg(F.sum(interaction_weight("type")).alias("w")))
    authors = posts.where(F.col("user_id").isNotNull()).select("post_id", F.col("user_id").alias("user_b"))
    return (per_post.join(authors, "post_id")
            .where(F.col("user_a") != F.col("user_b"))
            .groupBy("user_a", "user_b").agg(F.sum("w").cast("long").alias("weight"))
            .where(F.col("weight") > 0))


# Composite influence term weights: PageRank, engagement, centrality, recency.
COMPOSITE_WEIGHTS = {"pagerank": 0.4, "engagement": 0.3, "centrality": 0.2, "recency": 0.1}


def composite_influence(users: DataFrame, ranks: DataFrame, engagement: DataFrame,
                        centrality: DataFrame, recency: DataFrame) -> DataFrame:
    """``0.4 p + 0.3 e + 0.2 c + 0.1 r`` per user, each term divided by its
    maximum over the users (a term whose maximum is 0 contributes 0).

    The terms are written once and read for both the maxima and the scores.
    The four maxima come from one aggregate row joined back as a broadcast
    scalar, so nothing is collected to the driver.
    """
    terms = (users.select("user_id")
             .join(ranks.select("user_id", F.col("pagerank").alias("p")), "user_id", "left")
             .join(engagement.select("user_id", F.col("engagement_score").cast("double").alias("e")),
                   "user_id", "left")
             .join(centrality.select("user_id", F.col("centrality").alias("c")), "user_id", "left")
             .join(recency.select("user_id", F.col("recency_score").alias("r")), "user_id", "left")
             .select("user_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("p", "e", "c", "r")]))
    terms = materialize(terms)
    maxima = terms.agg(*[F.max(c).alias(f"max_{c}") for c in ("p", "e", "c", "r")])
    weights = dict(zip(("p", "e", "c", "r"), COMPOSITE_WEIGHTS.values()))
    score = F.lit(0.0)
    for c, w in weights.items():
        m = F.col(f"max_{c}")
        score = score + F.when(m > 0, F.lit(w) * (F.col(c) / m)).otherwise(F.lit(0.0))
    return terms.crossJoin(F.broadcast(maxima)).select("user_id", score.alias("score"))


def _age_days(ts_col: str, as_of) -> F.Column:
    """Fractional days from ``ts_col`` to ``as_of``, on wall-clock time (no zone)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(ts_col), as_of_literal(as_of))
    return micros.cast("double") / 86400e6


def ranked_feed(edges: DataFrame, posts: DataFrame, interactions: DataFrame, as_of,
                half_life_days: float = 7.0, k: int = 20) -> DataFrame:
    """Every viewer's top ``k`` posts of followed accounts.

    ``score = follows(u -> x) * engagement(p) * exp(-ln 2 * age / half_life)``
    for posts dated at or before ``as_of``; ties by newer post, then post id.

    The weight is constant for a (viewer, author) pair, so an author's posts
    rank the same way in every follower's feed.  Each author's posts are cut
    to their best ``k`` before the join with the followers, which bounds the
    join at ``k`` rows per follow edge.  The rows of a much followed author
    are made and sorted in several tasks.
    """
    lam = math.log(2.0) / half_life_days
    as_of_col = as_of_literal(as_of)
    eligible = (_post_counts(posts, interactions, "created_at")
                .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
                       & (F.col("created_at") <= as_of_col))
                .withColumn("decay", F.exp(F.lit(-lam) * _age_days("created_at", as_of)))
                .withColumn("base", F.col("engagement_score") * F.col("decay")))
    order = [F.col("base").desc(), F.col("created_at").desc(), F.col("post_id").asc()]
    per_author = materialize(eligible.withColumn("_rn", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
                             .where(F.col("_rn") <= k)
                             .select(F.col("user_id").alias("author_id"), "post_id", "created_at",
                                     "engagement_score", "decay"))
    follows = materialize(edges.where(F.col("user_a") != F.col("user_b"))
                          .groupBy(F.col("user_a").alias("user_id"), F.col("user_b").alias("author_id"))
                          .agg(F.count("*").alias("weight")))
    scored = (salted_self_join(follows, per_author, "author_id", FEED_FANOUT)
              .withColumn("score", (F.col("weight") * F.col("engagement_score")).cast("double") * F.col("decay")))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("created_at").desc(),
                                              F.col("post_id").asc())
    return (scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .select("user_id", "post_id", "author_id", "created_at", "score"))


def score_trend(snapshots: DataFrame) -> DataFrame:
    """Per user and day: peak score, when it peaked, daily mean and the change
    against the user's previous day with data.  Rows without a score or a time are ignored."""
    daily = (snapshots.dropna(subset=["pagerank_score", "recorded_at"])
             .withColumn("day", F.to_date("recorded_at"))
             .groupBy("user_id", "day")
             .agg(F.max("pagerank_score").alias("peak"),
                  F.min_by("recorded_at", F.struct(-F.col("pagerank_score"), F.col("recorded_at"))).alias("peak_ts"),
                  F.avg("pagerank_score").alias("avg")))
    prev = F.lag("avg").over(Window.partitionBy("user_id").orderBy("day"))
    return daily.select("user_id", "day", "peak", "peak_ts", "avg",
                        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
                        .otherwise(F.lit(100.0) * (F.col("avg") - prev) / prev).alias("change_pct"))
