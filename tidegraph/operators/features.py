"""Per-user activity and feature rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_literal(as_of: dt.datetime | str):
    """A ``TIMESTAMP_NTZ`` literal for the reference time of a run.

    Built from text, so neither the Python nor the session time zone can
    shift the wall-clock value.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def post_activity(posts: DataFrame) -> DataFrame:
    """``(user_id, post_count, latest_post_date)`` per non-null author.

    Every post counts, dated or not; the latest date ignores null dates.
    """
    return (posts.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("post_count"),
                 F.max("created_at").alias("latest_post_date")))


def recency_scores(activity: DataFrame, as_of) -> DataFrame:
    """``recency_score = 1 / (d + 1)`` with ``d`` calendar days from the latest
    post to ``as_of``; 0 without a dated post or when the latest post is on a
    later day than ``as_of``."""
    days = F.datediff(F.to_date(as_of_literal(as_of)), F.to_date("latest_post_date"))
    return activity.select(
        "user_id",
        F.when(F.col("latest_post_date").isNull() | (days < 0), F.lit(0.0))
        .otherwise(F.lit(1.0) / (days + 1).cast("double")).alias("recency_score"))


def user_metrics(users: DataFrame, edges: DataFrame, posts: DataFrame, as_of) -> DataFrame:
    """One feature row per user: total connections, post count and recency.

    ``users`` drives the output: users without edges or posts get zeros and
    endpoints or authors missing from ``users`` contribute nothing.
    """
    endpoints = edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    conn = endpoints.groupBy("user_id").agg(F.count("*").alias("total_connections"))
    activity = post_activity(posts)
    recency = recency_scores(activity, as_of)
    return (users.select("user_id", "name", "username")
            .join(conn, "user_id", "left")
            .join(activity.select("user_id", "post_count"), "user_id", "left")
            .join(recency, "user_id", "left")
            .select("user_id", "name", "username",
                    F.coalesce("total_connections", F.lit(0)).cast("long").alias("total_connections"),
                    F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
                    F.coalesce("recency_score", F.lit(0.0)).alias("recency_score")))
