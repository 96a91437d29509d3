"""The feed of accounts that follow one very popular author."""

import datetime as dt

from pyspark.sql import functions as F

from tidegraph.functions.columns import salted_self_join
from tidegraph.operators import engagement


def test_rows_of_a_much_followed_author_are_made_in_several_tasks(spark, monkeypatch):
    joined = []

    def small_parts(left, right, key, fanout):
        joined.append(salted_self_join(left, right, key, 10))
        return joined[-1]

    monkeypatch.setattr(engagement, "salted_self_join", small_parts)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        edges = spark.range(2, 502).select(F.col("id").alias("user_a"), F.lit(1).cast("long").alias("user_b"))
        posts = spark.createDataFrame([(i, 1, "text", dt.datetime(2025, 12, i)) for i in (1, 2, 3)],
                                      "post_id long, user_id long, content string, created_at timestamp_ntz")
        interactions = spark.createDataFrame([(9, 2, "like")], "user_id long, post_id long, type string")
        feed = engagement.ranked_feed(edges, posts, interactions, "2026-01-01", k=2)
        got = {(r["post_id"], r["n"]) for r in feed.groupBy("post_id").agg(F.count("*").alias("n")).collect()}
        tasks = joined[0].select(F.spark_partition_id()).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {(2, 500), (3, 500)}
    assert tasks > 1
