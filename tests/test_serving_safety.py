"""Exact values and safe replacement of what is served, and loss-free event batches."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidegraph.functions.columns import ctr_percentage
from tidegraph.operators.serving import recommendation_lists
from tidegraph.sources import sinks
from tidegraph.streaming.live_updates import LiveUpdateJob


def test_ctr_rounds_once(spark):
    rows = [(5001, 10001, 50.0), (1, 3, 33.33), (1, 8, 12.5), (1, 1600, 0.06), (1, 800, 0.13), (0, 0, 0.0), (2, 3, 66.67)]
    df = spark.createDataFrame(rows, "clicks long, impressions long, want double")
    assert all(r["got"] == r["want"] for r in df.withColumn("got", ctr_percentage(F.col("clicks"), F.col("impressions"))).collect())


def test_cached_list_keeps_the_key_of_a_null_score(spark):
    recs = spark.createDataFrame([(1, 2, None), (1, 3, 4.5)], "user_id long, recommended_user_id long, score double")
    assert json.loads(recommendation_lists(recs).first()["recs_json"]) == [
        {"recommended_user_id": 3, "score": 4.5}, {"recommended_user_id": 2, "score": None}]


def test_table_is_readable_after_a_stop_at_every_step(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "served")
    assert sinks.read_published(spark, path) is None
    sinks.replace_table(spark, spark.range(3), path)
    kept = sinks.read_published(spark, path)

    def stop(*args):
        raise KeyboardInterrupt

    def fails_midway(batches):
        yield next(batches)
        raise ValueError("made up for the test")

    with pytest.raises(Exception):  # while rows are written
        sinks.replace_table(spark, spark.range(9).mapInArrow(fails_midway, "id long"), path)
    assert sinks.read_published(spark, path).count() == 3
    with monkeypatch.context() as patch:  # when all rows are written, before they are published
        calls = []
        real = sinks._jvm_fs
        patch.setattr(sinks, "_jvm_fs", lambda spark, p: stop() if p.endswith("_published") and calls.append(p) is None else real(spark, p))
        with pytest.raises(KeyboardInterrupt):
            sinks.replace_table(spark, spark.range(9), path)
    assert sinks.read_published(spark, path).count() == 3
    assert sinks.replace_table(spark, sinks.read_published(spark, path).union(spark.range(2)), path).count() == 5
    assert sinks.read_published(spark, path).count() == 5 and kept.count() == 3


def test_large_batch_applies_every_event_once(spark, workdir):
    source, data, out = (os.path.join(workdir, d) for d in ("events", "data", "out"))
    n = 100_000
    ids = spark.range(n)
    events = ids.select(F.md5(F.col("id").cast("string")).alias("event_id"), F.lit("2025-12-01").cast("timestamp_ntz").alias("ts"),
                        (F.col("id") % 997 + 1000).alias("user_a"), (F.col("id") % 499).alias("user_b"))
    events.union(events.limit(500)).repartition(7).write.parquet(source)  # some events arrive twice
    users = spark.range(2000).select(F.col("id").alias("user_id"), F.lit("").alias("name"), F.lit("").alias("username"),
                                     F.lit(0.0).alias("pagerank_score"))
    users.write.parquet(f"{data}/user_state.parquet")
    spark.createDataFrame([], "user_id long, recommended_user_id long, score double").write.parquet(f"{data}/rec_state.parquet")
    spark.createDataFrame([], "experiment_variant string, w_mutual double, w_influence double, w_activity double, w_recency double") \
        .write.parquet(f"{data}/ranking_weights.parquet")
    job = LiveUpdateJob(spark, data, out)
    job.run(source)
    total = job.current("user_state").agg(F.sum("pagerank_score")).first()[0]
    assert round(total / 0.02) == n
