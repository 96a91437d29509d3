"""Jobs over the engagement log read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegraph.functions.columns import ctr_percentage, interaction_weight
from tidegraph.streaming.batches import read_batches, write_batch
from tidegraph.streaming.edges import _run
from tidegraph.streaming.sources import read_stream

ENGAGEMENT_COLUMNS = ["id", "user_id", "recommended_user_id", "experiment_variant", "interaction_type", "timestamp"]
REQUIRED = ["user_id", "recommended_user_id", "experiment_variant", "interaction_type"]


def ctr_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Per micro-batch, impressions and clicks per logged arm of rows with a new id."""
    stream = read_stream(spark, source, "engagements", max_files_per_trigger).dropDuplicates(["id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        t = F.col("interaction_type")
        counts = batch.groupBy("experiment_variant").agg(
            F.count_if(t == "impression").alias("impressions"), F.count_if(t == "click").alias("clicks"))
        write_batch(counts, os.path.join(out_dir, "ctr_counts"), batch_id)

    return _run(stream.writeStream.foreachBatch(apply), os.path.join(out_dir, "_checkpoint"), available_now)


def running_ctr(spark: SparkSession, out_dir: str) -> DataFrame:
    """Click-through rate per logged arm over everything streamed so far."""
    counts = read_batches(spark, os.path.join(out_dir, "ctr_counts"),
                          "experiment_variant string, impressions bigint, clicks bigint")
    return (counts.groupBy("experiment_variant")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .withColumn("ctr_percentage", ctr_percentage(F.col("clicks"), F.col("impressions"))))


def ingest_engagements(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Append incoming impression and click records to ``out_dir/log``.

    Records missing any required field go to ``out_dir/rejected``; a record
    whose id was already appended is not appended again; strings are kept as
    sent and a missing time becomes the time of appending.
    """
    stream = read_stream(spark, source, "engagements", max_files_per_trigger)
    complete = F.lit(True)
    for name in REQUIRED:
        complete = complete & F.col(name).isNotNull()

    def reject(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ENGAGEMENT_COLUMNS), os.path.join(out_dir, "rejected"), batch_id)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ENGAGEMENT_COLUMNS[:-1],
                            F.coalesce("timestamp", F.current_timestamp().cast("timestamp_ntz")).alias("timestamp"))
        write_batch(rows, os.path.join(out_dir, "log"), batch_id)

    accepted = stream.where(complete).dropDuplicates(["id"])
    rejected = stream.where(~complete)
    rejects = _run(rejected.writeStream.foreachBatch(reject), os.path.join(out_dir, "_checkpoint_rejected"),
                   available_now)
    return _run(accepted.writeStream.foreachBatch(append), os.path.join(out_dir, "_checkpoint"),
                available_now), rejects


def engagement_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "log"),
                        "id bigint, user_id bigint, recommended_user_id bigint, experiment_variant string, "
                        "interaction_type string, timestamp timestamp_ntz")


def daily_engagement(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Per micro-batch, the weight of each post's interactions per day of the interaction.

    Late rows count for their own day, as the batches are added up when read.
    """
    stream = read_stream(spark, source, "interactions", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.dropna(subset=["created_at", "post_id"]).groupBy(F.to_date("created_at").alias("day"), "post_id")
                .agg(F.sum(interaction_weight("type")).alias("engagement")))
        write_batch(sums, os.path.join(out_dir, "daily_engagement"), batch_id)

    return _run(stream.writeStream.foreachBatch(apply), os.path.join(out_dir, "_checkpoint"), available_now)


def trending_posts(spark: SparkSession, posts: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` known posts with the most engagement per day over everything streamed so far."""
    sums = read_batches(spark, os.path.join(out_dir, "daily_engagement"), "day date, post_id bigint, engagement bigint")
    best = Window.partitionBy("day").orderBy(F.col("engagement").desc(), "post_id")
    return (sums.groupBy("day", "post_id").agg(F.sum("engagement").alias("engagement")).where("engagement > 0")
            .join(posts.select("post_id", F.col("user_id").alias("author_id")), "post_id")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("day", "position", "post_id", "author_id", "engagement"))
