"""Live follow events as an intake writes them: one small JSON file per event.

A file holds the two accounts and no id, so its name identifies the event.  Files
are read whole and parsed with a declared schema; one that is cut off,
isn't JSON or lacks an account goes to a quarantine table under its name, with
its content, and never stops the stream.  An empty file has no content to keep and
is passed over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.session import materialize
from tidegraph.streaming.batches import read_batches, write_batch
from tidegraph.streaming.edges import EDGE_SCHEMA, _run

FILE_NAME = r"^event_(.+)\.json$"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
CONTENT_SCHEMA = "user_a bigint, user_b bigint, broken string"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_event_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``file_name, content, event_id, user_a, user_b, readable`` of the event files that arrive in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "event_*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("content"))
    parsed = files.withColumn("event", F.from_json("content", CONTENT_SCHEMA, {"columnNameOfCorruptRecord": "broken"}))
    readable = F.col("event.broken").isNull() & F.col("event.user_a").isNotNull() & F.col("event.user_b").isNotNull()
    return parsed.select("file_name", "content", F.regexp_extract("file_name", FILE_NAME, 1).alias("event_id"),
                         "event.user_a", "event.user_b", F.coalesce(readable, F.lit(False)).alias("readable"))


def ingest_event_files(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Take in each file once: events to ``out_dir/events``, unreadable files to ``out_dir/quarantine``.  Returns the streaming query."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Spark plans a task for every few files; small files need no more tasks than there are cores.
        batch = materialize(batch.coalesce(2 * spark.sparkContext.defaultParallelism))  # each file is opened once
        write_batch(batch.where("readable").select("event_id", "user_a", "user_b"), os.path.join(out_dir, "events"), batch_id)
        write_batch(batch.where("NOT readable").select("file_name", "content"), os.path.join(out_dir, "quarantine"), batch_id)

    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)  # otherwise one task per file
    try:
        stream = read_event_files(spark, folder, max_files_per_trigger)
        return _run(stream.writeStream.foreachBatch(apply), os.path.join(out_dir, "_checkpoint"), available_now)
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def file_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All events taken in so far."""
    return read_batches(spark, os.path.join(out_dir, "events"), EDGE_SCHEMA)


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Names and contents of the files that held no event."""
    return read_batches(spark, os.path.join(out_dir, "quarantine"), "file_name string, content string")
