"""Sinks: Parquet tables, CSV samples, JSON records and append-only logs.

Served tables are replaced whole or not at all: each version is a folder of its
own, and readers take the newest one that carries a marker.  The marker is the
last file of a version to be created, so a run that stops at any point leaves
the previous version as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header (one folder of part files)."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to the log at ``path`` without deduplication."""
    df.write.mode("append").parquet(path)


def write_json_record(spark: SparkSession, record: dict, path: str, mode: str = "overwrite") -> None:
    """Write one small JSON record (a run summary) as a one-line JSON file.

    ``mode="append"`` adds the record to a history folder instead.
    """
    text = json.dumps(record, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(mode).text(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hadoop_path = _jvm_fs(spark, path)
    return fs.exists(hadoop_path)


_MARKER = "_published"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders of the table at ``path``, published or not."""
    _, fs, root = _jvm_fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(name for name in names if name.startswith("version="))


def published_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version of the table at ``path``, if there is one."""
    for name in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path.rstrip('/')}/{name}/{_MARKER}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table last published at ``path``, or None.  It stays readable while newer versions are written."""
    version = published_path(spark, path)
    return spark.read.parquet(version) if version else None


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new version of the table at ``path`` and read it back.

    ``df`` may be derived from the current version.  Earlier versions stay beside
    it for the operator's retention policy.  Meant for one writer at a time.
    """
    earlier = _versions(spark, path)
    number = int(earlier[-1][len("version="):].split("-")[0]) + 1 if earlier else 0
    version = f"{path.rstrip('/')}/version={number:09d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(version)
    _, fs, marker = _jvm_fs(spark, f"{version}/{_MARKER}")
    fs.create(marker, False).close()
    return spark.read.parquet(version)
