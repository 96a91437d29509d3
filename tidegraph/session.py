"""Spark session helpers shared by the jobs.

Jobs never pick storage on their own: iterative operators cut lineage with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, and jobs write their tables under an output folder
given by the caller.  Only a local-mode session without a configured folder
falls back to a fresh temporary folder, which is safe there because the
driver and the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keeps the ids that streams have seen on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tidegraph",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Meant for local runs and tests; on a cluster, submit with the cluster's
    own settings and pass that session to the jobs.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system); a missing setting is an error there rather than a silent
    fall-back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegraph-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, inside the checkpoint folder.

    The path keeps its scheme, so the tables land in the configured file
    system.  Each call returns a new folder, so concurrent or repeated runs
    never share (or overwrite) each other's output.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Folders that materialize() wrote in this process, by the table read back from each.
_written: dict[int, tuple[DataFrame, str]] = {}
# Catalog names of those folders that hold buckets.
_bucketed: dict[str, str] = {}
# Frees shuffle files once the query that made them has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the checkpoint folder and read it back.

    Iterative and multi-stage operators use this to cut lineage.  Unlike
    ``DataFrame.checkpoint()``, the re-read table carries its real size, so
    the optimizer's size estimates do not compound from round to round, and
    the files live in the shared checkpoint folder, so a lost executor does
    not lose them.  ``discard`` removes the folder once nothing reads it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "step")
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP) if before is None else spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = (table, path)
    return table


def materialize_buckets(df: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Like ``materialize``, with the rows hashed by ``columns`` into ``buckets``, one file each.

    A join on these columns reads the buckets as they lie instead of shuffling
    them.  Spark keeps buckets for catalog tables only, so the folder is also
    a table of the session's catalog until ``discard``.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "buckets")
    name = f"buckets_{uuid.uuid4().hex}"
    df.repartition(buckets, *columns).write.bucketBy(buckets, *columns).option("path", path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    _written[id(table)] = (table, path)
    _bucketed[path] = name
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the folders behind tables that ``materialize`` returned in this process."""
    for table in tables:
        _, path = _written.pop(id(table), (None, None))
        if path in _bucketed:
            table.sparkSession.sql(f"DROP TABLE IF EXISTS {_bucketed.pop(path)}")
        if path:
            hadoop = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)
