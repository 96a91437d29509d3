"""Declared schemas and readers for the input tables.

Every table is read with a declared schema, so no job pays for a schema
inference pass and the column types are the same whatever the files hold.
Ids are ``BIGINT``; timestamps carry no zone (UTC wall-clock time).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", _L), ("name", _S), ("username", _S), ("email", _S)),
    "connections": _schema(("user_a", _L), ("user_b", _L)),
    "posts": _schema(("post_id", _L), ("user_id", _L), ("content", _S), ("created_at", _TS)),
    "interactions": _schema(("user_id", _L), ("post_id", _L), ("type", _S), ("created_at", _TS)),
    "edge_events": _schema(("event_id", _S), ("ts", _TS), ("user_a", _L), ("user_b", _L)),
    "engagements": _schema(("id", _L), ("user_id", _L), ("recommended_user_id", _L),
                           ("experiment_variant", _S), ("interaction_type", _S), ("timestamp", _TS)),
    "user_state": _schema(("user_id", _L), ("name", _S), ("username", _S), ("pagerank_score", _D)),
    "rec_state": _schema(("user_id", _L), ("recommended_user_id", _L), ("score", _D)),
    "score_snapshots": _schema(("user_id", _L), ("recorded_at", _TS), ("pagerank_score", _D)),
    "ranking_weights": _schema(("experiment_variant", _S), ("w_mutual", _D), ("w_influence", _D),
                               ("w_activity", _D), ("w_recency", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a folder of ``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               **options) -> DataFrame:
    """Read one input table with its declared schema.

    ``fmt`` may be ``parquet`` (default), ``csv`` (with a header) or ``json``;
    CSV and JSON paths are ``<data_dir>/<name>.csv`` / ``.json``.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    path = os.path.join(data_dir, f"{name}.{fmt}")
    if fmt == "csv":
        opts = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
        opts.update(options)
        return spark.read.schema(schema).options(**opts).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).options(**options).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several tables at once, in the order given."""
    return tuple(read_table(spark, data_dir, name) for name in names)
