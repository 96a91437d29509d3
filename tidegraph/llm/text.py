"""Text helpers shared by the operators.

A word is a run of bytes outside ``\\x20`` and ``\\x09-\\x0D``, which is what
``bytes.split()`` returns, and ``bytes.lower()`` lower-cases A-Z alone.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_BREAK = r"[\x20\x09-\x0D]+"


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, with nulls as empty texts."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` inside ``data_dir``, with the columns it was written with."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
