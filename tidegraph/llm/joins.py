"""Joins that send a small side to all tasks only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20  # as stored


def stored_bytes(table: DataFrame) -> int:
    """Size of a table's files, as the optimizer sees it; a filtered table counts in full."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_written(large: DataFrame, written: DataFrame, on: str | list[str], how: str = "inner",
                 most_rows: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join with a table read back from storage, whose size and count cost no more than its footers.

    Up to ``most_rows`` rows in ``most_bytes`` of files are broadcast, so the large side isn't
    shuffled; a larger table, be it by long arrays in few rows, is joined by shuffling both.
    """
    small = stored_bytes(written) <= most_bytes and written.count() <= most_rows
    return large.join(F.broadcast(written) if small else written, on, how)
