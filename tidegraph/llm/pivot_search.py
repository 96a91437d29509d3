"""Exact search for the vectors with the largest inner product, by distances to pivots.

A table holds every vector's distances to a set of pivots.  As
``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` and, by the triangle inequality, the
distance of q and x is at least the difference of their distances to any pivot,
the largest difference bounds the product from above.  Candidates are read in
the order of this bound, until it falls below the k-th best product found.

Vectors are grouped by their nearest pivot.  A query only meets the groups whose
own bound reaches the k-th best product that it has with a small sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.llm.vectors import as_matrix, longest, usable
from tidegraph.session import materialize

NEIGHBOURS = 10
SCALE = 1024
PIVOTS = 32
# Rows, chosen by hash, that pivots and first thresholds are taken from.
SAMPLE_ROWS = 2048
# A task compares at most about this many queries with this many candidates.
QUERY_ROWS = 16_384
GROUP_ROWS = 32_768
# Candidates read between two looks at the bound.
STEP = 512
EXACT = 2.0 ** 53
LONG = np.iinfo(np.int64)


def products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``x`` with the rows of ``q``; beyond a long they end at its limits."""
    size = lambda m: np.sqrt(np.square(m.astype(float)).sum(axis=1).max(initial=0))
    if size(x) * size(q) < EXACT:  # every partial sum is a whole number that a double holds
        return (x.astype(float) @ q.astype(float).T).astype(np.int64)
    return np.clip(x.astype(object) @ q.astype(object).T, LONG.min, LONG.max).astype(np.int64)


def squares(x: np.ndarray) -> np.ndarray:
    return np.square(x.astype(float)).sum(axis=1)


def pick_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other: each is the farthest from those before."""
    away = np.full(len(sample), np.inf)
    chosen = []
    for _ in range(min(count, len(sample))):
        chosen.append(int(away.argmax()) if chosen else 0)
        away = np.minimum(away, squares(sample - sample[chosen[-1]]))
        if not away.any():
            break
    return sample[chosen]


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squares(x.astype(float) - p) for p in pivots], axis=1))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores with their ids; of equal scores the smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def upper_bound(q_square, x_square, gap):
    """Upper bound of the product of vectors at least ``gap`` apart, with room for rounding."""
    return (q_square + x_square - gap * gap) / 2 + 1e-9 * (q_square + x_square) + 1


def search_group(q_id: int, q: np.ndarray, threshold: int, q_away: np.ndarray, ids: np.ndarray, x: np.ndarray,
                 x_square: np.ndarray, away: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` of a group for one query, none of them below ``threshold``."""
    bound = upper_bound(float(squares(q[None])[0]), x_square, np.abs(away - q_away).max(axis=1))
    open_rows = np.flatnonzero((bound >= threshold) & (ids != q_id))
    open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(open_rows), STEP):
        if len(scores) == k and bound[open_rows[start]] < scores[-1]:
            break
        rows = open_rows[start:start + STEP]
        scores, found = best(np.append(scores, products(x[rows], q[None])[:, 0]), np.append(found, ids[rows]), k)
    return scores, found


@dataclass
class Groups:
    """For each group of vectors with one nearest pivot: rows, largest square and ranges of pivot distances."""

    pieces: np.ndarray
    square: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def bounds(self, q_square: np.ndarray, q_away: np.ndarray) -> np.ndarray:
        """Upper bound of each query's products with each group."""
        gap = np.maximum(self.least - q_away[:, None], q_away[:, None] - self.most).max(axis=2).clip(0)
        return upper_bound(q_square[:, None], self.square, gap)


def summarise(table: DataFrame, pivots: int) -> Groups:
    away = F.col("away")
    rows = table.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("square").alias("square"), F.array(*[F.min(away[i]) for i in range(pivots)]).alias("least"),
        F.array(*[F.max(away[i]) for i in range(pivots)]).alias("most")).collect()  # one row per pivot
    found = Groups(np.zeros(pivots, np.int64), np.zeros(pivots), np.full((pivots, pivots), np.inf), np.full((pivots, pivots), -np.inf))
    for r in rows:
        found.pieces[r["cell"]], found.square[r["cell"]] = -(-r["n"] // GROUP_ROWS), r["square"]
        found.least[r["cell"]], found.most[r["cell"]] = r["least"], r["most"]
    return found


def largest_products(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                     k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``queries`` holds, the ``k`` others with the largest product.

    Entries count as the whole number below ``scale`` times their value, so
    scores are exact; equal scores rank by id.  With fewer than ``k`` other rows
    all are returned.  Rows whose id or vector is null, or whose vector holds a
    null or a number that isn't finite, take no part.  Vectors shorter than the
    longest end in zeros.  Rows are told apart by their ids.

    Where the data has no clusters, bounds exclude little and queries meet all
    rows; the work then is their product, spread over groups of bounded size.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
    width = longest(rows, "vector")
    limit = float(1 << 62)
    whole = lambda batch, i: np.floor(as_matrix(batch.column(i), width) * scale).clip(-limit, limit).astype(np.int64)
    drawn = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    result = "query_id long, rank int, vec_id long, score long"
    if not len(drawn):
        return spark.createDataFrame([], result)
    drawn = drawn.combine_chunks().to_batches()[0]
    sample_ids, sample = drawn.column(0).to_numpy(), whole(drawn, 1)
    pivots = pick_pivots(sample, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole(batch, 1)
            away = pivot_distances(x, pivots)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(pivots), pa.int32()), pa.array(away.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in x], pa.binary()), batch.column(2),
                                              pa.array(squares(x)), flat, pa.array(away.argmin(axis=1), pa.int32())],
                                             ["id", "x", "asks", "square", "away", "cell"])

    table = materialize(rows.mapInArrow(measure, "id long, x binary, asks boolean, square double, away array<double>, cell int"))
    groups = summarise(table, len(pivots))
    asked = table.where("asks").select("id", "x", "square", "away")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def vectors_of(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, q = batch.column(0).to_numpy(), vectors_of(batch.column(1))
            scores = products(sample, q)
            thresholds = []
            for i, own in enumerate(ids):
                others = np.sort(scores[sample_ids != own, i])
                thresholds.append(others[-k] if len(others) >= k else LONG.min)
            bounds = groups.bounds(batch.column(2).to_numpy(), as_matrix(batch.column(3), len(pivots)))
            row, cell = np.nonzero((bounds >= np.array(thresholds)[:, None]) & (groups.pieces > 0))
            pieces = groups.pieces[cell]
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            row, cell = np.repeat(row, pieces), np.repeat(cell, pieces)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(np.array(thresholds)[row]),
                                              pa.array(cell, pa.int32()), pa.array(piece, pa.int32())], ["id", "x", "threshold", "cell", "piece"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(left) and len(right):
            ids, x = right["id"].to_numpy(), vectors_of(right["x"])
            x_square, away = right["square"].to_numpy(), as_matrix(right["away"].combine_chunks(), len(pivots))
            q = vectors_of(left["x"])
            for q_id, vector, threshold, q_away in zip(left["id"].to_pylist(), q, left["threshold"].to_pylist(), pivot_distances(q, pivots)):
                scores, found = search_group(q_id, vector, threshold, q_away, ids, x, x_square, away, k)
                for column, values in zip(out, (np.full(len(found), q_id), found, scores)):
                    column.append(values)
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in out], ["query_id", "vec_id", "score"])

    shares = F.array(*[F.lit(int(p)) for p in groups.pieces])
    piece = F.pmod(F.xxhash64("id"), F.greatest(shares[F.col("cell")], F.lit(1))).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    left = (asked.mapInArrow(meet, "id long, x binary, threshold long, cell int, piece int").withColumn("block", block))
    right = table.select("id", "x", "square", "away", "cell", piece.alias("piece"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["cell", "piece", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
