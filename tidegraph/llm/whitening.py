"""Whitening of vectors by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without forming it: a block
of directions is multiplied by the centred data and its transpose in passes over
the distributed vectors.  A Chebyshev polynomial in the covariance, built up by
its recurrence at one pass per degree, damps all directions whose variance lies
below the block's.  QR and a Rayleigh-Ritz step then turn the block into
eigenvectors, until the residual of each wanted one is down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.vectors import as_matrix, longest, usable
from tidegraph.session import materialize

COMPONENTS = 16
# Directions followed beyond the wanted ones: they set the edge of what is damped.
GUARDS = 16
DEGREE = 12
PROBES = 10
# Largest residual of an eigenvector, as a share of the largest eigenvalue.
RESIDUAL = 2e-14
# Eigenvalues below this share of the largest are rounding, not variance.
NO_VARIANCE = 1e-12
BLOCK_ROWS = 4096


@dataclass
class Centre:
    """The mean of ``n`` vectors of whole numbers, kept as their exact sums."""

    n: int
    sums: np.ndarray

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean: whole numbers first, so that a large mean costs no digits."""
        return (x - self.sums // self.n) - self.sums % self.n / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sums) ** 2`` per row, exact; null where it exceeds a long."""
        about = np.square(self.offsets(x) * self.n).sum(axis=1)
        exact = np.square((x - self.sums // self.n) * self.n - self.sums % self.n).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=about >= 2.0 ** 63 * (1 - 1e-9))


@dataclass
class Whitening:
    """Leading eigenpairs of a covariance: falling ``values``, unit vectors in the columns of ``directions``."""

    centre: Centre
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centre.offsets(x) @ self.directions / np.sqrt(self.values)


def add_up(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """Sum over all vectors of ``part(block)``, a matrix with ``columns`` columns.

    Each task adds up its own blocks and sends one matrix.
    """
    names = [f"c{i}" for i in range(columns)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = as_matrix(batch.column(0), width)
            for i in range(0, len(x), BLOCK_ROWS):
                total = total + part(x[i:i + BLOCK_ROWS])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

    parts = rows.select("vector").mapInArrow(sums, ", ".join(["row long", *(f"{name} {kind}" for name in names)]))
    table = parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toPandas().sort_values("row")
    return table[names].to_numpy()


def lowest_value(multiply: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """A lower bound of the spectrum from a few Lanczos steps: the least Ritz value less its residual."""
    basis = [unit(rng.standard_normal(width))]
    diagonal, beside = [], []
    for _ in range(min(PROBES, width)):
        y = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ y)
        for _ in range(2):
            y = y - np.array(basis).T @ (np.array(basis) @ y)
        beside.append(np.linalg.norm(y))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(y / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x)


def growth(x: float) -> float:
    """How much a Chebyshev polynomial grows per degree at ``x``, where [-1, 1] stays within one."""
    return x + np.sqrt(max(x * x - 1, 0.0))


def damped(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, values: np.ndarray, wanted: int, low: float) -> np.ndarray:
    """``block`` after a Chebyshev polynomial that stays small between ``low`` and the block's least eigenvalue."""
    top = max(values[-1], 1e-6 * values[0])
    low = min(low, 0.998 * top)
    middle, half = (top + low) / 2, (top - low) / 2
    place = (np.maximum(values[[0, wanted - 1]], top) - middle) / half
    # Beyond a ratio of 1e14 the smallest wanted direction would drown in rounding of the largest.
    apart = np.log(growth(place[0]) / growth(place[1]))
    degree = int(np.clip(np.log(1e14) / max(apart, 1e-9), 1, DEGREE))
    scale = first = 1 / place[0]
    older, newer = block, (multiply(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        older, newer = newer, (multiply(newer) - middle * newer) * (2 * following / half) - scale * following * older
        scale = following
    return newer


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors, of the symmetric matrix behind ``multiply``.

    Ends once every residual is down to ``RESIDUAL``, or close to it and not falling any more.
    """
    rng = np.random.default_rng(0)
    wanted = min(wanted, width)
    block = np.linalg.qr(rng.standard_normal((width, min(width, wanted + GUARDS))))[0]
    low = lowest_value(multiply, width, rng)
    before = np.inf
    while True:
        image = multiply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        if residual <= RESIDUAL or before <= 1e3 * RESIDUAL and residual > before / 2:
            return values[:wanted], block[:, :wanted]
        before = residual
        block = np.linalg.qr(damped(multiply, block, values, wanted, low))[0]


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean and leading eigenpairs of the covariance of ``vector``, over all rows; None without entries."""
    n, width = rows.count(), longest(rows, "vector")
    if not n or not width:
        return None
    centre = Centre(n, add_up(rows, width, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0])
    trace = add_up(rows, width, lambda x: np.square(centre.offsets(x)).sum(axis=0)[:, None], 1).sum() / n
    if trace == 0:
        return Whitening(centre, np.zeros(0), np.zeros((width, 0)), 0.0)

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            offsets = centre.offsets(x)
            return offsets.T @ (offsets @ block)
        return add_up(rows, width, part, block.shape[1]) / n

    values, directions = leading_eigenpairs(multiply, width, components)
    real = values > NO_VARIANCE * values[0]
    return Whitening(centre, values[real], directions[:, real], float(trace))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest entry, without its sign, of the whitened vectors' covariance minus the identity."""
    size = len(model.values)

    def part(x: np.ndarray) -> np.ndarray:
        w = model.project(x)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    sums = add_up(rows, len(model.centre.sums), part, size) / model.centre.n
    return float(np.abs(sums[:size] - np.outer(sums[size], sums[size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Each vector of whole numbers on the leading principal components, scaled to variance one.

    One row per vector and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors, which alone make the covariance),
    ``deviation`` (exact squared distance from the mean, times n squared; null
    if it exceeds a long), ``whitened``, ``explained`` (share of all variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null or hold a null take no part; vectors shorter than the
    longest end in zeros.  Directions without variance are no components, so a
    table of equal vectors, like an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    kept = materialize(vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    distinct = materialize(kept.select("vector").distinct())
    model = fit(distinct, components)
    schema = (f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    error, size = identity_error(distinct, model), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), len(model.centre.sums))
            row = pa.array(np.repeat(np.arange(len(x)), size))
            each = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), each(np.arange(1, size + 1), pa.int32()), pa.array(np.full(len(row), model.centre.n)),
                 model.centre.deviations(x).take(row), pa.array(model.project(x).ravel()), each(model.values / model.trace, pa.float64()),
                 pa.array(np.full(len(row), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(project, schema)
