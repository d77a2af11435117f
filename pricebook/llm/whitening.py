"""Whitening of embeddings along their strongest principal components.

Spark sums up the distinct vectors into a covariance matrix, whose size is set
by the number of dimensions.  Its largest eigenvalues are found by contour
integration (FEAST): solves with the matrix shifted by points on a circle
project random vectors onto the eigenvectors inside, and a Rayleigh-Ritz step
extracts them.  Counting the signs in a symmetric elimination (inertia) gives
the circle and proves that no eigenvalue inside it was missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.sources import materialize

#: Vectors are whitened in whole steps of 1 / STEPS.
STEPS = 256
#: Quadrature points on the upper half of the circle, and the most projections.
POINTS, ROUNDS = 8, 60
#: Smallest share of the total variance that can be scaled to 1.
LEAST_SHARE = 1e-10
_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``.

    By Sylvester's law they are as many as positive pivots in a symmetric
    elimination of the shifted matrix.  A pivot of two rows, taken where the
    diagonal is small, has one positive and one negative eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        p, q = np.unravel_index(np.argmax(size), size.shape)
        d = int(np.argmax(np.diag(size)))
        if size[p, q] == 0:
            break
        pivot = [d] if size[d, d] >= _PIVOT * size[p, q] else [p, q]
        above += 1 if len(pivot) == 2 else int(left[d, d] > 0)
        rest = np.delete(np.arange(len(left)), pivot)
        across = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivot, pivot)], across.T)
    return above


def _interval(matrix: np.ndarray, most: int) -> tuple[float, float, int]:
    """(low, high, n): an interval at the top of the spectrum with n eigenvalues, ``most`` or a few more if it has so many."""
    high = 1.01 * float(np.abs(matrix).sum(axis=1).max())
    low, top = LEAST_SHARE * np.trace(matrix), high
    n = count_above(matrix, low)
    while n > 2 * most and top - low > 1e-12 * high:
        middle = (low * top) ** 0.5 if top > 4 * low else (low + top) / 2
        inside = count_above(matrix, middle)
        if inside >= most:
            low, n = middle, inside
        else:
            top = middle
    return low, high, n


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a covariance matrix, largest first, and unit eigenvectors as columns.

    Eigenvalues below LEAST_SHARE of their sum are left out.
    """
    if not np.trace(matrix) > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high, n = _interval(matrix, most)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(-0.5j * np.pi * (nodes - 1))
    size = min(len(matrix), 2 * n + 4)
    basis = np.random.default_rng(7).normal(size=(len(matrix), size))
    close = False
    for _ in range(ROUNDS):
        projected = sum(w * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(len(matrix)) - matrix, basis)).real
                        for w, t in zip(weights, turns))
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = values > low
        missed = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if close and inside.sum() == n:
            best = np.flatnonzero(inside)[::-1][:most]
            return values[best], basis[:, best]
        # One more projection brings close vectors to double precision.
        close = inside.sum() == n and (missed <= 1e-14 * len(matrix) * high).all()
    raise ArithmeticError(f"found {int(inside.sum())} of {n} eigenvalues above {low}")


@dataclass
class Whitening:
    """``n`` vectors with sums ``total`` per dimension; ``components`` are eigenvectors as columns."""

    n: int
    total: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([t / self.n for t in self.total])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.components / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, with every value as a whole number of steps, rounded down."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """How many vectors, and their exact sum in every dimension."""

    def run(batches):
        n, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for x in (_matrix(b.column("x")) for b in batches if b.num_rows):
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "n": np.full(size, n), "high": high, "low": low})

    parts = fit.mapInArrow(run, "at long, n long, high long, low long").groupBy("at").agg(
        *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low"))).orderBy("at").collect()
    return int(parts[0]["n"]), [(int(p["high"]) << 32) + int(p["low"]) for p in parts]


def _covariance(fit: DataFrame, n: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance with divisor ``n`` of what ``centred`` makes of the vectors."""
    row, column = np.triu_indices(size)

    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = centred(_matrix(batch.column("x")))
                total += y.T @ y
        yield pa.RecordBatch.from_pydict({"row": row, "column": column, "value": total[row, column]})

    sums = fit.mapInArrow(run, "row long, column long, value double").groupBy("row", "column").agg(
        F.sum("value").alias("value")).toArrow()
    matrix = np.zeros((size, size))
    matrix[sums["row"], sums["column"]] = matrix[sums["column"], sums["row"]] = sums["value"].to_numpy() / n
    return matrix


def fit_whitening(fit: DataFrame, size: int, most: int) -> Whitening:
    """Components of the distinct vectors ``fit`` (x) with ``size`` dimensions."""
    n, total = _sums(fit, size)
    mean = np.array([t / n for t in total])
    covariance = _covariance(fit, n, size, lambda x: x - mean)
    return Whitening(n, total, *largest_eigenpairs(covariance, most), float(np.trace(covariance)))


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distance of n * x from the sum of all vectors; null beyond 64 bits."""
    rough = ((x.astype(float) * model.n - np.array(model.total, float)) ** 2).sum(axis=1)
    # Products may wrap around, but a small difference of two wrapped numbers is exact.
    wrapped = np.array([(t + (1 << 63)) % (1 << 64) - (1 << 63) for t in model.total], np.int64)
    exact = ((x * np.int64(model.n) - wrapped) ** 2).sum(axis=1).tolist()
    for k in np.flatnonzero(rough >= 2.0 ** 61).tolist():
        value = sum((model.n * a - t) ** 2 for a, t in zip(x[k].tolist(), model.total))
        exact[k] = value if value < 1 << 63 else None
    return exact


def _whitened(batch: pa.RecordBatch, model: Whitening, error: float) -> pa.RecordBatch:
    x, k = _matrix(batch.column("x")), len(model.values)
    rows = np.repeat(np.arange(len(x)), k)
    return pa.RecordBatch.from_pydict({
        "vec_id": batch.column("vec_id").take(pa.array(rows)),
        "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
        "n": pa.array(np.full(len(rows), model.n)),
        "deviation": pa.array(_deviations(x, model), pa.int64()).take(pa.array(rows)),
        "whitened": pa.array(model.whiten(x).ravel()),
        "explained": pa.array(np.tile(model.values / model.variance, len(x))),
        "identity_error": pa.array(np.full(len(rows), error))})


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Vectors projected on their strongest components and scaled to variance 1.

    ``vectors`` has vec_id and embedding; other columns are not used.  Each
    distinct vector, in steps of 1 / 256, counts once in the fit, so copies
    don't bend it.  Returns a row for each usable row and component: vec_id,
    component (from 1 on, by falling variance), n (distinct vectors), deviation
    (squared distance of n times the vector from the sum of all), whitened,
    explained (the component's share of the variance) and identity_error (how
    far the covariance of the results is from the identity).

    Null vectors and those with null or non-finite values give no rows, nor do
    vectors of another length than most distinct ones (the longer of equals).
    Without any variance there are no components.
    """
    context = vectors.sparkSession.sparkContext
    usable = whole_vectors(vectors)
    distinct = materialize(usable.select("x").distinct(), "distinct_vectors")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    most = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None or most["size"] == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    size = most["size"]
    fit = distinct.filter(F.size("x") == size)
    fitted = fit_whitening(fit, size, components)
    k = len(fitted.values)
    error = float(np.abs(_covariance(fit, fitted.n, k, fitted.whiten) - np.eye(k)).max()) if k else 0.0
    model = context.broadcast(fitted)
    return usable.filter(F.size("x") == size).mapInArrow(
        lambda batches: (_whitened(b, model.value, error) for b in batches if b.num_rows), schema)
