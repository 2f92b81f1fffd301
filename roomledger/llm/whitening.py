"""Whitening of embeddings: centred, decorrelated components of equal variance.

Each different vector counts once, so copies do not pull the axes towards themselves. Spark adds up
the vectors, and then the products of their centred components; both are centred before they are
multiplied, so vectors far from the origin lose no digits. The driver holds one matrix of the
vectors' dimension, never rows. Its leading eigenvectors come from a Householder reduction to
tridiagonal form, bisection on Sturm counts and inverse iteration.

A vector that is null, holds a null or non-finite component, or has another length than the longest
usable one takes no part and is whitened to null. Tables without two different vectors have no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.tables import stored
from roomledger.llm.worker import map_column

#: Eigenvalues closer than this share of the largest form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    #: Different vectors, and the sum of each of their components (exact for whole numbers).
    count: int
    sums: np.ndarray
    #: Leading eigenvalues of the covariance, their unit eigenvectors as columns, and its trace.
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers are subtracted before the only rounding."""
        return (vectors * self.count - self.sums) / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))


def usable(vector: str) -> Column:
    """True for a vector whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def reflect(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, next diagonal, and the unit vectors of the reflections."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        normal = normal / length if length else normal
        mirrors.append(normal)
        a[k + 1 :, k:] -= 2 * np.outer(normal, normal @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ normal, normal)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def bisect(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order.

    The number of negative pivots of ``T - x`` is the number of eigenvalues below ``x``.
    """
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    tiny = _EPS**2 * max(np.abs(low).max(), np.abs(high).max()) + np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(count)  # eigenvalues not above each one
    squares = np.concatenate([[0], beside**2])
    while np.any(high - low > 2 * _EPS * np.maximum(np.abs(low), np.abs(high)) + tiny):
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            break
        below, pivot = np.zeros(count, int), np.ones(count)
        for value, square in zip(diagonal, squares):
            pivot = value - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)
    return (low + high) / 2


def solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """The solution of ``(T - shift) x = right`` by elimination with row exchanges."""
    n, tiny = len(diagonal), _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0))
    rows, x = np.zeros((n, 3)), right.copy()
    rows[0, :2] = diagonal[0] - shift, beside[0] if n > 1 else 0
    for k in range(n - 1):
        following = np.array([beside[k], diagonal[k + 1] - shift, beside[k + 1] if k + 2 < n else 0])
        if abs(following[0]) > abs(rows[k, 0]):
            rows[k], following = following, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = following[0] / (rows[k, 0] or tiny)
        rows[k + 1, :2] = following[1:] - factor * rows[k, 1:]
        x[k + 1] -= factor * x[k]
    for k in range(n - 1, -1, -1):
        known = rows[k, 1] * x[k + 1] if k + 1 < n else 0
        known += rows[k, 2] * x[k + 2] if k + 2 < n else 0
        pivot = rows[k, 0]
        x[k] = (x[k] - known) / (pivot if abs(pivot) > tiny else tiny)
    return x


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors as columns.

    Fewer come back if the others are zero within rounding.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, mirrors = reflect(matrix / scale)
    values = bisect(diagonal, beside, min(count, len(matrix)))
    values = values[values > len(matrix) * _EPS * values[0]]
    draw, found = np.random.default_rng(0), np.zeros((len(matrix), len(values)))
    for k, value in enumerate(values):
        near = found[:, :k][:, values[:k] - value <= CLUSTER * values[0]]
        vector = draw.standard_normal(len(matrix))
        for _ in range(4):
            vector = solve(diagonal, beside, value, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        found[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1 :])
    return values * scale, found


def _added(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of an array that ``part`` gives for each batch of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch[column])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    summed = vectors.select(column).mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value"))
    rows = summed.collect()  # one row a component, or a pair of components
    return np.array([value for _, value in sorted(map(tuple, rows))])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def fit(df: DataFrame, vector: str = "embedding", components: int = 16) -> tuple[Whitening | None, float]:
    """The whitening of the leading ``components``, and how far it misses.

    That is the largest difference between the covariance of the whitened vectors and the identity,
    measured on the vectors themselves. ``None`` where no component has any variance.
    """
    good = df.where(usable(vector)).select(vector)
    size = good.agg(F.max(F.size(vector))).first()[0]
    if size is None:
        return None, 0.0
    different = stored(good.where(F.size(vector) == size).distinct(), "different-vectors")
    whole = isinstance(df.schema[vector].dataType.elementType, T.IntegralType)
    count = different.count()
    sums = _added(different, vector, lambda x: x.sum(axis=0), "long" if whole else "double")
    raw = Whitening(count, sums, np.zeros(0), np.zeros((size, 0)), 0.0)

    def products(transform):
        def part(x: np.ndarray) -> np.ndarray:
            y = transform(x)
            return y.T @ y

        found = _added(different, vector, part, "double") / count
        return found.reshape(int(len(found) ** 0.5), -1)

    covariance = products(raw.centred)
    values, axes = leading(covariance, components)
    if not len(values):
        return None, 0.0
    fitted = Whitening(count, sums, values, axes, float(np.trace(covariance)))
    return fitted, float(np.abs(products(fitted.whitened) - np.eye(len(values))).max())


def whiten(df: DataFrame, fitted: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """``df`` with column ``into``: the components of each vector, of unit variance; null where unusable."""
    size = len(fitted.sums)

    def start():
        def compute(vectors: pa.Array) -> dict[str, object]:
            # The prepared column is null for every vector that takes no part.
            taking = vectors.is_valid().to_numpy(zero_copy_only=False)
            found = np.zeros((int(taking.sum()), len(fitted.variances)))
            if len(found):
                found = fitted.whitened(_matrix(vectors.drop_null()))
            ends = np.concatenate([[0], np.cumsum(taking * found.shape[1])]).astype(np.int32)
            return {into: pa.ListArray.from_arrays(ends, found.ravel(), mask=pa.array(~taking))}

        return compute

    prepared = df.withColumn(_PREPARED, F.when(usable(vector) & (F.size(vector) == size), F.col(vector)))
    return map_column(prepared, _PREPARED, [T.StructField(into, T.ArrayType(T.DoubleType()))], start).drop(_PREPARED)


_PREPARED = "__usable_vector"

ship_with_tasks(__name__)
