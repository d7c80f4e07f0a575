"""Whitening of embeddings: projection on their leading principal components, each scaled to variance one.

Entries are rounded down to multiples of 1/``STEPS``, so that sums over the corpus are integers: exact,
and the same on any partitioning.

1. One pass counts the vectors and sums them. A second one subtracts the mean, rounded to an integer,
   and sums the products of what is left per pair of dimensions; the rounding is then corrected.
   Tasks pass on one number per pair of dimensions, never vectors.
2. Householder reflections turn the covariance into a tridiagonal matrix. Sturm counts (how many
   eigenvalues lie below a value) locate the leading eigenvalues by bisection, and inverse iteration
   gives their vectors. Vectors of eigenvalues close to each other are kept orthogonal.
3. The components, of fixed size, go to all tasks, which project every vector.

Vectors that are null, empty or hold a null or a value that is not finite are left out, as are those
of another length than most (the greater one where two lengths are as frequent). Entries beyond
``MOST`` count as that. Components without variance are left out, so a table of equal vectors has no
rows. Repeated rows count, and are returned, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1024
SHIFT = 100_000  # added to every entry, so that the integers are positive
MOST = 8192.0
BLOCK_ROWS = 4096
NO_VARIANCE = 1e-12  # of the total

_PROJECTED = "deviation decimal(38,0), whitened array<double>"


class Whitening(NamedTuple):
    """``components[k]`` is a unit vector with variance ``variances[k]``; ``total`` is that of all dimensions.

    ``sums`` are the exact sums of ``count`` integer vectors.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def integer_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and integer entries of the usable vectors of one length."""
    column = column.cast(pa.large_list(pa.float64()))
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == length)
    entries = values[(np.cumsum(sizes) - sizes)[rows, None] + np.arange(length)]
    usable = np.isfinite(entries).all(axis=1)
    entries = np.clip(entries[usable], -MOST, MOST)
    return rows[usable], np.floor(STEPS * entries).astype(np.int64) + SHIFT


def _totals(vectors: DataFrame, length: int, summed: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all blocks of vectors of an array that ``summed`` makes of each; empty without vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            _, x = integer_vectors(batch.column("vector"), length)
            for first in range(0, len(x), BLOCK_ROWS):
                own = summed(x[first : first + BLOCK_ROWS]).ravel()
                # Python's integers hold a task's sums whatever the number of its blocks.
                total = total + (own if kind == "double" else own.astype(object))
        if isinstance(total, np.ndarray):
            values = pa.array(total) if kind == "double" else pa.array(map(Decimal, total), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), values], ["place", "value"])

    found = vectors.mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [row["value"] for row in found.orderBy("place").collect()]


def covariance(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, their sums by dimension, and the covariance of the dimensions."""
    found = _totals(vectors, length, lambda x: np.append(x.sum(axis=0), len(x)), "decimal(38,0)")
    if not found:
        return 0, [], np.zeros((length, length))
    *sums, count = map(int, found)
    centre = np.array([round(s / count) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        if len(x) * int(np.abs(x).max()) ** 2 < 2**53:  # doubles then hold every sum exactly, and multiply faster
            x = x.astype(np.float64)
        return (x.T @ x).astype(np.int64)

    found = _totals(vectors, length, products, "decimal(38,0)")
    off = [s - count * int(c) for s, c in zip(sums, centre, strict=True)]
    exact = [count * int(v) - off[i // length] * off[i % length] for i, v in enumerate(found)]
    return count, sums, np.array([v / count**2 for v in exact]).reshape(length, length)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors that lead from ``matrix`` to them."""
    a, size, mirrors = matrix.astype(np.float64), len(matrix), []
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        end = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= end
        v /= np.linalg.norm(v) or 1.0
        across = a[k + 1 :, k + 1 :] @ v
        across -= (v @ across) * v
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, across) + np.outer(across, v))
        a[k + 1, k] = end
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative pivots of the shifted matrix."""
    tiny = np.finfo(np.float64).tiny
    pivot, count = np.ones_like(values), np.zeros(values.size, dtype=np.int64)
    for d, b in zip(diagonal, np.append(0.0, beside), strict=True):
        pivot = d - values - b * b / np.where(pivot == 0, tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` greatest eigenvalues, falling, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    rank = diagonal.size - 1 - np.arange(min(most, diagonal.size))
    low = np.full(rank.size, (diagonal - reach).min())
    high = np.full(rank.size, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves a tridiagonal system, with row exchanges; a vanishing pivot counts as a very small one."""
    size = diagonal.size
    least = np.finfo(np.float64).eps * (max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0)
    x, d = right.tolist(), (diagonal - shift).tolist()
    upper, second = [*beside.tolist(), 0.0], [0.0] * size
    for i, lower in enumerate(beside.tolist()):
        if abs(d[i]) < abs(lower):
            factor, after = d[i] / lower, d[i + 1]
            d[i], d[i + 1] = lower, upper[i] - factor * after
            upper[i], second[i], upper[i + 1] = after, upper[i + 1], -factor * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = lower / (d[i] or least)
            d[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    x += [0.0, 0.0]
    for i in reversed(range(size)):
        x[i] = (x[i] - upper[i] * x[i + 1] - second[i] * x[i + 2]) / (d[i] if abs(d[i]) > least else least)
    return np.array(x[:size])


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, most)
    near = 1e-3 * np.abs(values).max(initial=0)
    found: list[np.ndarray] = []
    start = 0  # of the cluster of close eigenvalues
    for k, value in enumerate(values):
        if k and values[k - 1] - value > near:
            start = k
        vector = np.random.default_rng(k).standard_normal(diagonal.size)
        for _ in range(5):
            vector = solve_shifted(diagonal, beside, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in found[start:]:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    vectors = np.array(found).reshape(values.size, diagonal.size)
    for k in reversed(range(len(mirrors))):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirrors[k], mirrors[k])
    return values, vectors


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learns from all usable vectors in column ``vector``."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    count, sums, matrix = covariance(vectors, most.length)
    values, found = leading_eigenvectors(matrix, components)
    total = float(np.trace(matrix))
    kept = values > NO_VARIANCE * total
    return Whitening(count, sums, found[kept], values[kept], total)


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    mean = np.array([s / model.count for s in model.sums])
    return (x - mean) @ (model.components / np.sqrt(model.variances)[:, None]).T


def _deviations(x: np.ndarray, model: Whitening) -> list[Decimal]:
    """Exact squared distances from the mean, times the squared number of vectors."""
    centre = [round(s / model.count) for s in model.sums]
    off = np.array([s - model.count * c for s, c in zip(model.sums, centre, strict=True)])
    distance = model.count * (x - np.array(centre)) - off
    high, low = distance >> 24, distance & (2**24 - 1)
    parts = [(a * b).sum(axis=1).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return [Decimal(v) for v in parts[0] * 2**48 + parts[1] * 2**25 + parts[2]]


def project(vector: str | Column, model: Whitening) -> Column:
    """A struct of ``deviation`` and ``whitened``, one value per component; null for vectors left out."""

    @F.arrow_udf(_PROJECTED)
    def projected(vectors: pa.Array) -> pa.Array:
        rows, x = integer_vectors(vectors, len(model.sums))
        place = np.full(len(vectors), -1)
        place[rows] = np.arange(rows.size)
        size = model.variances.size
        whitened = pa.array(_whitened(x, model).ravel())
        found = pa.StructArray.from_arrays(
            [
                pa.array(_deviations(x, model), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(np.arange(rows.size + 1) * size, pa.int32()), whitened),
            ],
            ["deviation", "whitened"],
        )
        return found.take(pa.array(place, mask=place < 0))

    return projected(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The greatest difference between the covariance of all whitened vectors and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(x)), _whitened(x, model)])
        return x.T @ x

    size = model.variances.size + 1
    moments = np.array(_totals(vectors, len(model.sums), products, "double")).reshape(size, size) / model.count
    found = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(found - np.eye(size - 1)).max())


def whiten(embeddings: DataFrame, components: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's value on the component. ``n`` and ``deviation`` (the vector's squared
    distance from the mean, times ``n`` squared), the share of all variance ``explained`` by the component
    and ``identity_error`` let a reader check the fit.
    """
    table = embeddings.select(F.col(key), F.col(vector).alias("vector"))
    model = fit(table.select("vector"), components)
    if not model.variances.size:
        return table.limit(0).select(
            key,
            *(F.lit(None).cast(kind).alias(name) for name, kind in zip(_NAMES, _KINDS, strict=True)),
        )
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    error = identity_error(table.select("vector"), model)
    found = table.select(key, project("vector", model).alias("found"))
    return found.select(key, "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


_NAMES = ("component", "n", "deviation", "whitened", "explained", "identity_error")
_KINDS = ("int", "bigint", "decimal(38,0)", "double", "double", "double")
