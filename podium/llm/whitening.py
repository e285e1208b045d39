"""Whitening of embeddings: leading components with unit variance, uncorrelated with each other.

Tasks sum up the centred products of their vectors, and Spark adds those sums per entry of the
covariance matrix. Only the matrix, of a size fixed by the vectors' width, reaches the driver.
There, Householder reflections make it tridiagonal, bisection with Sturm counts finds the
leading eigenvalues, and inverse iteration their vectors; vectors of close eigenvalues are made
orthogonal to each other. All rows are then projected with the broadcast components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize

CLUSTER = 1e-3
ITERATIONS = 5


@dataclass(frozen=True)
class Whitening:
    """``components`` (unit vectors) and ``eigenvalues`` are those of the fitted vectors' covariance,
    the largest first; ``trace`` is the covariance's."""

    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def known(self) -> np.ndarray:
        """Which components have a variance at all, beyond rounding."""
        return self.eigenvalues > 1e-12 * self.trace

    @property
    def explained(self) -> list[float | None]:
        """Each component's share of the variance; null if the vectors don't vary."""
        return [float(e / self.trace) if self.trace > 0 else None for e in self.eigenvalues]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for components without variance."""
        scale = np.where(self.known, np.sqrt(np.maximum(self.eigenvalues, 0)), np.nan)
        return (vectors - self.mean) @ self.components.T / scale


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``n`` vectors around ``mean``, divisor ``n``. A task sends one row per dimension."""
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = as_matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        rows = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), rows], ["i", "products"])

    entries = vectors.select(column).mapInArrow(products, "i long, products array<double>")
    entries = entries.select("i", F.posexplode("products").alias("j", "product"))
    found = entries.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros((width, width))
    matrix[found["i"], found["j"]] = found["product"] / n
    return matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors that bring a symmetric matrix there."""
    rest, diagonal, beside, mirrors = matrix.astype(float), [], [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        column, rest = rest[1:, 0].copy(), rest[1:, 1:].copy()
        length = np.linalg.norm(column)
        mirror = column.copy()
        mirror[0] += math.copysign(length, column[0])
        beside.append(-math.copysign(length, column[0]))
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size > 0 else mirror
        mirrors.append(mirror)
        turned = rest @ mirror
        shift = 2 * (turned - (mirror @ turned) * mirror)
        rest -= np.outer(mirror, shift) + np.outer(shift, mirror)
    return np.array([*diagonal, *rest.ravel()]), np.array(beside), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, the largest first."""
    size = len(diagonal)
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    smallest = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((beside**2).max(initial=0)))
    wanted = size - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        below, pivot = np.zeros(k, int), np.ones(k)
        for i in range(size):
            pivot = diagonal[i] - middle - (beside[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
            below += pivot < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, wanted: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) x = wanted by elimination with row exchanges; zero pivots become ``tiny``."""
    size = len(diagonal)
    upper = np.zeros((size, 3))  # what is left of each row, from its pivot on
    right = wanted.copy()
    row = np.array([diagonal[0] - shift, beside[0] if size > 1 else 0.0, 0.0])
    for i in range(size - 1):
        below = np.array([beside[i], diagonal[i + 1] - shift, beside[i + 1] if i + 2 < size else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            right[i], right[i + 1] = right[i + 1], right[i]
        row[0] = row[0] if abs(row[0]) > tiny else tiny
        factor = below[0] / row[0]
        upper[i] = row
        right[i + 1] -= factor * right[i]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    row[0] = row[0] if abs(row[0]) > tiny else tiny
    upper[-1] = row
    found = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        found[i] = (right[i] - upper[i, 1] * found[i + 1] - upper[i, 2] * found[i + 2]) / upper[i, 0]
    return found[:size]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, as rows."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    size = float(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)) or 1.0
    random, vectors = np.random.default_rng(3), np.zeros((k, len(diagonal)))
    for i, value in enumerate(values):
        close = np.flatnonzero(values[:i] - value <= CLUSTER * size)
        vector = random.standard_normal(len(diagonal))
        for _ in range(ITERATIONS):
            vector = solve_shifted(diagonal, beside, value, vector / np.linalg.norm(vector), np.finfo(float).eps * size)
            for _ in range(2):  # once more, for what rounding left
                vector /= np.linalg.norm(vector)
                vector -= vectors[close].T @ (vectors[close] @ vector)
        vectors[i] = vector / np.linalg.norm(vector)
    for at, mirror in reversed(list(enumerate(mirrors, 1))):
        vectors[:, at:] -= 2 * np.outer(vectors[:, at:] @ mirror, mirror)
    return values, vectors


def fit_whitening(vectors: DataFrame, column: str, mean: np.ndarray, n: int, components: int) -> Whitening:
    """Components of ``n`` vectors of equal width with the given mean, at most one per dimension."""
    matrix = covariance(vectors, column, mean, n)
    values, found = leading_components(matrix, min(components, len(mean)))
    return Whitening(mean, found, values, float(np.trace(matrix)))


def whiten(vectors: DataFrame, column: str, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened coordinates as ``name``, an array; components without variance are null."""
    width = len(fitted.mean)

    @F.pandas_udf("array<double>")
    def coordinates(batch: pd.Series) -> pd.Series:
        return pd.Series(list(fitted.project(np.array(batch.tolist(), np.float64).reshape(-1, width))))

    projected = F.transform(coordinates(F.col(column)), lambda x: F.nanvl(x, F.lit(None).cast("double")))
    return vectors.withColumn(name, projected)


def identity_error(vectors: DataFrame, column: str, fitted: Whitening, n: int) -> float | None:
    """How far the whitened vectors' covariance is from the identity: the largest absolute difference
    of an entry, over the components with variance; null if there are none."""
    if not fitted.known.any():
        return None
    found = whiten(vectors, column, fitted)
    present = found.select(F.filter("whitened", lambda x: x.isNotNull()).alias("whitened"))
    size = int(fitted.known.sum())
    means = present.select(*[F.avg(F.col("whitened")[i]).alias(str(i)) for i in range(size)]).first()
    return float(np.abs(covariance(present, "whitened", np.array(means), n) - np.eye(size)).max())


def whitened_components(
    vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector and leading component, with how the vector stands to all others.

    Entries are taken as whole steps of 1 / ``scale``, rounded down, so that counts and sums are exact.
    The mean and the components are those of the distinct vectors; each counts once, however
    many copies it has. Columns: ``id_col``, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance to the mean times n squared, exact; null beyond 64 bits), whitened (null
    if no vector varies along the component), explained (the component's share of all variance; null if there is
    none) and identity_error (``identity_error``, the same in every row).

    Rows take no part if their vector is null, holds null or non-finite entries, or has another length than most.
    Rows may repeat, and ids may be null. Without vectors the result is empty.
    """
    entries = F.col("vector")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    rows = rows.where(usable & (F.size("vector") > 0)).select("id", F.transform("vector", lambda c: F.floor(c * scale)).alias("x"))
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    distinct = materialize(rows.select("x").distinct())
    common = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        kinds = [vectors.schema[id_col].dataType.simpleString(), "int", "long", "long", "double", "double", "double"]
        return vectors.sparkSession.createDataFrame([], ", ".join(f"`{a}` {b}" for a, b in zip(names, kinds, strict=True)))
    width, n = common["width"], common["count"]
    distinct, rows = (df.where(F.size("x") == width) for df in (distinct, rows))
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
    totals = [int(r["sum"]) for r in sums.orderBy("pos").collect()]
    fitted = fit_whitening(distinct, "x", np.array([total / n for total in totals]), n, components)
    error = identity_error(distinct, "x", fitted, n)

    held = F.array(*[F.lit(total if abs(total) < 2**63 else None).cast("long") for total in totals])
    steps = F.zip_with("x", held, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total))
    deviation = F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: F.try_add(sum_, F.try_multiply(step, step)))
    explained = F.array(*[F.lit(share).cast("double") for share in fitted.explained])
    projected = whiten(rows.withColumn("deviation", deviation), "x", fitted)
    return projected.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("i")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
