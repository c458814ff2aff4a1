"""Whitening of vectors along their leading principal components, found by spectrum slicing.

The pivots of an LDLᵀ decomposition of the covariance less a shift have the signs of its
eigenvalues less that shift, so they count how many eigenvalues lie above it. Bisecting such
shifts isolates each leading eigenvalue, Rayleigh quotient iteration then settles it and its
vector in a few steps, and two last counts prove that it has the number it was sought for.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.stored import stored
from cohortscan.llm.top_products import matrix, usable, whole_numbers

#: Components that vectors are projected on.
COMPONENTS = 8
#: Added to the scaled entries, so that they are positive.
OFFSET = 100_000


class Whitening(NamedTuple):
    """``count`` and ``total`` of the vectors fitted; unit eigenvectors as rows, with falling eigenvalues; the covariance's trace."""

    count: int
    total: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def summed(rows: DataFrame, width: int, each: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``each`` (matrix of some rows) over all rows of the one array column, added up within tasks first."""

    def tasks(parts):
        total = sum(each(matrix(part.column(0).to_numpy(zero_copy_only=False), width)).ravel() for part in parts)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    sums = rows.mapInArrow(tasks, "total array<double>").select(F.posexplode("total").alias("at", "x"))
    found = sums.groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(int(found["at"].max()) + 1 if len(found) else 0)
    out[found["at"]] = found["x"]
    return out


def covariance(rows: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and covariance (divisor: the count) of array rows, centred before they are multiplied.

    Sums of whole numbers are exact below 2 ** 53.
    """
    sums = summed(rows, width, lambda x: np.append(x.sum(0), len(x)))
    if not len(sums):
        return 0, np.zeros(width), np.zeros((width, width))
    count, total = int(sums[-1]), sums[:-1]
    centre = total / count
    products = summed(rows, width, lambda x: (x - centre).T @ (x - centre))
    return count, total, products.reshape(width, width) / count


def above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ.

    The largest diagonal entry is the next pivot, unless an entry beside it is much larger; its
    two rows then form a pivot block, which has one positive and one negative eigenvalue.
    """
    a = a - shift * np.eye(len(a))
    count = 0
    while len(a):
        size, diagonal = np.abs(a), np.abs(np.diag(a))
        i, j = np.unravel_index(size.argmax(), size.shape)
        k = diagonal.argmax()
        block = [k] if diagonal[k] >= 0.64 * size[i, j] else [i, j]
        if not size[i, j]:
            break
        count += len(block) == 2 or a[k, k] > 0
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(block, block)], side.T)
    return int(count)


def rayleigh(a: np.ndarray, start: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, orthogonal to the rows of ``found``."""
    x = np.random.default_rng(len(found)).standard_normal(len(a))
    value, scale = start, np.abs(a).max()
    for step in range(30):
        try:
            x = np.linalg.solve(a - value * np.eye(len(a)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(a - (value + 1e-15 * scale) * np.eye(len(a)), x)
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x /= np.linalg.norm(x)
        if step > 1:  # the first steps keep the shift, to settle on the nearest eigenvalue
            value = float(x @ a @ x)
            if np.linalg.norm(a @ x - value * x) <= 1e-14 * scale * len(a):
                break
    return value, x


def leading(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out. Equal ones get orthogonal vectors.
    """
    top = float(np.abs(a).sum(1).max()) if len(a) else 0.0
    slack = 1e-12 * top
    values, vectors = [], np.zeros((0, len(a)))
    for number in range(1, min(most, above(a, slack)) + 1 if top else 1):
        low, high = slack, (values[-1] + slack if values else top + slack)
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if above(a, middle) >= number else (low, middle)
            close = high - low <= slack
            if close or (above(a, low) == number and above(a, high) == number - 1):
                value, vector = rayleigh(a, (low + high) / 2, vectors)
                if above(a, value + slack) < number <= above(a, value - slack):
                    break
                if close:
                    raise ArithmeticError(f"eigenvalue {number} did not settle")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def fit_whitening(rows: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Principal components of the arrays of numbers in the one column of ``rows``, at most ``most``.

    Shorter arrays count as filled up with zeros. Without variance there are no components.
    """
    width = rows.agg(F.max(F.size(rows.columns[0]))).first()[0] or 0
    count, total, spread = covariance(rows, width)
    values, vectors = leading(spread, most)
    return Whitening(count, total, vectors, values, float(np.trace(spread)))


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``: ``vector`` less the mean, on each component, over the square root of its variance.

    A column of that name is replaced. Repeated rows are kept.
    """
    names = [c for c in rows.columns if c != "whitened"]
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    mean, turn = model.total / max(model.count, 1), (model.vectors / np.sqrt(model.values)[:, None]).T

    def batches(parts):
        for part in parts:
            x = matrix(part.column(vector).to_numpy(zero_copy_only=False), len(mean))
            out = pa.array(list((x - mean) @ turn), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), out], [*names, "whitened"])

    return rows.select(*names).mapInArrow(batches, f"{fields}, whitened array<double>")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, in steps of 1/1024, on the eight leading components of all of them.

    One row per vector and component. ``deviation`` is the vector's squared distance from the
    mean, times the square of the count, and ``identity_error`` the largest difference between
    the covariance of the whitened vectors and the identity.
    A deviation beyond 64 bits raises an error.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    steps = F.transform(whole_numbers(F.col("embedding")), lambda x: x + OFFSET)
    rows = stored(rows.select("vec_id", steps.alias("vector")), "vectors")
    model = fit_whitening(rows.select("vector"))
    found = stored(whiten(rows, "vector", model), "whitened")
    size = len(model.values)
    error = np.abs(covariance(found.select("whitened"), size)[2] - np.eye(size)).max(initial=0.0)
    apart = F.zip_with("vector", F.lit(model.total.astype(np.int64)), lambda x, s: F.coalesce(x, F.lit(0)) * model.count - s)
    return found.select(
        "vec_id",
        F.aggregate(apart, F.lit(0).cast("long"), lambda sum, x: sum + x * x).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened"),
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.values / model.trace if size else np.zeros(1)), F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
