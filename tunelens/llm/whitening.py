"""Whitened embeddings: leading principal components, scaled to unit variance.

Spark computes sums and the covariance over the distinct vectors; only that
matrix, whose size depends on the vectors' length alone, reaches the driver.
There its spectrum is sliced: the signs of the pivots of an LDLᵀ factorisation
tell how many eigenvalues lie above any shift. Bisection by these counts
isolates one eigenvalue after another, Rayleigh quotient iteration finds it and
its vector to full precision, and the counts on both sides prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.storage import map_batches, stored

#: Entries are compared and summed as whole numbers: steps of 1 / SCALE, moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
_EPS = np.finfo(float).eps


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        end = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= end
        half = x @ x / 2
        if half > 0:
            p = a[k + 1:, k + 1:] @ x / half
            p -= x * (x @ p) / (2 * half)
            a[k + 1:, k + 1:] -= np.outer(x, p) + np.outer(p, x)
            a[k + 1, k] = end
    return np.diag(a).copy(), np.diag(a, -1).copy()


def _above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    count, pivot, least = 0, 1.0, _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + 1e-300
    for entry, link in zip(diagonal, np.append(0.0, beside)):
        pivot = entry - shift - link * link / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors. Values that are zero but for
    rounding are left out, so there may be fewer.
    """
    diagonal, beside = _tridiagonal(matrix)
    reach = np.abs(diagonal).max(initial=0) + 2 * np.abs(beside).max(initial=0)
    slack = 64 * _EPS * reach * max(1, len(matrix))
    values, vectors = [], np.zeros((len(matrix), 0))
    rng = np.random.default_rng(11)
    while len(values) < min(count, len(matrix)) and _above(diagonal, beside, slack) > len(values):
        number, low, high = len(values) + 1, 0.0, reach + slack
        found = None
        while found is None:
            middle = (low + high) / 2
            if _above(diagonal, beside, middle) >= number:
                low = middle
            else:
                high = middle
            together = high - low <= slack
            if together or (_above(diagonal, beside, low) == number and _above(diagonal, beside, high) == number - 1):
                value, vector = _refined(matrix, (low + high) / 2, vectors, rng.standard_normal(len(matrix)), slack)
                certain = _above(diagonal, beside, value - slack) >= number > _above(diagonal, beside, value + slack)
                found = (value, vector) if together or (certain and low - slack <= value <= high + slack) else None
        values.append(found[0])
        vectors = np.column_stack([vectors, found[1]])
    return np.array(values), vectors


def _refined(matrix: np.ndarray, value: float, known: np.ndarray, vector: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its vector, by Rayleigh quotient iteration from two steps at a fixed shift."""
    size = np.eye(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * size, vector)
        except np.linalg.LinAlgError:
            value += slack
            continue
        vector -= known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= slack:
                break
    return value, vector


def _whole_numbers(rows: DataFrame, vector: str) -> DataFrame:
    """``x``, the vectors as whole numbers, without those that are null, empty or hold null or non-finite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return rows.filter((F.size(vector) > 0) & usable).withColumn("x", x)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, width: int, of: object, kind: str) -> np.ndarray:
    """The sum over all tasks of what ``of`` makes of a batch of vectors: an array of ``width`` columns."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = map_batches(vectors, add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([x.value for x in parts.orderBy("place").collect()]).reshape(-1, width)


def whitened_embeddings(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector's place along the leading principal components, one row for each component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation``, ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``. The components
    are fitted on distinct vectors, so copies have no weight. ``deviation`` is n² times the
    squared distance from the mean in steps of 1/64, exact; null from 2**63 on.
    ``identity_error`` is measured: how far the covariance of all whitened
    distinct vectors is from the identity.

    Vectors that are null, empty or hold null or non-finite entries have no
    rows, nor have those whose length is not the most common one. Rows with
    the same or no id are kept one by one. Directions without variance are no
    components: fewer than two distinct vectors give no rows. Entries must be
    below 2**50. Other columns are ignored.
    """
    usable = _whole_numbers(rows.select(F.col(key).alias("vec_id"), F.col(vector).alias("v")), "v").select("vec_id", "x")
    distinct = stored(usable.select("x").distinct().withColumn("size", F.size("x")))
    common = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = common or (1, 0)
    distinct = distinct.filter(F.col("size") == size).select("x")

    sums = _summed(distinct, size, lambda x: x.sum(axis=0), "long").reshape(-1) if n else np.zeros(size, np.int64)
    mean = sums // max(n, 1) + (sums % max(n, 1)) / max(n, 1)
    covariance = _summed(distinct, size, lambda x: (x - mean).T @ (x - mean), "double") / n if n > 1 else np.zeros((size, size))
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return usable.filter("false").selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    scaled, explained = vectors / np.sqrt(values), values / np.trace(covariance)
    error = float(np.abs(_summed(distinct, len(values), lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double") / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, size), np.int64)
            centred, steps = x - mean, n * x - sums
            deviation = pa.array((steps * steps).sum(axis=1), mask=(centred ** 2).sum(axis=1) * float(n) ** 2 >= 2.0 ** 63)
            row = np.repeat(np.arange(len(x)), len(values))
            yield pa.record_batch([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)), pa.array((centred @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    return map_batches(
        usable.filter(F.size("x") == size), project,
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


def document_embeddings_whitened(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings`` along their 16 leading components."""
    return whitened_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
