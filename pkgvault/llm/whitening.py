"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is summed up by Spark, task by task. Its eigenvectors come from
spectral divide and conquer. The polar factor of the covariance less a shift,
found by dynamically weighted Halley iterations (QDWH), has eigenvalue 1 where the
covariance's lies above the shift and -1 where it lies below. That gives a projector
onto either invariant subspace, and the covariance is split again within both until
every part is a single component. The components are small enough to go to every
task, which projects its vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import ship_package

EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of the symmetric matrix ``a``."""
    n, x = len(a), a / np.linalg.norm(a)
    low, step = EPS, np.inf  # lower bound of the singular values of x
    while step > 1e-10 or 1 - low > 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(n))))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        step, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
    return x


def invariant_subspaces(a: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first ``k`` vectors span the eigenvectors of ``a``
    with eigenvalues above a shift near the mean one; the others span the rest."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    start = np.random.default_rng(seed).standard_normal((n, n))
    # An eigenvalue at the shift itself belongs to neither side: move the shift a little.
    for nudge in (t * sign * spread / (20 * n) for t in range(10 * n) for sign in (1, -1)):
        above = (polar_factor(a - (mean + nudge) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-9:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    basis = start
    for _ in range(3):
        high, _ = np.linalg.qr(above @ basis[:, :k])
        low, _ = np.linalg.qr(basis[:, k:] - above @ basis[:, k:])
        basis = np.hstack((high, low))
    return np.linalg.qr(basis)[0], k


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and unit eigenvectors as
    columns. Eigenvalues that rounding can't tell apart get any basis of theirs."""
    noise = 4 * EPS * np.linalg.norm(a)
    values, vectors, parts = [], [], [(a, np.eye(len(a)))]
    while parts:
        part, basis = parts.pop()
        n = len(part)
        if np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= noise * n:
            values += np.diag(part).tolist()
            vectors.append(basis)
            continue
        turn, k = invariant_subspaces(part)
        part = turn.T @ part @ turn
        part = (part + part.T) / 2
        parts += [(part[:k, :k], basis @ turn[:, :k]), (part[k:, k:], basis @ turn[:, k:])]
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("vector"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame, width: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` of each batch of vectors, added up over all of them."""
    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(b, width)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    found = (vectors.select("vector").mapInArrow(of_part, f"at int, value {kind}")
             .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    return np.array([r["value"] for r in found])


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened ``components`` of every vector, one row each, largest variance first.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Returns ``vec_id``,
    ``component`` from 1, ``n`` (vectors fitted on: all), ``deviation`` (sum over
    dimensions of ``(n * x - total)**2``, exact while it fits 64 bits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (largest
    departure of the whitened components' covariance from the identity).

    Rows with a null or empty vector, or one shorter than the longest, take no part.
    Repeated rows count as often as they occur; null ids are kept. Directions without
    variance can't be whitened and give no component, so equal vectors give no rows,
    and neither does an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width < 1:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == width)
    counted = _sums(rows, width, "long", lambda x: np.append(x.sum(0), len(x)))
    total, n = counted[:-1], int(counted[-1])
    mean = total / n
    covariance = _sums(rows, width, "double", lambda x: ((x - mean).T @ (x - mean)).ravel()).reshape(width, width) / n
    variance = np.trace(covariance)
    if not variance:
        return spark.createDataFrame([], schema)
    values, directions = eigen_components(covariance)
    count = min(components, int((values > width * EPS * values[0]).sum()))
    values, whiten = values[:count], directions[:, :count] / np.sqrt(values[:count])

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ whiten
        return np.concatenate((white.sum(0), (white.T @ white).ravel()))

    moved = _sums(rows, width, "double", moments) / n
    centre, square = moved[:count], moved[count:].reshape(count, count)
    error = float(np.abs(square - np.outer(centre, centre) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            rows = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, n)),
                pa.array(np.repeat(((n * x - total) ** 2).sum(1), count)),
                pa.array(((x - mean) @ whiten).ravel()),
                pa.array(np.tile(values / variance, rows)),
                pa.array(np.full(rows * count, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
