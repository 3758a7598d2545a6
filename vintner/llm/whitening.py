"""Whitens embeddings: uncorrelated components of unit variance, by falling share of the variance.

Means and covariances are sums over all distinct vectors, formed by tasks and added up by Spark; only one number
per pair of dimensions reaches the driver, which splits the covariance into components (see
``spectral``). These few directions then go to the tasks, which project every vector.

Vectors are taken as whole numbers (``whole_vectors``), so sums and deviations are exact. Vectors of different lengths
are whitened apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.links import stored
from vintner.llm.spectral import leading_eigenvectors
from vintner.llm.whole_vectors import matrices, whole_numbers

# Whole numbers beyond this count as non-finite, so that the sums of a task stay exact.
LIMIT = 2.0 ** 40


@dataclass
class Whitener:
    """The components of vectors of one length."""

    rows: int  # distinct vectors
    sums: np.ndarray  # exact, per dimension, as Python integers
    eigenvalues: np.ndarray
    directions: np.ndarray  # unit eigenvectors as columns
    explained: np.ndarray  # each component's share of the variance
    identity_error: float = 0.0  # largest difference of the whitened covariance from the identity

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - (self.sums / self.rows).astype(float)) @ self.directions / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[Decimal | None]:
        """The squared distance to the mean, times the squared number of distinct vectors; null beyond 38 digits."""
        largest = self.rows * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest ** 2 * len(self.sums) < 2 ** 63 else object
        exact = ((self.rows * vectors.astype(kind) - self.sums.astype(kind)) ** 2).sum(axis=1)
        return [Decimal(int(d)) if d < 10 ** 38 else None for d in exact]


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> dict[int, np.ndarray]:
    """By vector length, the sum over all vectors of what ``of`` gives for a matrix of them, as one flat array.

    ``kind`` is the type of these numbers; sums of ``long`` return as Python integers.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in matrices(batch.column(0)):
                width = matrix.shape[1]
                total[width] = total.get(width, 0) + of(matrix).ravel()
        for width, values in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([values])], ["width", "sums"])

    exact = "double" if kind == "double" else "decimal(38,0)"
    parts = vectors.mapInArrow(add, f"width int, sums array<{kind}>").select("width", F.posexplode("sums").alias("at", "part"))
    found: dict[int, list] = {}
    for row in parts.groupBy("width", "at").agg(F.sum(F.col("part").cast(exact)).alias("sum")).orderBy("width", "at").collect():
        found.setdefault(row.width, []).append(row.sum)
    if kind == "double":
        return {width: np.array(values) for width, values in found.items()}
    return {width: np.array([int(v) for v in values], object) for width, values in found.items()}


def fit(vectors: DataFrame, components: int) -> dict[int, Whitener]:
    """Whiteners by vector length, from a frame of distinct vectors (one column, array<long>).

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    rows = {r.width: r.rows for r in vectors.groupBy(F.size(F.col(vectors.columns[0])).alias("width")).agg(
        F.count("*").alias("rows")).collect()}
    sums = _sums(vectors, lambda m: m.sum(axis=0), "long")
    means = {width: (total / rows[width]).astype(float) for width, total in sums.items()}

    def scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - means[matrix.shape[1]]
        return centred.T @ centred

    found = {}
    for width, values in _sums(vectors, scatter).items():
        covariance = values.reshape(width, width) / rows[width]
        eigenvalues, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
        real = eigenvalues > 1e-12 * np.trace(covariance)
        found[width] = Whitener(rows[width], sums[width], eigenvalues[real], directions[:, real],
                                eigenvalues[real] / max(np.trace(covariance), np.finfo(float).tiny))

    def moments(matrix: np.ndarray) -> np.ndarray:
        white = found[matrix.shape[1]].whitened(matrix)
        return white.T @ white

    for width, values in _sums(vectors, moments).items():
        kept = len(found[width].eigenvalues)
        found[width].identity_error = float(np.abs(values.reshape(kept, kept) / rows[width] - np.eye(kept)).max(initial=0.0))
    return found


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """The leading whitened components of every usable vector of a frame (id, array).

    Columns: the id, component (from 1), n (distinct vectors), deviation (squared distance to the mean times n squared,
    exact), whitened, explained (share of the variance) and identity_error (largest difference of the whitened
    covariance from the identity). Rows without a usable vector are left out, repeated ones all return. Vectors count once
    in the fit, however often they repeat. Where all vectors are equal there is no component and so no row.
    """
    key, vector = vectors.columns
    whole = vectors.select(F.col(f"`{key}`").alias("id"), whole_numbers(F.col(f"`{vector}`"), LIMIT).alias("vector")).where(
        "vector is not null")
    models = fit(stored(whole.select("vector").distinct(), "distinct-vectors"), components)
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column(1)):
                model = models[matrix.shape[1]]
                kept, size = len(model.eigenvalues), len(rows)
                if kept:
                    deviations = pa.array(model.deviations(matrix), pa.decimal128(38, 0))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(np.repeat(rows, kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * kept, model.rows)), deviations.take(pa.array(np.repeat(np.arange(size), kept))),
                        pa.array(model.whitened(matrix).ravel()), pa.array(np.tile(model.explained, size)),
                        pa.array(np.full(size * kept, model.identity_error))], names)

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(
        project, f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                 "identity_error double").withColumnRenamed("id", key)
