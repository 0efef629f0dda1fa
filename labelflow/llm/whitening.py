"""Whitens embeddings: centred, turned onto their principal components and scaled to unit variance.

Vectors are whole numbers (embeddings on a fixed grid), so counts and sums are
exact and don't depend on how the rows are spread.  Repeated vectors are
fitted once.  Tasks return one small matrix of centred products each; only
the sum over all of them, with one row per dimension, reaches the caller,
where the components are worked out and sent back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from labelflow.llm.batches import column
from labelflow.llm.eigen import leading_eigenpairs
from labelflow.session import materialize

COMPONENTS = 16
FLAT = 1e-12  # components with less than this share of the variance are rounding errors


@dataclass
class Whitening:
    """What was fitted: how many distinct vectors, their sums, and the components scaled to unit variance."""

    n: int
    sums: list[int]
    explained: list[float]
    scaled: np.ndarray  # one column per component
    identity_error: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as the nearest whole numbers and what they lack, times ``n``."""
        whole = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return (np.array(whole, np.int64),
                np.array([s - self.n * w for s, w in zip(self.sums, whole, strict=True)], np.int64))


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(parts: DataFrame) -> dict[int, int | float]:
    """Element by element sums of the arrays in the column ``part``; as many rows as an array is long."""
    rows = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    return {r["place"]: r["sum"] for r in rows.collect()}


def _partial(vectors: DataFrame, vector_col: str, kind, add) -> DataFrame:
    """One array per task: ``add`` turns a batch of vectors into one, and these are added up."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                made = add(batch.column(0))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)])], names=["part"])

    return vectors.select(column(vector_col)).mapInArrow(run, StructType([StructField("part", ArrayType(kind))]))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit the distinct vectors, arrays of longs; those shorter than the longest don't count.

    The result is None if there are no vectors or only empty ones.
    """
    size = vectors.agg(F.max(F.size(column(vector_col)))).first()[0]
    if not size or size < 0:
        return None
    distinct = materialize(vectors.select(column(vector_col).alias("vector")).where(F.size("vector") == size).distinct())
    n = distinct.count()
    wide = _partial(distinct, "vector", LongType(), lambda part: _matrix(part, size).sum(axis=0))
    sums = _summed(wide.select(F.transform("part", lambda x: x.cast("decimal(38,0)")).alias("part")))
    found = Whitening(n, [int(sums[i]) for i in range(size)], [], np.zeros((size, 0)), 0.0)
    whole, lacking = found.centre()

    def products(part: pa.Array) -> np.ndarray:
        centred = (_matrix(part, size) - whole).astype(np.float64) - lacking / n
        return centred.T @ centred

    added = _summed(_partial(distinct, "vector", DoubleType(), products))
    covariance = np.array([added[i] for i in range(size * size)]).reshape(size, size) / n
    covariance = (covariance + covariance.T) / 2
    total = np.trace(covariance)
    values, directions = leading_eigenpairs(covariance, components)
    kept = values > FLAT * total
    found.explained = (values[kept] / total).tolist() if total > 0 else []
    found.scaled = directions[:, kept] / np.sqrt(values[kept])
    left = found.scaled.T @ covariance @ found.scaled - np.eye(found.scaled.shape[1])
    found.identity_error = float(np.abs(left).max(initial=0.0))
    return found


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "vector") -> DataFrame:
    """``vectors`` of the fitted length with ``whitened``, one double per component, and ``deviation`` from the mean.

    ``deviation`` is the squared distance from the mean times the square of
    the number of fitted vectors, which is a whole number; it is null where
    that is beyond a long.  Columns of these names are replaced.
    """
    made = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]
    kept = [f for f in vectors.schema if f.name not in ("whitened", "deviation")]
    at = [f.name for f in kept].index(vector_col)
    schema = StructType([*kept, *made])
    whole, lacking = fitted.centre()
    size, n, scaled = len(whole), fitted.n, fitted.scaled

    def run(batches):
        for batch in batches:
            away = _matrix(batch.column(at), size) - whole
            projected = (away.astype(np.float64) - lacking / n) @ scaled
            if size * (n * (float(np.abs(away).max(initial=0)) + 1)) ** 2 >= 2 ** 62:
                away = away.astype(object)  # Python's whole numbers have no limit
            squares = ((n * away - lacking) ** 2).sum(axis=1)
            offsets = np.arange(len(away) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.reshape(-1))),
                 pa.array([int(s) if s < 2 ** 63 else None for s in squares], pa.int64())], names=schema.names)

    usable = vectors.where(F.size(column(vector_col)) == size)
    return usable.select(*[column(f.name) for f in kept]).mapInArrow(run, schema)


def on_grid(vector: str, steps: int, shift: int):
    """A column of whole numbers: each entry in ``steps`` to the unit, rounded down, plus ``shift``."""
    return F.transform(column(vector), lambda c: F.floor(c.cast("double") * steps) + shift)


def complete_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor holds null, NaN or infinite entries."""
    entry = column(vector_col)
    return vectors.where(entry.isNotNull() & F.forall(
        entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
