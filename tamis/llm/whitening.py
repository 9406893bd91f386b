"""Whitening of embeddings through shifted CholeskyQR.

Whitened vectors have no mean and uncorrelated components of variance one. The components come from the R factor of
the centred rows, not from their covariance matrix, whose condition is the square of theirs:

1. every task solves its rows against the R found so far and returns the Gram matrix of the result;
2. the Cholesky factor of the summed matrix is multiplied onto R. The first pass adds a small shift to the diagonal,
   so that it succeeds for nearly dependent dimensions; later passes undo what the shift left over;
3. after three passes the singular value decomposition of R gives the components.

Rows are centred before anything is multiplied, from exact sums when the vectors hold integers. The driver receives
matrices of dimensions x dimensions only, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.staging import staged

_PASSES = 3
_ROUNDING = np.finfo(float).eps


def _rows(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    """The vectors of a batch as one matrix."""
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows that give ``rows`` when multiplied by the upper triangular matrix ``upper``."""
    out = np.empty_like(rows)
    for k in range(len(upper)):
        out[:, k] = (rows[:, k] - out[:, :k] @ upper[:k, k]) / upper[k, k]
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``directions`` has one unit column per component, ``variances`` their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def spread(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times each row's distance from the mean, exact for integers."""
        return rows * self.sums.dtype.type(self.n) - self.sums

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.spread(rows) / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def _column_sums(vectors: DataFrame, dtype: np.dtype) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + _rows(batch).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums), pa.array([n] * len(sums))],
                                             names=["i", "s", "n"])

    kind = "long" if dtype.kind == "i" else "double"
    parts = vectors.select("vector").mapInArrow(run, f"i int, s {kind}, n long")
    totals = parts.groupBy("i").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("i").collect()
    return (totals[0]["n"] if totals else 0), np.array([r["s"] for r in totals], dtype)


def _gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the outer products of all prepared rows; each task returns one partial matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = prepare(_rows(batch))
                total += rows.T @ rows
        cells = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(cells[0] * size + cells[1]), pa.array(total[cells])], names=["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    upper = np.zeros(size * size)
    upper[sums["cell"]] = sums["value"]
    upper = upper.reshape(size, size)
    return upper + np.triu(upper, 1).T


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fits on all rows of ``vector``, an array column of long or double without nulls, all of one length.

    Gives at most ``components``, those of largest variance first, and none for directions without variance. Each
    points to where its largest entry is positive. Without rows there are no components.
    """
    dtype = np.dtype(np.int64 if "bigint" in dict(vectors.dtypes)["vector"] else np.float64)
    n, sums = _column_sums(vectors, dtype)
    size = len(sums)
    model = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    if not n:
        return model
    upper = np.eye(size)
    for k in range(_PASSES):
        gram = _gram(vectors, lambda rows, r=upper: solve_rows(model.centred(rows), r), size)
        scale = np.trace(gram)
        if not scale:
            return model
        # The first shift covers the rounding of the whole product, later ones that of a matrix near the identity.
        shift = 11 * (n * size + size * (size + 1)) * _ROUNDING * scale if k == 0 else 4 * size * _ROUNDING
        upper = np.linalg.cholesky(gram + shift * np.eye(size)).T @ upper
    _, singular, right = np.linalg.svd(upper)
    varied = singular[:components] > singular[0] * size * 1e-12
    directions = right[:components][varied].T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    return Whitening(n, sums, directions, singular[:components][varied] ** 2 / n, float((singular**2).sum() / n))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    size = len(model.variances)
    return float(np.abs(_gram(vectors, model.whiten, size) / model.n - np.eye(size)).max()) if size else 0.0


def whiten(vectors: DataFrame, model: Whitening, key: str) -> DataFrame:
    """(key, deviation, whitened): the whitened vector of each row of (key, vector).

    ``deviation`` is the squared length of n times the row's distance from the mean, exact for integers; it raises an
    error where that does not fit 64 bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _rows(batch)
            spread = model.spread(rows)
            if rows.dtype.kind == "i" and (spread.astype(float) ** 2).sum(axis=1).max() >= 2**63:
                raise OverflowError("a deviation exceeds 64 bits")
            white = model.whiten(rows)
            offsets = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array((spread**2).sum(axis=1)), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                names=[key, "deviation", "whitened"])

    types = dict(vectors.dtypes)
    return vectors.select(key, "vector").mapInArrow(
        run, f"`{key}` {types[key]}, deviation {types['vector'][6:-1]}, whitened array<double>")


def finite_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    x = F.col(column)
    # NaN counts as greater than infinity.
    return embeddings.filter(x.isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, in steps of 1/64 and fitted on all of them."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = staged(finite_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
                     .select("vec_id", steps.cast("array<bigint>").alias("vector")), "vectors")
    model = fit_whitening(vectors)
    error = identity_error(vectors, model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whiten(vectors, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))
