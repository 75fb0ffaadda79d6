"""Whitening of embeddings by shifted CholeskyQR.

The centred rows A are never gathered. Tasks sum Gram matrices of their rows; each pass
orthogonalises the rows further by a triangular solve with the Cholesky factor of the sum, until
the rows are orthonormal. The product R of all factors satisfies A = QR, so the singular value
decomposition of the small R gives the principal components of all rows. Working on R instead of
one Gram matrix keeps weak components at double precision.

Entries are put on a grid of whole numbers first, so that counts, sums and distances are exact and
do not depend on the order of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.session import table_path

COMPONENTS = 8
STEPS_PER_UNIT = 1024
OFFSET = 100_000
#: Entries at or beyond this size do not fit the grid; their rows are left out, as are infinite ones.
LARGEST_ENTRY = 2.0**30
#: Components weaker than this share of the strongest one's deviation are rounding noise.
LEAST_DEVIATION = 1e-12
MAX_PASSES = 8


@dataclass
class Whitening:
    """A fitted whitening of ``n`` vectors on the grid: their sums and the projection of centred rows."""

    n: int
    sums: np.ndarray  # whole numbers, one per dimension
    directions: np.ndarray  # dimensions x components, unit columns
    variances: np.ndarray  # falling
    explained: np.ndarray  # share of each in the variance of all dimensions

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of whitened values for rows on the grid."""
        return centred(x, self.n, self.sums) @ self.directions / np.sqrt(self.variances)


def on_grid(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows on the grid as int64, which of ``vectors`` they are): complete, finite ones of ``size`` entries."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(fits)
    flat = vectors.filter(pa.array(fits)).flatten().cast(pa.float64())
    rows = flat.to_numpy(zero_copy_only=False).reshape(len(at), size)  # NULL entries become NaN
    usable = (np.abs(rows) < LARGEST_ENTRY).all(axis=1)
    return np.floor(rows[usable] * STEPS_PER_UNIT).astype(np.int64) + OFFSET, at[usable]


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean, subtracted in whole numbers so that the offset costs no digits."""
    return (x * n - sums) / n


def solve_upper(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Q with Q @ r = rows, for an upper triangular ``r``."""
    q = np.empty_like(rows)
    for j in range(r.shape[1]):
        q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _total(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of ``part`` over all rows on the grid; ``part`` maps a batch to an array of a fixed shape.

    Every task sends one number for each cell, and cells are summed in Spark, so the driver
    receives one array however many tasks there are.
    """
    kind = pa.int64() if whole else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(on_grid(batch.column(0), size)[0]) for batch in batches)
        cells = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.record_batch([pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells, kind)], ["cell", "part"])

    sums = rows.mapInArrow(add, f"cell int, part {'bigint' if whole else 'double'}").groupBy("cell").agg(F.sum("part").alias("total"))
    found = sums.toPandas().sort_values("cell")["total"].to_numpy()
    return found.reshape(np.shape(part(np.zeros((0, size), np.int64)))) if len(found) else part(np.zeros((0, size), np.int64))


def _factor(rows: DataFrame, size: int, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the centred rows' QR decomposition, by repeated Gram passes.

    The small shift keeps the Cholesky factor defined when dimensions depend on each other. In such
    directions every pass shrinks R by the shift's root, so they end as noise.
    """
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = centred(x, n, sums)
        for r in factors:
            q = solve_upper(q, r)
        return q.T @ q

    composed = np.eye(size)
    for _ in range(MAX_PASSES):
        g = _total(rows, size, gram)
        if not g.any():
            return np.zeros((size, size))
        shift = size * np.finfo(float).eps * g.diagonal().max()
        r = np.linalg.cholesky(g + shift * np.eye(size)).T
        factors.append(r)
        composed = r @ composed
        if np.abs(g @ g - g).max() < 1e-10:  # orthonormal but for directions without any deviation
            break
    return composed


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fits on all usable vectors of ``column``; None without any.

    Vectors that are NULL, hold NULL, infinite, NaN or huge entries, or differ in length from most
    others (the longer of equally frequent lengths counts) are left out. Directions without
    deviation are no components, so there may be fewer than ``components``.
    """
    vectors = rows.select(column)
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    counted = _total(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)), whole=True)
    n, sums = int(counted[-1]), counted[:-1].astype(np.int64)
    if n == 0:
        return None
    _, deviations, directions = np.linalg.svd(_factor(vectors, size, n, sums))
    kept = min(components, int((deviations > deviations[0] * LEAST_DEVIATION).sum()))
    variances = deviations**2 / n
    return Whitening(n, sums, directions[:kept].T, variances[:kept], variances[:kept] / (variances.sum() or 1.0))


def identity_error(rows: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """The largest entry, in size, of the whitened vectors' covariance less the identity."""
    kept = model.directions.shape[1]

    def products(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([model.whiten(x), np.ones(len(x))])
        return w.T @ w

    found = _total(rows.select(column), len(model.sums), products) / model.n
    mean = found[:kept, kept]
    return float(np.abs(found[:kept, :kept] - np.outer(mean, mean) - np.eye(kept)).max(initial=0.0))


def _squared(scaled: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers."""
    if (scaled.astype(float) ** 2).sum(axis=1).max(initial=0.0) < 2.0**62:
        return pa.array((scaled**2).sum(axis=1), pa.int64()).cast(pa.decimal128(38, 0))
    return pa.array([str(total) for total in (scaled.astype(object) ** 2).sum(axis=1)], pa.string()).cast(pa.decimal128(38, 0))


def whiten(rows: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per usable row: its id, ``whitened`` (one value per component) and ``deviation``.

    ``deviation`` is the squared distance from the mean on the grid, times the square of the
    number of vectors, which makes it whole. Other columns are not read; repeated ids all stay.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, at = on_grid(batch.column(1), len(model.sums))
            values = model.whiten(x)
            ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel(), pa.float64()))
            yield pa.record_batch([batch.column(0).take(pa.array(at)), lists, _squared(x * model.n - model.sums)], ["__id", "whitened", "deviation"])

    kind = rows.schema[id_column].dataType.simpleString()
    found = rows.select(id_column, column).mapInArrow(add, f"__id {kind}, whitened array<double>, deviation decimal(38,0)")
    return found.withColumnRenamed("__id", id_column)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable embedding and component: its whitened value beside the fit's own figures.

    ``deviation`` is NULL where it exceeds a BIGINT.
    """
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    model = fit_whitening(rows)
    if model is None:
        columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {columns}")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )
