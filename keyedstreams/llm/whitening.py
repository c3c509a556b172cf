"""Whitening of embeddings by shifted Cholesky QR.

Whitened components are uncorrelated and have variance 1.  They follow from the
singular value decomposition of the centred rows, which needs only their triangular
factor R.  Squaring the rows into one covariance matrix and factoring that would lose
half of the digits.  Here the Gram matrix is factored to make the rows nearly
orthogonal, then that of the resulting rows, and so on until it is the identity; the
product of the factors is R to full precision.  A small shift keeps the first factor
defined for rows that are almost dependent.

Each pass reads all rows and sends one small matrix per task; only sums of these,
whose size is the square of the number of dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from keyedstreams.llm.tables import materialize
from keyedstreams.session import load

PASSES = 6
ORTHOGONAL = 1e-10      # a Gram matrix this near to the identity ends the passes
COMPONENTS = 8
PIECE_ROWS = 4096


def _blocks(batches: Iterator[pa.RecordBatch], n_dims: int) -> Iterator[np.ndarray]:
    """The vectors of the first column as matrices of up to ``PIECE_ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.column(0).slice(at, PIECE_ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def _sum_over(vectors: DataFrame, n_dims: int, shape: tuple, part: Callable, kind: type = float) -> np.ndarray:
    """Sum of ``part(block)``, an array of ``shape`` and ``kind``, over all blocks of the vector column.

    Small partitions are read together, so that the number of partial sums depends on
    the cluster and not on the number of files.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches, n_dims):
            total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    sums = (vectors.coalesce(tasks).mapInArrow(add_up, f"i long, v {'long' if kind is int else 'double'}")
            .groupBy("i").agg(F.sum("v").alias("v")).collect())
    out = np.zeros(int(np.prod(shape)), dtype=kind)
    for r in sums:
        out[r["i"]] = r["v"]
    return out.reshape(shape)


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _orthogonal(factors: list[np.ndarray], centre: np.ndarray) -> Callable:
    def gram(block: np.ndarray) -> np.ndarray:
        rows = block - centre
        for factor in factors:
            rows = solve(rows, factor)
        return rows.T @ rows
    return gram


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, shifted further while it isn't positive definite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


class Whitening:
    """What :func:`fit` found: n, exact or rounded sums, the components, their variances and the total one."""

    def __init__(self, n: int, sums: np.ndarray, components: np.ndarray, variances: np.ndarray, total: float):
        self.n, self.sums, self.components, self.variances, self.total = n, sums, components, variances, total

    def project(self, block: np.ndarray) -> np.ndarray:
        """Whitened rows: centred, projected on the components, over their standard deviations."""
        return (block - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def fit(vectors: DataFrame, n_dims: int) -> Whitening:
    """Fit all rows of ``vectors``, one column of arrays of ``n_dims`` numbers without nulls.

    Components whose variance is zero, or too small beside the largest to be told from
    rounding, are left out; rows that are all equal have none.
    """
    n = vectors.count()
    kind = int if isinstance(vectors.schema[0].dataType.elementType, IntegralType) else float
    sums = _sum_over(vectors, n_dims, (n_dims,), lambda block: block.sum(axis=0), kind)
    centre, factors = sums / max(n, 1), []
    gram = _sum_over(vectors, n_dims, (n_dims, n_dims), _orthogonal(factors, centre))
    total = np.trace(gram)
    eps = np.finfo(float).eps
    if total == 0:
        return Whitening(n, sums, np.zeros((0, n_dims)), np.zeros(0), 0.0)
    shift = 11 * (n * n_dims + n_dims * (n_dims + 1)) * eps / 2 * total
    while len(factors) < PASSES and np.abs(gram - np.eye(n_dims)).max() > ORTHOGONAL:
        factors.append(_triangle(gram, 0 if factors else shift))
        gram = _sum_over(vectors, n_dims, (n_dims, n_dims), _orthogonal(factors, centre))
    # What is left of the last Gram matrix belongs to R as well; dependent rows leave zeros in it.
    values, axes = np.linalg.eigh(gram)
    r = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        r = r @ factor
    _, spread, components = np.linalg.svd(r)
    kept = spread > spread[0] * n_dims * eps * 10
    return Whitening(n, sums, components[kept], spread[kept] ** 2 / n, total / n)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` isn't null or empty, has only finite entries, and has the usual number of them."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (sizes["size"] if sizes else 0))


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """``rows`` with a column ``whitened``, the fit, and how far the whitened covariance is from the identity.

    ``whitened`` holds the first ``components`` components by falling variance, or as many
    as there are.  The rows must be :func:`usable`; the fit takes all of them, copies counted
    each time.
    """
    first = rows.select(vector).first()
    n_dims = len(first[0]) if first else 1
    found = fit(rows.select(vector), n_dims)
    found = Whitening(found.n, found.sums, found.components[:components], found.variances[:components], found.total)
    k = len(found.variances)

    def covariance(block: np.ndarray) -> np.ndarray:
        out = found.project(block)
        return out.T @ out / found.n

    error = np.abs(_sum_over(rows.select(vector), n_dims, (k, k), covariance) - np.eye(k)).max() if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(vector)
            for at in range(0, batch.num_rows, PIECE_ROWS):
                piece = batch.slice(at, PIECE_ROWS)
                block = next(_blocks(iter([piece.select([column])]), n_dims))
                out = pa.FixedSizeListArray.from_arrays(pa.array(found.project(block).ravel()), k) if k else \
                    pa.array([[]] * len(block), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*piece.columns, out.cast(pa.list_(pa.float64()))],
                                                 [*piece.schema.names, "whitened"])

    schema = StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType()))])
    return rows.mapInArrow(project, schema), found, float(error)


def run_whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten all embeddings in whole steps of 1/1024, one row per embedding and component.

    ``deviation`` is the exact squared distance from the mean, times n squared; null where
    a 64-bit number can't hold it.
    """
    rows = usable(load(spark, tables, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c * 1024) + 100_000)
    rows = materialize(rows.select("vec_id", whole.alias("x")), "whole-embeddings")
    whitened, found, error = whiten(rows, "x")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in found.sums])
    away = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.n)), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e / found.total)) for e in found.variances])
    return whitened.select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "i").alias("explained"), F.lit(error).alias("identity_error"))
