"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are made orthogonal in three passes over the data. Each pass
sums the Gram matrix of the rows, as the passes before left them, and takes its
Cholesky factor R; the next pass solves every row against it. The first factor is
of a slightly shifted matrix, so that it exists however close to dependent the
dimensions are. The product of the factors has the singular values and right
vectors of the whole table, without ever squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import unpack, whole_vectors

PASSES = 3
EPSILON = float(np.finfo("float64").eps)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def summed_products(vectors: DataFrame, dims: int, use: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``use(row)`` with itself. Every
    task sends one matrix; Spark adds them up entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = use(unpack(batch.column(0), dims))
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "x"])

    entries = (vectors.mapInArrow(run, "i bigint, j bigint, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
               .toPandas())
    size = int(entries["i"].max()) + 1
    out = np.empty((size, size))
    out[entries["i"], entries["j"]] = entries["x"]
    return out


def count_and_sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack(batch.column(0), dims)
            small = np.abs(rows).max(initial=0) < 1 << 40
            sums = (rows if small else rows.astype(object)).sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(dims + 1)), pa.array(
                [Decimal(int(x)) for x in (len(rows), *sums)], pa.decimal128(38, 0))], ["i", "x"])

    sums = dict(vectors.mapInArrow(run, "i bigint, x decimal(38,0)").groupBy("i").agg(F.sum("x")).collect())
    return int(sums.get(0, 0)), [int(sums.get(i + 1, 0)) for i in range(dims)]


def principal_axes(vectors: DataFrame, dims: int, n: int, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances of the rows along their principal axes, falling, and the axes as
    rows. Axes without variance are left out."""
    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = rows - centre
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    for step in range(PASSES):
        gram = summed_products(vectors, dims, orthogonal)
        size = np.trace(gram)
        if not size:
            return np.empty(0), np.empty((0, dims))
        # Later passes need no shift but for dimensions without variance.
        shift = (11 * (n * dims + dims * (dims + 1)) if step == 0 else 1) * EPSILON * size
        factors.append(np.linalg.cholesky(gram + min(shift, size) * np.eye(dims)).T)
    whole = np.eye(dims)
    for factor in factors:
        whole = factor @ whole
    _, values, axes = np.linalg.svd(whole)
    real = values > values[0] * 1e-9
    return values[real] ** 2 / n, axes[real]


def whitened_vectors(df: DataFrame, *, id_col: str = "vec_id", vec_col: str = "embedding",
                     components: int = 4) -> DataFrame:
    """The first principal components of every vector, scaled to variance one.

    One row per vector and component: the id, ``component`` (from 1, by falling
    variance), ``whitened``, ``explained`` (its share of the variance), ``n``
    (distinct vectors), ``deviation`` (sum over the dimensions of
    ``(n * x - sum)^2``, exact) and ``identity_error``, how far the covariance of
    ``whitened`` is from the identity at most, measured in a pass of its own.

    Components are ``floor(256 * x)``. Means and variances are taken over each
    distinct vector once, so copies carry no weight. Vectors that are NULL or hold
    NULL or non-finite components are dropped; repeated rows and NULL ids are
    kept. There are no rows for components without variance, so none at all where
    all vectors are equal or the table is empty. Other columns are ignored."""
    rows, dims = whole_vectors(df.select(F.col(id_col).alias("__id"), F.col(vec_col).alias("__vector")), "__vector")
    rows = rows.select(F.col("__id").alias(id_col), "vector").checkpoint()
    fit = rows.select("vector").distinct().checkpoint()
    n, sums = count_and_sums(fit, dims)
    centre = np.array([s / max(n, 1) for s in sums])
    variances, axes = principal_axes(fit, dims, n, centre) if n else (np.empty(0), np.empty((0, dims)))
    kept = min(components, len(variances))
    share = (variances / variances.sum())[:kept].tolist()
    scaled = (axes[:kept] / np.sqrt(variances[:kept, None])).T
    error = 0.0
    if kept:
        covariance = summed_products(fit, dims, lambda rows: (rows - centre) @ scaled) / n
        error = float(np.abs(covariance - np.eye(kept)).max())
    total = sum(s * s for s in sums)
    largest = max(map(abs, sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpack(batch.column(1), dims)
            white = (x - centre) @ scaled
            peak = int(np.abs(x).max(initial=0))
            exact = x if dims * peak * max(peak, largest) < 1 << 63 else x.astype(object)
            squares, crossed = (exact * exact).sum(axis=1), (exact * np.array(sums, exact.dtype)).sum(axis=1)
            deviations = pa.array([Decimal(n * n * int(a) - 2 * n * int(b) + total) for a, b in zip(squares, crossed)],
                                  pa.decimal128(38, 0))
            for k in range(kept):
                same = lambda value, kind: pa.array(np.full(len(x), value), kind)
                yield pa.record_batch([batch.column(0), same(k + 1, pa.int32()), same(n, pa.int64()), deviations,
                                       pa.array(white[:, k]), same(share[k], pa.float64()), same(error, pa.float64())],
                                      [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, component int, n bigint, "
                                "deviation decimal(38,0), whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``. ``deviation`` is
    NULL where it does not fit a long, as in tables of many million vectors."""
    white = whitened_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))
