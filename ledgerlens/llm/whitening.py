"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A. Every pass over them sums a
Gram matrix, whose Cholesky factor R turns the rows, by a triangular solve, into
nearly orthonormal columns. The first factor is shifted, so that it exists for
any A; the next passes start from its rows and repair what the shift left. The
product of all factors has the singular values of A, and its right singular
vectors are the principal components.

Vectors are whole numbers, steps of a grid. Their sums and their distances from
the mean are therefore exact however far from zero they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

LARGEST = float(1 << 40)  # entries beyond it can't be told from damaged ones
NO_VARIANCE = 1e-12  # part of all variance below which a component is rounding noise


def grid_steps(vector: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole steps of 1 / ``steps`` plus ``offset``. Null if the vector
    or an entry is null, not finite, or beyond 2**40."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def rows_of(batch: pa.RecordBatch, n_dims: int, name: str = "x") -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def summed(vectors: DataFrame, n_dims: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``measure`` makes of a block of them, an
    array. Tasks send one row per entry, and Spark adds these up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(rows_of(batch, n_dims)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    found = vectors.select("x").mapInArrow(add, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in found.orderBy("entry").collect()])


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix."""
    solved = np.empty_like(rows)
    for j in range(len(upper)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ upper[:j, j]) / upper[j, j]
    return solved


def centre(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean ``sums / n``, rounded once."""
    return (n * x - sums) / n


def triangular_factors(vectors: DataFrame, n: int, sums: np.ndarray, max_passes: int = 8) -> np.ndarray:
    """R of the centred rows' QR decomposition, composed of a factor a pass.

    Every Gram matrix gets a shift of some rounding errors, without which a
    matrix of lower rank has no factor. The passes end with the first Gram matrix
    that is nearly a projection: its rows were as good as orthonormal.
    """
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = centre(x, n, sums)
        for factor in factors:
            rows = solve_right(rows, factor)
        return rows.T @ rows

    n_dims = len(sums)
    composed = np.eye(n_dims)
    for _ in range(max_passes):
        found = summed(vectors, n_dims, gram, "double").reshape(n_dims, n_dims)
        largest = np.linalg.norm(found, 2)
        if not largest:
            return np.zeros((n_dims, n_dims))
        shift = 11 * n_dims * np.finfo(float).eps * largest
        factors.append(np.linalg.cholesky(found + shift * np.eye(n_dims)).T)
        composed = factors[-1] @ composed
        if np.abs(found @ found - found).max() < 1e-3:
            break
    return composed


def whiten(vectors: DataFrame, n_components: int = 16, id_col: str = "vec_id") -> DataFrame:
    """Project vectors on their principal components, scaled to variance 1.

    ``vectors`` has ``id_col`` and ``x``, a list of whole numbers. Mean and
    components are those of the different vectors, each counted once, so that
    copies have no weight. Returns a row per vector and component, at most
    ``n_components`` by falling variance: the id, ``component`` from 1, ``n``
    different vectors, ``deviation`` (squared distance from the mean times n**2,
    exact; null beyond 64 bits), ``whitened``, ``explained`` (part of all
    variance) and ``identity_error``, the largest difference between the
    covariance of the whitened vectors and the identity.

    Rows with a null ``x`` are dropped, and so are those of another length than
    most (of equally frequent lengths, the smallest stays). Components without
    variance have no rows, so equal vectors alone give an empty result. Repeated
    and null ids get their own rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    result = f"{id_col} bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = vectors.where("x is not null").select(F.col(id_col).cast("long").alias(id_col), "x")
    lengths = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("n_dims")).count()
    common = lengths.orderBy(F.desc("count"), "n_dims").first()
    if common is None:
        return spark.createDataFrame([], result)
    n_dims = common.n_dims
    vectors = vectors.where(F.size("x") == n_dims)

    folder = work_dir(spark, "whitening", uuid.uuid4().hex)
    vectors.select("x").distinct().write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    n, sums = different.count(), summed(different, n_dims, lambda x: x.sum(axis=0), "bigint")

    _, singular, components = np.linalg.svd(triangular_factors(different, n, sums))
    variances = singular**2 / n
    kept = np.flatnonzero(variances > NO_VARIANCE * variances.sum())[:n_components]
    if not len(kept):
        return spark.createDataFrame([], result)
    explained = variances[kept] / variances.sum()
    scaled = components[kept].T / np.sqrt(variances[kept])

    def covariance(x: np.ndarray) -> np.ndarray:
        white = centre(x, n, sums) @ scaled
        return white.T @ white

    error = float(np.abs(summed(different, n_dims, covariance, "double").reshape(len(kept), -1) / n - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = rows_of(batch, n_dims), len(kept)
            away = n * x - sums
            exact = (away * away).sum(axis=1)
            too_far = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                pa.array(np.repeat(exact, k), mask=np.repeat(too_far, k)),
                pa.array((centre(x, n, sums) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, result)


def run_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings on a grid of 1/64."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return whiten(embeddings.select("vec_id", grid_steps("embedding").alias("x")))
