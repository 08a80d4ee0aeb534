"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method. The matrix is never built: every product with it is one
pass over the vectors, for several vectors at once. The correction equations are
solved by MINRES; converged components are locked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged

EPS = np.finfo(float).eps
#: Tasks of one pass; each sends one small matrix to the driver.
TASKS = 1024


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: n vectors with these sums, unit axes as columns with
    falling variances, the variance in all directions, and the largest difference
    between the covariance of the whitened vectors and the identity."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def matrix_of(column: pa.Array) -> np.ndarray:
    """Whole vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of part(matrix) over all rows of a one-column table of vectors."""
    def summed(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(matrix_of(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])
    parts = rows.coalesce(TASKS).mapInArrow(summed, "part binary").collect()
    return np.sum([np.frombuffer(r["part"], float) for r in parts], axis=0)


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve apply(x) = b for each column of b, each with its own symmetric operator."""
    x, w, w_old, r_old, r = (np.zeros_like(b) for _ in range(5))
    y, r = b, b
    beta = first = left = np.linalg.norm(b, axis=0)
    beta_old, bar, eps_next = np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    cosine, sine = -np.ones_like(beta), np.zeros_like(beta)
    for step in range(steps):
        v = y / np.maximum(beta, EPS * first)
        y = apply(v)
        if step:
            y = y - beta / beta_old * r_old
        alpha = (v * y).sum(axis=0)
        y = y - alpha / np.maximum(beta, EPS * first) * r
        r_old, r, beta_old, beta = r, y, np.maximum(beta, EPS * first), np.linalg.norm(y, axis=0)
        eps_now, delta = eps_next, cosine * bar + sine * alpha
        gamma_bar, eps_next, bar = sine * bar - cosine * alpha, sine * beta, -cosine * beta
        gamma = np.maximum(np.hypot(gamma_bar, beta), EPS * first)
        cosine, sine = gamma_bar / gamma, beta / gamma
        w_old, w = w, (v - eps_now * w_old - delta * w) / gamma
        x = x + cosine * left * w
        left = sine * left
        if (left <= tolerance * first).all():
            break
    return x


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit columns that span the part of block outside basis."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
        q, r = np.linalg.qr(block)
        block = q[:, np.abs(np.diag(r)) > 1e-10]
    return block


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, *,
                       inner: int = 2, widest: int = 128, rounds: int = 100,
                       seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix and their unit vectors,
    as columns, given only its product with a block of vectors.

    Works until every residual is at the rounding error of a product, and raises
    ArithmeticError if that takes more than the given rounds.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, 4 * count))),
                         np.zeros((size, 0)))
    image, best = product(basis), np.inf
    for _ in range(rounds):
        values, turn = np.linalg.eigh(basis.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, moved = basis @ turn[:, :count], image @ turn[:, :count]
        residual = moved - ritz * values[:count]
        error = np.linalg.norm(residual, axis=0)
        open_ = error > 32 * EPS * max(values[0], 0) * np.sqrt(size)
        # The last digits of a product vary; when a round no longer helps, they are reached.
        if not open_.any() or (error.max() < 1e-12 * values[0] and error.max() > best / 2):
            return values[:count], ritz
        best = min(best, error.max())
        if basis.shape[1] + open_.sum() > max(widest, 3 * count) and basis.shape[1] < size:
            basis, image = basis @ turn[:, :2 * count], image @ turn[:, :2 * count]
        locked, shift = ritz[:, ~open_], values[:count][open_]
        own = ritz[:, open_]

        def outside(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - own * (own * block).sum(axis=0)

        step = minres(lambda v: outside(product(outside(v)) - outside(v) * shift),
                      -outside(residual[:, open_]), inner, 1e-3)
        added = _orthonormal(step, basis)
        if not added.shape[1]:
            added = _orthonormal(np.random.default_rng(seed + 1).normal(size=(size, 1)), basis)
        if not added.shape[1]:
            return values[:count], ritz
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise ArithmeticError("the eigenvectors have not converged")


def whole_steps(vector: Column, scale: int = 256) -> Column:
    """Components in whole steps of 1/scale, rounded down, as longs."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def fit_whitening(steps: DataFrame, components: int) -> Whitening | None:
    """Fit the distinct vectors of longs in the only column of steps; None without any.

    Directions without variance give no component.
    """
    fit = staged(steps.distinct(), "whitening-fit")
    name = fit.columns[0]
    first = fit.first()
    if first is None:
        return None
    sums = fit.select(F.posexplode(name).alias("d", "x")).groupBy("d").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")).sort("d").collect()
    n, sums = sums[0]["n"], [int(r["s"]) for r in sums]
    size, mean = len(sums), np.array([s / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return sum_over(fit, part).reshape(size, -1) / n

    total = float(sum_over(fit, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    values, axes = leading_eigenpairs(product, size, components) if total else (np.zeros(0), np.zeros((size, 0)))
    varied = values > 1e-12 * total
    values, axes = values[varied], axes[:, varied]
    error = 0.0
    if len(values):
        scaled = axes / np.sqrt(values)

        def spread(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled
            return white.T @ white
        error = float(np.abs(sum_over(fit, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())
    return Whitening(n, sums, axes, values, total, error)


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sums of (n * x - s)^2, exact; None where that is no 64-bit number."""
    if n * (int(np.abs(x).max(initial=0)) + max(map(abs, sums)) // n + 1) < 2 ** 31 // max(1, int(len(sums) ** 0.5)):
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 2 ** 63 else None for v in exact.tolist()]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, *, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates, one row for each component.

    Vectors are taken in whole steps of 1/scale, and each distinct one counts once
    in the fit. Columns: id, component (from 1), n (vectors fitted), deviation
    (sum over dimensions of (n * x - sum)^2, null beyond 64 bits), whitened,
    explained (the component's part of all variance), identity_error.

    Vectors that are null, empty or hold null or non-finite components give no
    rows, nor do those of another length than most. Equal vectors get equal rows.
    An empty table, or one without any variance, gives no rows.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    good = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)).select(
        F.col(id_col).cast("long").alias("id"), whole_steps(vector, scale).alias("x"))
    usual = good.groupBy(F.size("x").alias("size")).count().sort(F.desc("count"), "size").first()
    good = good.where(F.size("x") == (usual["size"] if usual else 0))
    found = fit_whitening(good.select("x"), components)
    schema = ("id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches):
        scaled, mean = found.axes / np.sqrt(found.variances), np.array([s / found.n for s in found.sums])
        count = len(found.variances)
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = matrix_of(batch.column("x"))
            deviation = pa.array(_deviation(x, found.n, found.sums), pa.int64())
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), found.n)), deviation.take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(found.variances / found.total, len(x))),
                pa.array(np.full(len(each), found.identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return good.mapInArrow(projected, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whiten(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
