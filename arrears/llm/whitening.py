"""Whitened embeddings: centred, turned onto their main components and scaled to unit variance.

The components are the leading eigenvectors of the vectors' covariance, found by a block
Jacobi-Davidson iteration. The covariance is never built. Spark multiplies it with a few
columns at a time: each task centres its vectors, multiplies them in and returns one sum.
An outer step takes the best approximations in a subspace (Rayleigh-Ritz), locks those whose
residual is down to rounding, and extends the subspace by corrections of the others. The
corrections solve their projected equations by a few steps of MINRES.

Vectors that are null, empty, or hold null or non-finite entries are left out. So are vectors
of another length than the most frequent one. Repeated rows count as often as they occur. A
component along which the vectors don't vary has no whitened value and isn't returned, so equal
vectors, a single one or none at all have no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.session import table_path, write_parquet

#: A residual is down to rounding at this share of the largest eigenvalue.
PRECISION = 2e-14
#: MINRES steps for one correction, and the share of the residual at which it ends early.
INNER_STEPS, INNER_PRECISION = 12, 1e-3
OUTER_STEPS = 300


class Whitening(NamedTuple):
    """What was learned from the vectors; ``components`` holds one unit column for each of ``variances``."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete, finite and of the most frequent length."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x).cast("double") < float("inf"), F.lit(False)))
    whole = rows.where(finite & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(column) == (lengths["length"] if lengths else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``work`` over all ``vectors``, a batch of rows at a time.

    Every core returns one partial sum, however many files the table has.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [None]
        for batch in batches:
            part = work(matrix(batch.column(0)))
            parts[0] = part if parts[0] is None else parts[0] + part
        if parts[0] is not None:
            yield pa.record_batch({"part": [parts[0].tobytes()], "kind": [parts[0].dtype.str], "columns": [parts[0].shape[-1]]})

    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    parts = vectors.coalesce(tasks).mapInArrow(partial, "part binary, kind string, columns long").collect()
    return sum(np.frombuffer(p["part"], p["kind"]).reshape(-1, p["columns"]) for p in parts) if parts else None


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole numbers are subtracted before anything is rounded."""
    return (rows * vectors - sums) / rows if vectors.dtype.kind == "i" else vectors - sums / rows


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``columns`` add to the orthonormal columns ``against``."""
    for _ in range(2):  # once more, for what rounding left
        columns = columns - against @ (against.T @ columns)
        left, size, _ = np.linalg.svd(columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300), full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """Approximate solutions of ``multiply(x) = right``, each column a symmetric system of its own."""
    safe = lambda x: np.where(x > 0, x, 1.0)
    size = np.linalg.norm(right, axis=0)
    v, v_before, step, step_before, x = right / safe(size), *(np.zeros_like(right) for _ in range(4))
    rest, beta = size.copy(), np.zeros_like(size)
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(INNER_STEPS):
        product = multiply(v)
        alpha = (v * product).sum(axis=0)
        product -= alpha * v + beta * v_before
        beta_next = np.linalg.norm(product, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        above, far_above = sin * alpha + cos_before * cos * beta, sin_before * beta
        pivot = safe(np.hypot(diagonal, beta_next))
        cos_before, cos, sin_before, sin = cos, diagonal / pivot, sin, beta_next / pivot
        step_before, step = step, (v - far_above * step_before - above * step) / pivot
        x += cos * rest * step
        rest = -sin * rest
        v_before, v, beta = v, product / safe(beta_next), beta_next
        if (np.abs(rest) <= INNER_PRECISION * size).all():
            break
    return x


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``multiply`` returns the product of the ``size`` by ``size`` matrix with some columns.
    """
    basis = orthonormal(np.random.default_rng(7).standard_normal((size, count)), np.zeros((size, 0)))
    image = multiply(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    largest = 0.0
    for _ in range(OUTER_STEPS):
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, np.abs(ritz).max())
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        exact = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        done = len(exact) if exact.all() else int(np.argmin(exact))  # larger ones first, so that none is passed over
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, ritz, residual = basis[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        open_pairs = residual.shape[1]
        known = np.hstack([locked, basis[:, :open_pairs]])
        project = lambda t, known=known: t - known @ (known.T @ t)
        shifted = lambda t, shift=ritz[:open_pairs]: project(multiply(project(t)) - shift * project(t))
        corrections = minres(shifted, -project(residual))
        if basis.shape[1] + open_pairs > max(4 * count, 20):
            basis, image = basis[:, : 2 * open_pairs], image[:, : 2 * open_pairs]
        new = orthonormal(corrections, np.hstack([locked, basis]))
        if not new.shape[1]:  # rounding left no direction to go: try others
            new = orthonormal(np.random.default_rng(len(values)).standard_normal((size, open_pairs)), np.hstack([locked, basis]))
        if not new.shape[1]:  # the subspace is everything, so only products can be more exact
            image = multiply(basis)
            continue
        basis, image = np.hstack([basis, new]), np.hstack([image, multiply(new)])
    raise ArithmeticError(f"{count - len(values)} components did not reach double precision")


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Learn up to ``count`` components from a table with one column of usable vectors; None if it is empty."""
    sums = total(vectors, lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x)))[None, :])
    if sums is None:
        return None
    rows, sums = int(sums[0, -1]), sums[0, :-1]
    multiply = lambda t: total(vectors, lambda x: (y := centred(x, rows, sums)).T @ (y @ t)) / rows
    variance = float(total(vectors, lambda x: np.square(centred(x, rows, sums)).sum(keepdims=True))[0, 0]) / rows
    values, components = leading_eigenpairs(multiply, len(sums), min(count, len(sums)))
    varies = values > 1e-12 * max(variance, 1e-300)
    values, components = values[varies], components[:, varies]
    scaled = components / np.sqrt(values)
    error = 0.0
    if len(values):
        covariance = total(vectors, lambda x: (z := centred(x, rows, sums) @ scaled).T @ z) / rows
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(rows, sums, values, components, variance, error)


def whiten(rows: DataFrame, column: str, count: int) -> tuple[DataFrame, Whitening | None]:
    """Usable ``rows`` with ``whitened``, their vector's values along up to ``count`` components, and what was learned.

    Vectors of whole numbers also get ``deviation``: their squared distance to the mean times
    the squared number of rows, exact, or null where it needs more than 64 bits. Input columns
    of these two names are replaced.
    """
    spark = rows.sparkSession
    kept = write_parquet(usable(rows, column), table_path(spark, "vectors"))
    learned = fit(kept.select(column), count)
    if learned is None:
        return kept.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("long")}), None
    n, sums = learned.rows, learned.sums
    scaled = learned.components / np.sqrt(learned.variances)

    def place(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        z = centred(x, n, sums) @ scaled
        ends = np.arange(len(x) + 1, dtype=np.int32) * z.shape[1]
        away = n * x - sums
        fits = np.square(away.astype(np.float64)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        whole = np.square(away).sum(axis=1) if x.dtype.kind == "i" else np.zeros(len(x), np.int64)
        deviation = pa.array(whole, pa.int64(), mask=~fits | (x.dtype.kind != "i"))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, z.ravel()), deviation], ["whitened", "deviation"])

    placed = kept.withColumn("whitened", F.arrow_udf(place, "whitened array<double>, deviation long")(column))
    return placed.withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")}), learned
