"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

The leading eigenvectors of the covariance come from the Jacobi-Davidson
method, which only needs products of the covariance with a few vectors. Each
product is one pass over the vectors; the covariance itself is never built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.store import written

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this size after scaling can't be held exactly and count as missing.
LARGEST = 2.0 ** 52
#: Numbers in a stored block of vectors.
BLOCK = 1 << 19
#: Inner steps for each correction, and vectors that the search space may hold for each component.
INNER, SPACE = 4, 8
#: Tasks of a pass over the vectors for each core, at most.
TASKS_A_CORE = 3
#: A residual counts as zero below this share of the largest eigenvalue.
PRECISION = 1e-14
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _blocks(dim: int):
    """Usable vectors as whole numbers, many to a row: ``ids`` and ``x`` (64-bit, row by row)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding")
            flat = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
            scaled = np.floor(flat * SCALE)
            good = (np.abs(scaled) < LARGEST).all(axis=1)  # false for NaN, which a null has become
            x, ids = scaled[good].astype("<i8") + SHIFT, batch.column("vec_id").filter(pa.array(good))
            step = max(1, BLOCK // dim)
            for i in range(0, len(x), step):
                yield pa.record_batch([pa.array([ids[i:i + step].to_pylist()], pa.list_(pa.int64())),
                                       pa.array([x[i:i + step].tobytes()], pa.binary())], ["ids", "x"])
    return run


class Vectors:
    """Stored whole-number vectors, with sums over all of them."""

    def __init__(self, blocks: DataFrame, dim: int):
        self.blocks, self.dim = blocks, dim
        # There are many passes, so each has few tasks, even if the vectors lie in many small files.
        self._rows = blocks.select("x").rdd.coalesce(TASKS_A_CORE * blocks.sparkSession.sparkContext.defaultParallelism)
        total = self._sum(lambda x: np.append(x.sum(axis=0), len(x))) + np.zeros(dim + 1, np.int64)
        self.sums, self.n = total[:-1], int(total[-1])
        self.mean = divmod(self.sums, self.n) if self.n else None

    def _sum(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``part`` over all blocks, added up in tasks first."""
        dim = self.dim

        def one_task(rows):
            total = 0
            for row in rows:
                total = total + part(np.frombuffer(row.x, "<i8").reshape(-1, dim))
            yield total
        return np.asarray(self._rows.mapPartitions(one_task).reduce(np.add))

    def mean_of(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean over all vectors of what ``part`` adds up for some centred ones."""
        centre = centred(self.mean, self.n)
        return self._sum(lambda x: part(centre(x))) / self.n

    def covariance_times(self, v: np.ndarray) -> np.ndarray:
        return self.mean_of(lambda c: c.T @ (c @ v))


def centred(mean: tuple[np.ndarray, np.ndarray], n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtract a mean given as whole part and remainder over ``n``, without rounding the whole part."""
    whole, rest = mean
    return lambda x: (x - whole) - rest / n


def _corrections(times, theta: np.ndarray, ritz: np.ndarray, residual: np.ndarray, steps: int) -> np.ndarray:
    """Solve the projected correction equations, all at once, by ``steps`` steps of MINRES."""
    def clear(y):
        return y - ritz @ (ritz.T @ y)

    def norm(y):
        return np.linalg.norm(y, axis=0)

    right = -clear(residual)
    x = older = old = last = np.zeros_like(right)
    beta = eta = norm(right)
    v = right / np.where(beta > 0, beta, 1)
    c0 = c1 = np.ones_like(beta)
    s0 = s1 = np.zeros_like(beta)
    for _ in range(steps):
        y = clear(times(v) - theta * v)
        alpha = (v * y).sum(axis=0)
        y = y - alpha * v - beta * last
        following = norm(y)
        delta = c1 * alpha - c0 * s1 * beta
        rho = np.hypot(delta, following)
        going = rho > 0
        rho = np.where(going, rho, 1)
        new = (v - s0 * beta * older - (s1 * alpha + c0 * c1 * beta) * old) / rho
        x = x + np.where(going, delta / rho * eta, 0) * new
        c0, c1, s0, s1 = c1, delta / rho, s1, following / rho
        eta = -s1 * eta
        older, old, last = old, new, v
        v = y / np.where(following > 0, following, 1)
        beta = following
    return x


def _new_directions(basis: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``found`` adds to ``basis``."""
    out = basis
    for v in found.T:
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - out @ (out.T @ v)
        left = np.linalg.norm(v)
        if left > 1e-12 * size:
            v = v / left
            v = v - out @ (out.T @ v)
            out = np.column_stack([out, v / np.linalg.norm(v)])
    return out[:, basis.shape[1]:]


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], dim: int, wanted: int,
                       patience: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``times`` multiplies the matrix, which must have no negative eigenvalues,
    with the columns of an array. Pairs whose residual is zero to double
    precision are locked: they stay in the search space, but get no more
    corrections. Stops once all wanted pairs are, or once rounding has kept
    the residuals from falling for ``patience`` steps.
    """
    wanted = min(wanted, dim)
    start = np.random.default_rng(1).standard_normal((dim, min(dim, 2 * wanted)))
    basis = _new_directions(np.zeros((dim, 0)), start)
    image = times(basis)
    best, waited = np.inf, 0
    while True:
        small = basis.T @ image
        value, turn = np.linalg.eigh((small + small.T) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        theta, ritz = value[:wanted], basis @ turn[:, :wanted]
        residual = image @ turn[:, :wanted] - theta * ritz
        size = np.linalg.norm(residual, axis=0)
        is_open = size > PRECISION * value[0]
        waited = 0 if size.max() < best / 2 else waited + 1
        best = min(best, size.max())
        if not is_open.any() or basis.shape[1] == dim or (waited >= patience and best < 1e-10 * value[0]):
            return theta, ritz
        if basis.shape[1] + is_open.sum() > SPACE * wanted:
            keep = turn[:, :2 * wanted]
            basis, image = basis @ keep, image @ keep
        found = _corrections(times, theta[is_open], ritz, residual[:, is_open], INNER)
        new = _new_directions(basis, found)
        if not new.shape[1]:
            new = _new_directions(basis, np.random.default_rng(basis.shape[1]).standard_normal((dim, 1)))
        basis, image = np.column_stack([basis, new]), np.column_stack([image, times(new)])


def _rows(dim: int, n: int, sums: np.ndarray, mean, project: np.ndarray, explained: np.ndarray, error: float | None):
    """Output rows of each block; ``project`` has NaN columns for components without variance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, count = centred(mean, n), project.shape[1]
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("x")):
                x = np.frombuffer(data.as_py(), "<i8").reshape(-1, dim)
                c = centre(x)
                fits = ((c * n) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                # Wraps around where the sum doesn't fit; those rows are null.
                deviation = ((x * n - sums) ** 2).sum(axis=1)
                white = (c @ project).ravel()
                rows = len(x)
                yield pa.record_batch(
                    [ids.values.take(pa.array(np.repeat(np.arange(rows), count))),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                     pa.array(np.full(rows * count, n)),
                     pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                     pa.array(white, mask=np.isnan(white)),
                     pa.array(np.tile(explained, rows), mask=np.tile(np.isnan(explained), rows)),
                     pa.array([error] * (rows * count), pa.float64())],
                    [x.split()[0] for x in OUTPUT.split(", ")])
    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their leading principal components.

    Entries become whole numbers first (see SCALE), so that sums over all
    vectors are exact. Returns a row for each vector and component, numbered
    from 1 by falling variance: ``n`` (vectors in all), ``deviation`` (sum over
    the dimensions of (n * x - sum of x) squared), ``whitened`` (unit variance,
    either sign), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of
    ``whitened`` and the identity).

    Left out are vectors that are null, empty, hold a null, a non-finite entry
    or one beyond 2**52 after scaling, or have another length than most (the
    longer of two equally frequent lengths counts). Repeated rows and rows
    without a vec_id count as rows of their own. ``deviation`` is null where it
    doesn't fit a long, ``whitened`` for a component without variance. With
    fewer dimensions than ``components`` there are fewer components. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    length = F.size("embedding")
    common = given.where(length > 0).groupBy(length.alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    nothing = spark.createDataFrame([], OUTPUT)
    if common is None:
        return nothing
    dim = common.dim
    blocks = written(given.where(length == dim).mapInArrow(_blocks(dim), "ids array<long>, x binary"), "vectors")
    data = Vectors(blocks, dim)
    if not data.n:
        return nothing
    total = data.mean_of(lambda c: (c * c).sum(axis=0)).sum()
    if total > 0:
        value, vector = leading_eigenpairs(data.covariance_times, dim, components)
    else:
        value, vector = np.zeros(min(components, dim)), np.eye(dim)[:, :components]
    varied = value > 1e-13 * total
    project = np.where(varied, vector / np.sqrt(np.where(varied, value, 1)), np.nan)
    error = None
    if varied.any():
        used = project[:, varied]
        middle = data.mean_of(lambda c: (c @ used).sum(axis=0))

        def products(c):
            white = c @ used - middle
            return white.T @ white
        error = float(np.abs(data.mean_of(products) - np.eye(used.shape[1])).max())
    explained = value / total if total > 0 else np.full(len(value), np.nan)
    return blocks.mapInArrow(_rows(dim, data.n, data.sums, data.mean, project, explained, error), OUTPUT)
