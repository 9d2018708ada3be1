"""Whitening of embeddings with components from spectral divide and conquer.

The covariance of the distinct vectors is summed up by Spark.  It is only as
large as the number of dimensions squared, whatever the number of vectors, so
its eigenvectors are found on the driver: the orthogonal polar factor of the
covariance, shifted by its mean eigenvalue, tells the directions above the mean
from those below.  Half the sum of that factor and the identity projects on the
former.  Both subspaces are split again in the same way, down to single
components.  The polar factors come from the QDWH iteration (Nakatsukasa and
Higham, "Stable and efficient spectral divide and conquer algorithms", 2013).

The components then go to all tasks, which project the vectors on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ship_package, stored

SCALE = 256  # entries are rounded down to multiples of 1 / SCALE
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    x = a / np.linalg.norm(a)
    low = min(1 / np.linalg.norm(np.linalg.inv(x)), 1.0)  # bounds the smallest singular value from below
    for _ in range(30):
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        s = math.sqrt(1 + d)
        wa = s + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * s)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:  # the inverse of the other branch would lose digits
            q = np.linalg.qr(np.vstack([math.sqrt(wc) * x, np.eye(len(x))]))[0]
            step = (wa - wb / wc) / math.sqrt(wc) * q[:len(x)] @ q[len(x):].T
        else:
            step = (wa - wb / wc) * np.linalg.solve(np.eye(len(x)) + wc * x.T @ x, x.T).T
        new = wb / wc * x + step
        new, moved = (new + new.T) / 2, x
        x, low = new, min(low * (wa + wb * square) / (1 + wc * square), 1.0)
        if 1 - low < 10 * _EPS and np.linalg.norm(x - moved) < (10 * _EPS) ** (1 / 3):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, the one with greater eigenvalues first; None if all are equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size)) / math.sqrt(size)
    if spread <= size * _EPS * np.linalg.norm(a):
        return None
    draws = np.random.Generator(np.random.PCG64(3)).standard_normal((size, size))
    for shift in (0, .1, -.1, .23, -.23, .37, -.37, .51, -.51):  # a shift that is an eigenvalue itself can't tell sides
        try:
            sides = polar_factor(a - (middle + shift * spread) * np.eye(size))
        except np.linalg.LinAlgError:
            continue
        above = round((np.trace(sides) + size) / 2)
        if 0 < above < size and np.linalg.norm(sides @ sides - np.eye(size)) < 1e-10 * size:
            projector = (sides + np.eye(size)) / 2
            basis = np.linalg.qr(projector @ draws[:, :above])[0]
            whole = np.linalg.qr(projector @ basis, mode="complete")[0]
            return whole[:, :above], whole[:, above:]
    raise ArithmeticError("no shift separates the eigenvalues")


def components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    found: list[np.ndarray] = []
    open_ = [np.eye(len(covariance))]  # bases of subspaces still to split, greatest eigenvalues last
    while open_ and len(found) < count:
        basis = open_.pop()
        part = basis.T @ covariance @ basis
        halves = _halves((part + part.T) / 2) if basis.shape[1] > 1 else None
        if halves:
            open_ += [basis @ halves[1], basis @ halves[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found[:count]).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): entries times ``scale``, rounded down, of the vectors that have only finite entries."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return (vectors.where((F.size("embedding") > 0) & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(fit: DataFrame, value_type: str, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, int | float]:
    """Sum over the vectors of ``part``, an array made from a matrix of vectors, by place in that array.

    Each task sends one row per entry of the array, which depends on the number of dimensions alone.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return dict(fit.mapInArrow(partial, f"place bigint, value {value_type}").groupBy("place").agg(F.sum("value")).collect())


def _projected(rows: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray) -> DataFrame:
    """``rows`` (id, x) on ``axes``: id, whitened, and the products of x with itself (square) and with ``sums`` (cross)."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                flat = ((count * x - sums) / count @ axes).ravel()
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array((x * x).sum(1)), pa.array(x @ sums)],
                    ["id", "whitened", "square", "cross"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(project, f"id {id_type}, whitened array<double>, square bigint, cross bigint")


def whitened(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Every vector on the ``count`` components with the greatest variance, each scaled to variance one.

    ``vectors`` has vec_id and embedding.  Mean and covariance are those of the
    distinct vectors, so copies have no weight.  Returns per row and component:
    vec_id, component (from 1), n (distinct vectors), deviation (exact sum of
    squares of n * x - sum of all x), whitened, explained (share of the
    variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than most.  A component without
    variance can't be scaled: its whitened values are null.  With fewer
    dimensions than ``count`` there are fewer components.  Entries times 256
    must stay below 2 ** 31 in size.
    """
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors)
    fit = stored(rows.select("x").distinct(), "whitening")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = lengths or (1, 0)
    fit, rows = (df.where(F.size("x") == length) for df in (fit, rows))

    held = _added(fit, "bigint", lambda x: x.sum(0))
    sums = np.array([held.get(k, 0) for k in range(length)], np.int64)
    products = _added(fit, "double", lambda x: ((n * x - sums) / n).T @ ((n * x - sums) / n))
    covariance = np.array([products.get(k, 0.0) for k in range(length ** 2)]).reshape(length, length) / max(n, 1)
    variances, axes = components((covariance + covariance.T) / 2, min(count, length))
    total = float(np.trace(covariance))
    spread = int((variances > length * _EPS * total).sum())  # components with any variance
    axes = axes[:, :spread] / np.sqrt(variances[:spread])

    error = 0.0
    if spread:
        pairs = list(combinations_with_replacement(range(spread), 2))
        seen = _projected(fit.select(F.lit(0).alias("id"), "x"), n, sums, axes).agg(
            *(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(seen, pairs, strict=True))

    exact = lambda value: F.lit(value).cast("decimal(38,0)")
    squares = exact(str(sum(int(s) ** 2 for s in sums)))
    deviation = exact(str(n * n)) * F.col("square") - exact(str(2 * n)) * F.col("cross") + squares
    shares = F.array(*(F.lit(float(v / total) if total else None).cast("double") for v in variances))
    return (_projected(rows, max(n, 1), sums, axes)
            .select("*", F.posexplode(shares).alias("place", "explained"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
                    deviation.cast("decimal(38,0)").alias("deviation"), F.get("whitened", "place").alias("whitened"), "explained",
                    F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``embeddings`` on their four main components."""
    rows = whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").cast("bigint"))
