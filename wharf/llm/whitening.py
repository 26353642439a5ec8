"""Embedding whitening: leading principal components of all vectors, each scaled to variance one.

Entries are first put on a grid (``floor(64 * c) + 1000000``), so that sums and
distances from the mean are exact. Components are fitted to the distinct vectors,
so copies don't pull them. Spark sums the covariance; its size depends on the
number of dimensions alone, so the driver may hold it and find the eigenvectors by
slicing the spectrum: the pivots of an LDL' factorisation of the shifted
covariance tell how many eigenvalues lie above the shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import new_work_dir

GRID, OFFSET = 64, 1_000_000
#: Entries from here on leave the integers that a double holds exactly.
LARGEST = 2.0 ** 53 / GRID
RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
#: Share of the largest entry that a single pivot must reach; otherwise two are taken (Bunch and Parlett).
PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of D in LDL' of the shifted matrix."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        p = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(a))
        if size[i, j] == 0:
            break
        pivots = [p] if size[p, p] >= PIVOT * size[i, j] else [i, j]
        # A pair is only taken where its determinant is negative: one eigenvalue on either side.
        above += len(pivots) == 2 or a[p, p] > 0
        rest = np.ones(len(a), bool)
        rest[pivots] = False
        side = a[rest][:, pivots]
        a = a[rest][:, rest] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return int(above)


def _rayleigh(matrix: np.ndarray, shift: float, found: list[np.ndarray], tiny: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the vectors in ``found``: inverse iteration, then Rayleigh quotients as shifts."""
    v = np.random.default_rng(7).standard_normal(len(matrix))
    value = shift
    for step in range(50):
        try:
            v = np.linalg.solve(matrix - value * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:
            v = np.linalg.solve(matrix - (value + tiny) * np.eye(len(matrix)), v)
        for _ in range(2):
            for u in found:
                v = v - (u @ v) * u
            v = v / np.linalg.norm(v)
        if step >= 3:
            value = float(v @ matrix @ v)
            if np.linalg.norm(matrix @ v - value * v) <= tiny:
                break
    return value, v


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Bisection by counts isolates the k-th eigenvalue; a vector is accepted only if
    counts on both sides of its value say that it is the k-th. Equal eigenvalues
    get orthogonal vectors. Values that rounding can't tell from zero are left out.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = 8 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = [], []
    for k in range(1, min(most, len(matrix)) + 1):
        low, high = tiny, bound + tiny
        at_low, at_high = eigenvalues_above(matrix, low), 0
        if at_low < k:
            break
        while True:
            if (at_low == k and at_high == k - 1) or high - low <= tiny:
                value, v = _rayleigh(matrix, (low + high) / 2, vectors, tiny)
                if eigenvalues_above(matrix, value + tiny) < k <= eigenvalues_above(matrix, value - tiny):
                    break
                if high - low <= tiny:
                    raise ArithmeticError(f"eigenvalue {k} could not be certified")
            middle = (low + high) / 2
            count = eigenvalues_above(matrix, middle)
            low, at_low, high, at_high = (middle, count, high, at_high) if count >= k else (low, at_low, middle, count)
        values.append(value)
        vectors.append(v)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T


def _on_grid(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and the integer vector ``x`` of every usable row."""
    c = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(c, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < LARGEST))
    return rows.select(F.col(f"`{id_col}`").alias("id"), c.alias("c")).where(usable & (F.size("c") > 0)) \
        .select("id", F.transform("c", lambda e: F.floor(e * GRID) + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, centred) -> np.ndarray:
    """Sum of the outer products of ``centred(x)`` over all rows, added up in two steps so that no task adds those of all others."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                z = centred(_matrix(batch.column(0)))
                total = total + z.T @ z
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "v": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        total = _matrix(table["v"].combine_chunks()).sum(axis=0)
        return pa.table({"line": table["line"][:1], "v": pa.array([total], pa.list_(pa.float64()))})

    shape = "line int, v array<double>"
    parts = vectors.select("x").mapInArrow(multiply, shape)
    some = parts.withColumn("task", F.spark_partition_id() % 32).groupBy("line", "task").applyInArrow(add, shape)
    return np.array([r.v for r in some.groupBy("line").applyInArrow(add, shape).orderBy("line").collect()])


def whiten(spark: SparkSession, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """A row for each vector and component: its whitened coordinate and how well the components do.

    Returns ``id_col`` with ``component`` (from 1, by falling variance), ``n``
    (distinct vectors fitted), ``deviation`` (squared distance from the mean, times
    n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest difference
    between the whitened vectors' covariance and the identity).

    Left out are vectors that are null or empty, hold null, NaN, infinite or huge
    (2^47) entries, or have another length than most (of equally common lengths
    the longest counts). Repeated rows are each returned but fitted once. Vectors
    without any variance, and empty tables, give no rows. Other columns are ignored.
    """
    grid = _on_grid(rows, id_col, vector_col)
    kind = next(f"`{f.name}` {f.dataType.simpleString()}" for f in grid.select(F.col("id").alias(id_col)).schema)
    common = grid.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return spark.createDataFrame([], f"{kind}, {RESULT}")
    grid = grid.where(F.size("x") == common.d)
    work = new_work_dir(spark, "whitening")
    grid.select("x").distinct().write.parquet(work)
    fitted = spark.read.parquet(work)
    n = fitted.count()
    sums = np.array([int(r.s) for r in fitted.select(F.posexplode("x").alias("at", "e")).groupBy("at")
                     .agg(F.sum(F.col("e").cast("decimal(19,0)")).alias("s")).orderBy("at").collect()], dtype=object)
    whole, left = (sums // n).astype(np.int64), (sums % n).astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left / n

    covariance = _products(fitted, centred) / n
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    k = len(values)
    error = float(np.abs(_products(fitted, lambda x: centred(x) @ scaled) / n - np.eye(k)).max()) if k else 0.0
    explained = values / covariance.trace()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _matrix(batch.column(1))
            z = centred(x)
            fits = ((z * n) ** 2).sum(axis=1) < 2.0 ** 62.99
            exact = (((x - whole) * n - left) ** 2).sum(axis=1)
            m = len(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                pa.array((z @ scaled).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(project, f"{kind}, {RESULT}")
