"""Whiten vectors: project them on the leading directions of their covariance, each scaled to variance one.

Sums, and then products of the centred vectors, are added up inside tasks and
combined in two steps, so what reaches the driver is one matrix for each length
of vector, however many there are.  There its leading eigenvectors are found:
Householder reflections make the matrix tridiagonal, Sturm counts bisect for the
eigenvalues, and inverse iteration, orthogonal within clusters of close
eigenvalues, gives the vectors.  Every task gets them and projects its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000  # numbers of the embeddings table become floor(SCALE * x) + OFFSET
TOTALS = T.StructType([T.StructField("size", T.LongType()), T.StructField("n", T.LongType()),
                       T.StructField("total", T.BinaryType())])
CLOSE = 1e-3  # eigenvalues nearer than this share of the largest form a cluster


def finite(vector: str) -> F.Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the places of those vectors, and the vectors as rows of a matrix."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield at, values[starts[at][:, None] + np.arange(size)]


def added_up(vectors: DataFrame, total: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum of ``total`` over matrices of them, by length.

    ``vectors`` has one column of arrays; ``kind`` is the numpy type of the sums.
    """
    def rows(sums):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([n for n, _ in sums.values()], pa.int64()),
             pa.array([t.astype(kind).tobytes() for _, t in sums.values()], pa.binary())], names=TOTALS.names)

    def put(sums, size, n, t):
        m, before = sums.get(size, (0, 0))
        sums[size] = m + n, before + t

    def inside(batches):
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, x in matrices(batch.column(0)):
                put(sums, x.shape[1], len(x), total(x))
        yield rows(sums)

    def across(batches):
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for size, n, t in zip(*(c.to_pylist() for c in batch.columns)):
                put(sums, size, n, np.frombuffer(t, kind))
        yield rows(sums)

    parts = vectors.mapInArrow(inside, TOTALS)
    few = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    combined = parts.repartition(few).mapInArrow(across, TOTALS).repartition(1).mapInArrow(across, TOTALS)
    return {r["size"]: (r.n, np.frombuffer(r.total, kind)) for r in combined.collect()}


@dataclass
class Moments:
    """Number, sums and covariance (divisor: the number) of vectors of one length."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; for whole numbers the difference is exact before it is divided."""
        return (self.n * x - self.sums) / self.n


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Moments by length of vector; ``vectors`` has one column, of bigint or double arrays.  Whole numbers are summed exactly."""
    kind = "<i8" if vectors.schema[0].dataType.elementType == T.LongType() else "<f8"
    fits = {size: Moments(n, s, np.zeros((size, size)))
            for size, (n, s) in added_up(vectors, lambda x: x.sum(0), kind).items()}

    def products(x):
        c = fits[x.shape[1]].centred(x)
        return (c.T @ c).ravel()

    for size, (n, t) in added_up(vectors, products, "<f8").items():
        fits[size].covariance = t.reshape(size, size) / n
    return fits


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of a tridiagonal form of a symmetric matrix, by Householder reflections."""
    a, basis = np.array(matrix, np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = -math.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        if not (norm := np.linalg.norm(v)):
            continue
        v /= norm
        p = a[k + 1:, k + 1:] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = length
        basis[:, k + 1:] -= np.outer(2 * (basis[:, k + 1:] @ v), v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, each bisected by Sturm counts."""
    reach = np.abs(diagonal) + np.r_[np.abs(off), 0] + np.r_[0, np.abs(off)]
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    low, high = np.full(k, -reach.max()), np.full(k, reach.max())
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues lie at or below the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, e in zip(diagonal, np.r_[0, off]):
            pivot = d - middle - e * e / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            below += pivot < 0
        enough = below >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance and their unit eigenvectors as columns; none for directions without variance."""
    diagonal, off, basis = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, min(k, len(matrix)))
    size, eps = max(np.abs(values).max(initial=0), np.finfo(float).tiny), np.finfo(float).eps
    values = values[values > size * eps * len(matrix) * 4]
    shape, draw = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), np.random.default_rng(0)
    vectors = np.empty((len(matrix), len(values)))
    for i, value in enumerate(values):
        cluster = vectors[:, :i][:, values[:i] - value < CLOSE * size]
        shifted = shape - (value + (i + 1) * eps * size) * np.eye(len(matrix))
        v = draw.standard_normal(len(matrix))
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= cluster @ (cluster.T @ v)
        vectors[:, i] = v / np.linalg.norm(v)
    return values, basis @ vectors


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, dict[int, Moments], dict[int, np.ndarray]]:
    """Whitened vectors, and per length of vector its moments and largest eigenvalues.

    The result has two columns: ``row``, a struct of all columns of ``rows``, and
    ``whitened``, an array of double with one number for each component,
    largest eigenvalue first.  ``vector`` is an array of bigint or double without
    nulls.  Vectors of each length are fitted by themselves.  Directions without
    variance are no components: a single or an always equal vector has an empty
    array.  Repeated rows count and come back as often as they are there.
    """
    fits = moments(rows.select(vector))
    found = {size: leading_components(fit.covariance, components) for size, fit in fits.items()}
    scaled = {size: axes / np.sqrt(values) for size, (values, axes) in found.items()}
    packed = rows.select(F.struct("*").alias("row"), F.col(vector).alias("vector"))
    schema = T.StructType([packed.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            made: list = [[]] * batch.num_rows
            for at, x in matrices(batch.column(1)):
                for i, w in zip(at.tolist(), fits[x.shape[1]].centred(x) @ scaled[x.shape[1]]):
                    made[i] = w
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type), pa.array(made, arrow.field(1).type)], names=arrow.names)

    return packed.mapInArrow(run, schema), fits, {size: values for size, (values, _) in found.items()}


def identity_error(whitened: DataFrame) -> float:
    """Largest difference between the covariance of the given column of vectors and the identity; 0 without vectors."""
    return max((float(np.abs(m.covariance - np.eye(len(m.covariance))).max()) for m in moments(whitened).values()), default=0.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components, its distance from the mean, and how well the whitening holds.

    A row for each embedding and component.  Embeddings that are null, or hold
    a null or a number that is not finite, are left out.  ``deviation`` is exact,
    and null where it does not fit a bigint.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")) + F.lit(OFFSET).cast("long"))
    rows = read_table(spark, folder, "embeddings").where(finite("embedding")).select("vec_id", whole.alias("whole"))
    found, fits, values = whiten(rows, "whole")
    found = stage(spark, found, f"{new_run_dir(spark, 'whitening')}/whitened")
    error = identity_error(found.select("whitened"))
    facts = spark.createDataFrame(
        [(size, fit.n, fit.sums.tolist(), (values[size] / np.trace(fit.covariance)).tolist() if len(values[size]) else [])
         for size, fit in fits.items()], "size int, n long, sums array<bigint>, shares array<double>")
    away = F.aggregate(
        F.zip_with("row.whole", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s)),
        F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (found.join(F.broadcast(facts), F.size("row.whole") == F.col("size"))  # one row for each length of vector
            .select("row.vec_id", "n", away.alias("deviation"), "shares", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
                    F.get("shares", F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
