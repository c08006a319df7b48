"""Exact search for the vectors with the largest inner products.

One more coordinate turns the inner product into a distance: with M the
largest norm, a candidate x becomes (x, sqrt(M^2 - |x|^2)) and a query q
becomes (q, 0), whose squared distance is |q|^2 + M^2 - 2 q.x.  Distances of
all vectors to a few pivots are computed once.  By the triangle inequality,
the largest difference between a query's and a candidate's distance to a pivot
is a lower bound of their distance.  Candidates are evaluated in order of that
bound, until it exceeds the k-th best distance found: the rest cannot win.

Vectors travel in packed blocks; each task meets some candidate blocks with some
query blocks in turn and carries each query's k-th best from block to block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

PIVOTS = 24
CANDIDATE_ROWS, QUERY_ROWS = 4096, 512
STEP = 256  # candidates evaluated before the first look at the bound; twice as many before each next one
BLOCK = T.StructType([T.StructField("block", T.LongType()), T.StructField("ids", T.BinaryType()),
                      T.StructField("vectors", T.BinaryType()), T.StructField("distances", T.BinaryType())])
FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.DoubleType())])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite)


def blocks(vectors: DataFrame, rows: int, pivots: np.ndarray, norm: float, lifted: bool) -> DataFrame:
    """Pack vectors with their distances to the pivots; ``lifted`` adds the extra coordinate."""

    def run(batches):
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                x = values.astype(np.float64).reshape(len(ids), -1)
                extra = np.sqrt(np.maximum(norm ** 2 - (x * x).sum(1), 0)) if lifted else np.zeros(len(ids))
                full = np.column_stack([x, extra])
                distance = np.sqrt(np.maximum(
                    (full ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * full @ pivots.T, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *[pa.array([v.tobytes()], pa.binary()) for v in (ids, x, distance)]],
                    names=BLOCK.names)
                number += 1

    packed = vectors.select("vec_id", "vector").mapInArrow(run, BLOCK)
    return packed.withColumn("block", F.xxhash64("ids"))


def search_block(queries: tuple, candidates: tuple, best: np.ndarray, k: int, norm: float):
    """The k best candidates of each query that can still beat ``best``, its k-th best score so far."""
    (q_ids, q, q_pivot), (c_ids, c, c_pivot) = queries, candidates
    slack = 1e-6 * (1 + norm)
    by_pivot = np.ascontiguousarray(c_pivot.T)
    out = []
    for i in range(len(q_ids)):
        size = q[i] @ q[i] + norm ** 2
        bound = np.abs(by_pivot - q_pivot[i][:, None]).max(0)
        order = np.argsort(bound)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        at, step = 0, STEP
        while at < len(order) and bound[order[at]] <= np.sqrt(max(size - 2 * best[i], 0)) + slack:
            rows = order[at:at + step]
            at, step = at + step, 2 * step
            found = c[rows] @ q[i]
            good = (found >= best[i]) & (c_ids[rows] != q_ids[i])
            if not good.any():
                continue
            ids, scores = np.append(ids, c_ids[rows[good]]), np.append(scores, found[good])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if len(ids) == k:
                best[i] = max(best[i], scores[-1])
        keep = scores >= best[i]
        out.append((np.full(keep.sum(), q_ids[i]), ids[keep], scores[keep]))
    return [np.concatenate(x) for x in zip(*out)]


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best candidates.

    Both tables have ``vec_id`` and ``vector`` (array of double).  Ties go to
    the smaller id, and a query never meets a row with its own id.  A null id,
    a null vector, or one with null or non-finite numbers takes no part.  A
    query meets the candidates of its own length.  Repeated candidate rows count as often as they occur.
    """
    candidates, queries = usable(candidates), usable(queries).dropDuplicates(["vec_id"])
    lengths = [r[0] for r in queries.select(F.size("vector")).distinct().collect()]
    return reduce(DataFrame.unionByName, [products_of_length(dims, queries, candidates, k) for dims in sorted(lengths) or [0]])


def products_of_length(dims: int, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query, among vectors of one length."""
    spark = candidates.sparkSession
    same = F.size("vector") == dims
    norm = candidates.where(same).agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 0.0
    chosen = candidates.where(same).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in chosen], np.float64).reshape(len(chosen), dims)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(norm ** 2 - (pivots ** 2).sum(1), 0))])
    pivots = pivots if len(pivots) else np.zeros((1, dims + 1))
    folder = new_run_dir(spark, "vector-search")
    packed = stage(spark, blocks(candidates.where(same), CANDIDATE_ROWS, pivots, norm, True), f"{folder}/candidates")
    asked = stage(spark, blocks(queries.where(same), QUERY_ROWS, pivots, norm, False), f"{folder}/queries")
    # Tasks take parts of both tables from shared storage, so neither is gathered, copied or exchanged as a whole.
    pairs = packed.select(*[F.col(c).alias(f"c_{c}") for c in BLOCK.names[1:]]).crossJoin(
        asked.select("block", *[F.col(c).alias(f"q_{c}") for c in BLOCK.names[1:]]).hint("shuffle_replicate_nl"))
    pairs = pairs.select("block", *[f"{side}_{c}" for side in "qc" for c in BLOCK.names[1:]])

    def unpack(ids, vectors, distances):
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(vectors).reshape(len(ids), -1), np.frombuffer(distances).reshape(len(ids), -1)

    def run(batches):
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                block, *parts = [c[i].as_py() for c in batch.columns]
                asked, given = unpack(*parts[:3]), unpack(*parts[3:])
                limits = best.setdefault(block, np.full(len(asked[0]), -np.inf))
                found = search_block(asked, given, limits, k, norm)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], names=FOUND.names)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, by inner product of values in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))).alias("finite"))
    vectors = vectors.where("finite").drop("finite")
    found = top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
    return found.withColumn("score", F.col("score").cast("long"))
