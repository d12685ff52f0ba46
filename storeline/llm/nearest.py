"""Nearest neighbours of many query vectors, by blocks of queries against blocks of candidates.

A cell of the block matrix works on 8-bit versions of its vectors.  Their
products are exact integers, and the rounding errors of two vectors bound how
far the distance between them can be off.  Only pairs that may belong to the
nearest within these bounds are computed from the original vectors, and a heap
per query keeps the best.  So the result is the exact one.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import read

#: Vectors on each side of a cell, and candidates that are compared at once.
BLOCK = 8192
TILE = 2048


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit versions of the rows, each row's step, and the length of what rounding changed."""
    step = np.abs(x).max(axis=1, keepdims=True) / 127
    small = np.rint(x / step)
    return small.astype(np.int8), step[:, 0], np.linalg.norm(x - small * step, axis=1)


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of each query's k nearest vectors with another id; ties go to the smaller id."""
    q8, q_step, q_error = quantised(queries)
    q_length = (q8.astype(np.float64) ** 2).sum(1) * q_step**2
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), TILE):
        tile, tile_ids = vectors[at : at + TILE], ids[at : at + TILE]
        t8, t_step, t_error = quantised(tile)
        # Whole numbers below 2**24 are exact in 32-bit floats, as are their sums for up to 1,040 dimensions; longer vectors take 64-bit ones.
        number = np.float32 if tile.shape[1] <= 1040 else np.float64
        product = (q8.astype(number) @ t8.astype(number).T).astype(np.float64) * q_step[:, None] * t_step
        about = np.sqrt(np.maximum(q_length[:, None] + (t8.astype(np.float64) ** 2).sum(1) * t_step**2 - 2 * product, 0))
        error = (q_error[:, None] + t_error) * (1 + 1e-9) + 1e-7 * (about + np.sqrt(q_length)[:, None])
        about[query_ids[:, None] == tile_ids] = np.inf
        farthest = np.partition(about + error, min(k, len(tile_ids)) - 1, axis=1)[:, min(k, len(tile_ids)) - 1]
        for i, near in enumerate(about - error <= farthest[:, None]):
            near &= np.isfinite(about[i])
            exact = np.sqrt(((tile[near] - queries[i]) ** 2).sum(1))
            best[i] = heapq.nsmallest(k, [*best[i], *zip(exact.tolist(), tile_ids[near].tolist())])
    return [(int(q), n, d) for q, found in zip(query_ids, best) for d, n in found]


def usable(vector: Column) -> Column:
    """Whether the vector has numbers only, all finite, and not only zeros."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``queries`` and ``vectors`` (vec_id, embedding) -> query_id, rank, vec_id, score: each query's k nearest by Euclidean distance.

    A query's own vec_id is no candidate for it.  Vectors that are null, hold
    a null or a number that is not finite, or are all zeros take no part, and
    vectors meet only those of their own length.  With fewer than k candidates
    all are returned.  Repeated rows are candidates of their own.
    """
    sides = [d.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(F.col("vec_id").isNotNull() & usable(F.col("x"))) for d in (queries, vectors)]
    n_queries, n_vectors = (max(1, -(-d.count() // BLOCK)) for d in sides)

    def side(d: DataFrame, is_query: bool) -> DataFrame:
        own, other = (n_queries, n_vectors) if is_query else (n_vectors, n_queries)
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return d.select("vec_id", "x", F.size("x").alias("length"), F.lit(is_query).alias("is_query"), (block if is_query else every).alias("row"), (every if is_query else block).alias("column"))

    def cell(t: pa.Table) -> pa.Table:
        t = t.combine_chunks()
        is_query = t["is_query"].to_numpy()
        x = t["x"].chunk(0).flatten().to_numpy().reshape(len(is_query), -1)
        ids = t["vec_id"].to_numpy()
        found = nearest_in_cell(ids[is_query], x[is_query], ids[~is_query], x[~is_query], k) if is_query.any() and not is_query.all() else []
        q, n, d = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(n, pa.int64()), "score": pa.array(d, pa.float64())})

    found = side(sides[0], True).union(side(sides[1], False)).groupBy("length", "row", "column").applyInArrow(cell, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, 10)
