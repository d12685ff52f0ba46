"""Exact centroid clustering of embeddings through dictionaries of subvectors.

Vectors become whole numbers and are stored once, in blocks.  Within a block
each stretch of dimensions has a dictionary of the distinct subvectors that
occur there, and a vector is a row of codes.  A round computes the distances
between dictionary entries and centroids once, and a vector's distance is the
sum of its codes' entries.  New centroids follow the same way: how often each
cluster uses an entry, times the entry.

Neighbouring stretches are joined while their common dictionary stays small
against the block.  So numbers that merely repeat in one dimension get narrow
dictionaries, and copies of whole vectors wide ones.  Nothing is rounded on the
way, and of each block only one row of sums for each cluster leaves its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import read
from storeline.session import run_dir

#: Whole-number steps in one unit of a component.
SCALE = 1024
#: Vectors in a stored block.
BLOCK = 16_384
#: Larger components would take squared distances beyond 64-bit numbers.
LARGEST = 1 << 27

#: First dimension, entries (one per row), and each vector's code.
Dictionary = tuple[int, np.ndarray, np.ndarray]


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or undefined component."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """floor(1024 * x), exactly."""
    scaled = np.floor(SCALE * x.astype(np.float64))
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise OverflowError(f"components beyond {LARGEST // SCALE} have squared distances that do not fit 64 bits")
    return scaled.astype(np.int64)


def dictionaries(x: np.ndarray) -> list[Dictionary]:
    """Whole-number vectors as codes into dictionaries of distinct subvectors, which together cover all dimensions."""
    n = len(x)
    parts = []
    for d in range(x.shape[1]):
        values, codes = np.unique(x[:, d], return_inverse=True)
        parts.append((d, values[:, None], codes))
    joined = True
    while joined:
        joined, out = False, []
        while parts:
            first, entries, codes = parts.pop(0)
            if parts and parts[0][1].shape[1] == entries.shape[1]:
                _, right, right_codes = parts[0]
                pairs, both = np.unique(codes * len(right) + right_codes, return_inverse=True)
                if len(pairs) * 2 * entries.shape[1] <= n:
                    parts.pop(0)
                    entries, codes, joined = np.hstack([entries[pairs // len(right)], right[pairs % len(right)]]), both, True
            out.append((first, entries, codes))
        parts = out
    return parts


def nearest(parts: list[Dictionary], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and its squared distance."""
    total = np.zeros((len(parts[0][2]), len(centroids)), np.int64)
    for first, entries, codes in parts:
        own = centroids[:, first : first + entries.shape[1]]
        total += ((entries[:, None] - own) ** 2).sum(2)[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def sums(parts: list[Dictionary], cluster: np.ndarray, k: int, dimensions: int) -> np.ndarray:
    """The sum of each cluster's vectors."""
    out = np.zeros((k, dimensions), np.int64)
    for first, entries, codes in parts:
        used = np.bincount(codes * k + cluster, minlength=len(entries) * k).reshape(len(entries), k)
        out[:, first : first + entries.shape[1]] = used.T @ entries
    return out


def store_blocks(vectors: DataFrame, path: str) -> DataFrame:
    """Write ``vectors`` (vec_id, x) as blocks of codes and dictionaries, and read them back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, x = batch.column(0)[at : at + BLOCK], batch.column(1)[at : at + BLOCK]
                parts = dictionaries(whole_numbers(x.flatten().to_numpy().reshape(len(ids), -1)))
                rows = [{"first": first, "entries": entries.ravel(), "codes": codes.astype(np.min_scalar_type(len(entries))).tobytes()} for first, entries, codes in parts]
                yield pa.record_batch([pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([rows], pa.list_(pa.struct([("first", pa.int32()), ("entries", pa.list_(pa.int64())), ("codes", pa.binary())])))], ["ids", "parts"])

    vectors.mapInArrow(run, "ids array<long>, parts array<struct<first:int,entries:array<long>,codes:binary>>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def blocks_of(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list[Dictionary]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, stored = batch["ids"][i].values, batch["parts"][i].values
            firsts = [*stored.field("first").to_pylist(), dimensions]
            parts = []
            for p, (first, end) in enumerate(zip(firsts, firsts[1:])):
                entries = stored.field("entries")[p].values.to_numpy().reshape(-1, end - first)
                parts.append((first, entries, np.frombuffer(stored.field("codes")[p].as_py(), np.min_scalar_type(len(entries))).astype(np.int64)))
            yield ids, parts


def totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Of each cluster: the number of its vectors, their sum, and the sum of their squared distances."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in blocks_of(batches, dimensions):
            cluster, distance = nearest(parts, centroids)
            spread = np.zeros(k, np.int64)
            np.add.at(spread, cluster, distance)
            columns = np.bincount(cluster, minlength=k), spread, *sums(parts, cluster, k, dimensions).T
            yield pa.record_batch([pa.array(range(k)), *map(pa.array, columns)], ["cluster", "n", "spread", *(f"s{d}" for d in range(dimensions))])

    values = ["n", "spread", *(f"s{d}" for d in range(dimensions))]
    rows = blocks.mapInArrow(run, ", ".join(f"{c} long" for c in ["cluster", *values])).groupBy("cluster").agg(*(F.sum(c).alias(c) for c in values)).collect()
    n, total, spread = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64), [0] * k
    for r in rows:
        n[r.cluster], spread[r.cluster], total[r.cluster] = r.n, r.spread, r[3:]
    return n, total, spread


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def centroid_clusters(vectors: DataFrame, starts: Callable[[Column], Column], k: int, rounds: int, dimensions: int) -> DataFrame:
    """``vectors`` (vec_id, embedding) -> vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components count as floor(1024 * x).  The first ``k`` vectors by
    ``starts(vec_id)``, then by vec_id, are the first centroids.  ``rounds``
    times, each vector goes to its nearest centroid, the lower number if
    several are, and each centroid becomes the mean of its vectors, rounded
    down; one without vectors stays.  ``distance`` is squared, and the inertias
    sum it over the cluster and over all.

    Vectors take part if they have exactly ``dimensions`` components, none null
    or not finite.  Repeated rows count each time, other columns are ignored,
    and an empty table gives no rows.  With fewer than ``k`` vectors each is a
    centroid.  A component beyond 131,072 is an error.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & all_finite(x) & (F.size(x) == dimensions)).select("vec_id", x.cast("array<double>").alias("x"))
    first = usable.orderBy(starts(F.col("vec_id")), "vec_id", "x").limit(k).collect()
    centroids = whole_numbers(np.array([r.x for r in first], np.float64).reshape(-1, dimensions))
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = store_blocks(usable, run_dir(spark, "subvectors"))
    for _ in range(rounds):
        n, total, _ = totals(blocks, centroids)
        centroids = np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], centroids)
    _, _, spread = totals(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parts in blocks_of(batches, dimensions):
            cluster, distance = nearest(parts, centroids)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return blocks.mapInArrow(assign, schema).select(
        "vec_id", "cluster", "distance", of_cluster(spread).cast("long").alias("cluster_inertia"), F.lit(sum(spread)).cast("long").alias("inertia"), of_cluster([digest(c) for c in centroids]).alias("centroid_sha256")
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components, after ten rounds."""
    by_hash = lambda vec_id: F.sha2(F.concat(F.lit("3:"), vec_id.cast("string")), 256)
    return centroid_clusters(read(spark, root, "embeddings"), by_hash, k=8, rounds=10, dimensions=64)
