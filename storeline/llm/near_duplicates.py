"""Near-duplicate documents by the share of word shingles they have in common.

Candidates come from min-max hashing: under each permutation of the shingles
both the smallest and the largest value of a set are kept, so one pass over a
set gives two signature values.  Values are grouped into bands, and documents
that agree on a whole band fall into one bucket.

Links are then confirmed on full shingle sets, in work that stays in
proportion to the documents even where thousands of them are near copies:

1. Documents with equal sets form a class and go on as one.
2. Classes that share buckets, directly or through others, form a cluster.
3. Each class is compared with its cluster's hub, the class that shares the
   most buckets.  In a group of near copies this links nearly all of them.
4. Only the classes left over are compared with all classes of their cluster,
   in blocks of bounded size that each return a few spanning links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.shingles import mix, shingle_sets
from storeline.llm.tables import read
from storeline.session import cut_lineage

#: Signature values in a band, and bands.  Two sets that share 85% miss each other with a chance of 6e-9, at 80% of 5e-6.
BAND_VALUES = 6
BANDS = 40
#: Classes that one task compares with as many others.
BLOCK = 256


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, BAND_VALUES * BANDS // 2 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per non-empty set the smallest and the largest value under each permutation: one row per signature value."""
    out = []
    for m in _multipliers():
        permuted = values * m
        out += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
    return np.array(out)


def bands(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per non-empty set one number for each band of its signature."""
    signature = signatures(values, starts).reshape(BANDS, BAND_VALUES, len(starts))
    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for k in range(BAND_VALUES):
        key = mix(key + signature[:, k])
    return key.T


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for values, sizes in shingle_sets(batch.column(1), words):
            full = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[full]
            digest = np.zeros((2, len(sizes)), np.uint64)
            keys = np.zeros((0, BANDS), np.uint64)
            if len(starts):
                digest[:, full] = np.add.reduceat(values, starts), np.add.reduceat(mix(values), starts)
                keys = bands(values, starts)
            at = np.concatenate([[0], np.cumsum(full)]) * BANDS
            yield pa.record_batch(
                [batch.column(0)[done : done + len(sizes)], pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digest), pa.ListArray.from_arrays(at.astype(np.int32), keys.reshape(-1).view(np.int64))],
                ["id", "n_shingles", "digest_a", "digest_b", "bands"],
            )
            done += len(sizes)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for values, sizes in shingle_sets(batch.column(1), words):
            at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.record_batch([batch.column(0)[done : done + len(sizes)], pa.ListArray.from_arrays(at, values.view(np.int64))], ["node", "shingles"])
            done += len(sizes)


def _spanning_links(cell: pa.Table, percent: int) -> pa.Table:
    """Links between a block of left-over classes and a block of all classes, but no more than connect what is linked."""
    cell = cell.combine_chunks()
    node, left, linked = (cell[c].to_numpy() for c in ("node", "is_left", "linked"))
    lists = cell["shingles"].chunk(0)
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    ends = np.cumsum(sizes)
    others = np.flatnonzero(~left)
    inside = np.repeat(~left, sizes)
    pool, pool_starts = flat[inside], np.cumsum(sizes[others]) - sizes[others]
    root = {int(n): -1 if k else int(n) for n, k in zip(node, linked)}  # all classes linked to the hub are together already

    def find(n: int) -> int:
        while root.get(n, n) != n:
            n = root.get(n, n)
        return n

    root[-1] = -1
    found = []
    for i in np.flatnonzero(left) if len(others) else []:
        own = np.sort(flat[ends[i] - sizes[i] : ends[i]])
        at = np.minimum(np.searchsorted(own, pool), len(own) - 1)
        common = np.add.reduceat((own[at] == pool).astype(np.int64), pool_starts)
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            a, b = find(int(node[i])), find(int(node[j]))
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((int(node[i]), int(node[j])))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (cluster, node, weight, shingles) -> links (a, b) that connect all classes joined by links within a cluster."""
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    hubs = members.groupBy("cluster").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"), F.count("*").alias("n"))
    hub_sets = hubs.join(members.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    compared = cut_lineage(
        members.join(hub_sets, "cluster")
        .withColumn("common", common)
        .select("cluster", "node", "hub", "n", (100 * F.col("common") >= percent * (F.size("shingles") + F.size("hub_shingles") - F.col("common"))).alias("linked"))
    )
    to_hub = compared.where("linked and node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    # Classes left over meet every class of their cluster: one cell for each pair of blocks.
    left = compared.groupBy("cluster").agg(F.count_if(~F.col("linked")).alias("n_left")).where("n_left > 0")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rest = compared.where("n > 2").join(left, "cluster").join(members.select("node", "shingles"), "node")
    cells = rest.select("cluster", "node", "linked", "shingles", F.lit(False).alias("is_left"), block("n").alias("other_block"), every("n_left").alias("left_block")).unionByName(
        rest.where("not linked").select("cluster", "node", "linked", "shingles", F.lit(True).alias("is_left"), every("n").alias("other_block"), block("n_left").alias("left_block"))
    )
    return to_hub.union(cells.groupBy("cluster", "left_block", "other_block").applyInArrow(lambda cell: _spanning_links(cell, percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_shingles, component_id.

    Two documents are linked when the shingles they share make up at least
    ``percent`` hundredths of those that either has; ``component_id`` is the
    smallest doc_id that links reach.  A text without words, or null, has no
    shingles and is linked with nothing; one with fewer than ``words`` words
    has a single shingle.  Rows without a doc_id are left out; repeated rows
    come back repeated, in one component.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    signed = cut_lineage(texts.mapInArrow(lambda b: _signed(b, words), "id long, n_shingles long, digest_a long, digest_b long, bands array<long>"))
    classes = signed.where("n_shingles > 0").groupBy("digest_a", "digest_b").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))

    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    meetings = cut_lineage(buckets.join(shared, "bucket").groupBy("node", "first").agg(F.sum("n").alias("weight")))
    clusters = connected_components(meetings.select("node", "first"))
    weights = meetings.groupBy("node").agg(F.sum("weight").alias("weight"))
    # A repeated doc_id counts once here; should its rows differ, each still has its own class.
    sets = texts.join(clusters.select(F.col("node").alias("id")), "id", "left_semi").mapInArrow(lambda b: _sets(b, words), "node long, shingles array<long>").dropDuplicates(["node"])
    members = cut_lineage(sets.join(clusters.withColumnRenamed("component", "cluster"), "node").join(weights, "node"))
    components = connected_components(confirmed_links(members, percent))

    named = classes.select("digest_a", "digest_b", "node").join(components, "node", "left").select("digest_a", "digest_b", F.coalesce("component", "node").alias("component"))
    return signed.join(named, ["digest_a", "digest_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first document of each is kept."""
    groups = near_duplicate_groups(read(spark, root, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
