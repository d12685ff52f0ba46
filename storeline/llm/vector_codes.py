"""Short codes for vectors: one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part is named by the nearest entry
of its position's codebook.  Codebooks are learnt in rounds over all vectors.

For this the vectors are stored in chunks.  Within a chunk the subvectors of
each position lie in the order of a Hilbert curve, so neighbours in the file
are neighbours in space, and are cut into small flat blocks.  A block knows the
box around its subvectors and their sum.  In each round the least and largest
distances between a box and the entries leave a short list for the block.  If
one entry remains, the block's stored sum goes to it; otherwise the subvectors
are compared with the short list alone, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.centroids import all_finite, whole_numbers
from storeline.llm.tables import read
from storeline.session import cut_lineage, run_dir

#: Parts of a vector, and entries in the codebook of each.  A code takes two hexadecimal digits.
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors in a stored chunk, and subvectors in a block.
CHUNK = 16_384
BLOCK = 64
#: Products of whole numbers up to this one are exact in 64-bit floats, as are sums of 64 of them.
EXACT = 1 << 23


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Row numbers of ``cells`` (whole numbers below 2**bits) in the order in which a Hilbert curve visits them."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for d in range(len(x)):
            turned = (x[d] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[d] ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    digits = [x[d] >> level & 1 for level in range(bits - 1, -1, -1) for d in range(len(x))]
    return np.lexsort(digits[::-1])


def squared_distances(v: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows."""
    if v.shape[1] <= 64 and max(np.abs(v).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        a, b = v.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)
    return ((v[:, None] - entries) ** 2).sum(2)


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point in it."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return least <= most.min(1, keepdims=True)


class Part:
    """The subvectors of a chunk at one position, in blocks along a Hilbert curve."""

    def __init__(self, values: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray):
        self.values, self.order, self.low, self.high, self.total = values, order, low, high, total

    @staticmethod
    def of(x: np.ndarray) -> Part:
        eighths = np.quantile(x, np.arange(1, 8) / 8, axis=0)  # cells that hold about as many subvectors each
        order = hilbert_order((x[:, None] > eighths).sum(1), 3)
        x, starts = x[order], np.arange(0, len(x), BLOCK)
        return Part(x, order, np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts), np.add.reduceat(x, starts))

    def stored(self) -> dict[str, bytes]:
        return {k: v.astype("<i8" if k == "total" else "<i4").tobytes() for k, v in vars(self).items()}

    @staticmethod
    def restored(row: dict[str, bytes], n: int) -> Part:
        arrays = {k: np.frombuffer(v, "<i8" if k == "total" else "<i4").astype(np.int64) for k, v in row.items()}
        width = len(arrays["values"]) // n
        return Part(**{k: v if k == "order" else v.reshape(-1, width) for k, v in arrays.items()})

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many subvectors each entry is nearest to, and their sum."""
        n, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        for b, near in enumerate(short_lists(self.low, self.high, entries)):
            v, listed = self.values[b * BLOCK : (b + 1) * BLOCK], np.flatnonzero(near)
            if len(listed) == 1:
                n[listed] += len(v)
                total[listed] += self.total[b]
            else:
                own = listed[squared_distances(v, entries[listed]).argmin(1)]
                np.add.at(n, own, 1)
                np.add.at(total, own, v)
        return n, total

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each subvector's nearest entry, the first of several, and the squared distance, in the order of the vectors."""
        own, distance = np.zeros(len(self.order), np.int64), np.zeros(len(self.order), np.int64)
        for b, near in enumerate(short_lists(self.low, self.high, entries)):
            rows, listed = self.order[b * BLOCK : (b + 1) * BLOCK], np.flatnonzero(near)
            found = squared_distances(self.values[b * BLOCK : (b + 1) * BLOCK], entries[listed])
            own[rows], distance[rows] = listed[found.argmin(1)], found.min(1)
        return own, distance


def store_chunks(vectors: DataFrame, path: str) -> DataFrame:
    """Write ``vectors`` (vec_id, label, x) as chunks of Hilbert-sorted blocks, and read them back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                ids, labels, x = (c[at : at + CHUNK] for c in batch.columns)
                x = whole_numbers(x.flatten().to_numpy().reshape(len(ids), -1))
                parts = [Part.of(p).stored() for p in np.split(x, PARTS, axis=1)]
                whole = pa.array([0, len(ids)], pa.int32())
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(whole, ids), pa.ListArray.from_arrays(whole, labels), pa.array([parts], pa.list_(pa.struct([(k, pa.binary()) for k in parts[0]])))], ["ids", "labels", "parts"]
                )

    part = ",".join(f"{k}:binary" for k in ("values", "order", "low", "high", "total"))
    vectors.mapInArrow(run, f"ids array<long>, labels array<{vectors.schema['label'].dataType.simpleString()}>, parts array<struct<{part}>>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def learnt(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one more round: each entry is the mean of the subvectors nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for ids, stored in zip(batch["ids"], batch["parts"]):
                for p, row in enumerate(stored.as_py()):
                    more = Part.restored(row, len(ids)).totals(codebooks[p])
                    n[p], total[p] = n[p] + more[0], total[p] + more[1]
        p, e = np.nonzero(n)
        yield pa.record_batch([pa.array(p), pa.array(e), pa.array(n[p, e]), *map(pa.array, total[p, e].T)], ["part", "entry", "n", *names])

    names = [f"s{d}" for d in range(width)]
    rows = chunks.mapInArrow(run, ", ".join(f"{c} long" for c in ["part", "entry", "n", *names])).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *names])).collect()
    out = codebooks.copy()
    for r in rows:  # at most one row for each entry
        out[r.part, r.entry] = [s // r.n for s in r[3:]]
    return out


def vector_codes(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) -> vec_id, code, error, label_error, codebooks_sha256.

    Components count as floor(1024 * x).  The codebooks start with the parts
    of the 256 smallest vec_ids, fewer if there are not as many.  ``code`` has
    two hexadecimal digits for each part, the lowest entry if several are as
    near; ``error`` is the squared distance between a vector and what its code
    stands for, and ``label_error`` its sum over all vectors with the same
    label, where null is a label too.

    Vectors that are null or empty, hold a null or a number that is not finite,
    or whose length differs from that of the smallest vec_id take no part.
    Repeated rows count each time, other columns are ignored, and an empty
    table gives no rows.  Lengths that four does not divide are an error.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & all_finite(x) & (F.size(x) > 0)).select("vec_id", "label", x.cast("array<double>").alias("x"))
    first = usable.orderBy("vec_id", "x").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    length = len(first[0].x)
    usable = usable.where(F.size("x") == length)
    if any(len(r.x) != length for r in first):
        first = usable.orderBy("vec_id", "x").limit(ENTRIES).collect()
    codebooks = np.stack(np.split(whole_numbers(np.array([r.x for r in first])), PARTS, axis=1))
    chunks = store_chunks(usable, run_dir(spark, "vector-chunks"))
    for _ in range(rounds):
        codebooks = learnt(chunks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, stored in zip(batch["ids"], batch["labels"], batch["parts"]):
                found = [Part.restored(row, len(ids)).nearest(codebooks[p]) for p, row in enumerate(stored.as_py())]
                codes = np.stack([own for own, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch([ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    coded = cut_lineage(chunks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return vector_codes(read(spark, root, "embeddings"))
