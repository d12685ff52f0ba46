"""Load generators: sort benchmark records, random binary records and random sentences.

All run on executors over ``spark.range`` partitions; every record depends only on its row or writer number and the seed, so the
output does not depend on partitioning.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators.ordering import global_positions
from storeline.session import cut_lineage

# Executor-side functions of this module travel with the job, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Linear congruential stream of the sort benchmark: s(k+1) = (A s(k) + C) mod 2^32, s(0) = 0.
LCG_A = 3141592621
LCG_C = 663896637
_M32 = (1 << 32) - 1


def _lcg_jump(k: int) -> int:
    """s(k) of the stream, by squaring the affine step (O(log k))."""
    a, c = LCG_A, LCG_C
    ra, rc = 1, 0
    while k:
        if k & 1:
            ra, rc = (ra * a) & _M32, (rc * a + c) & _M32
        a, c = (a * a) & _M32, (c * a + c) & _M32
        k >>= 1
    return rc  # applied to s(0) = 0


def _lcg_block(start_k: int, count: int) -> np.ndarray:
    """s(start_k), ..., s(start_k + count - 1) as uint64, vectorized from the jump at start_k."""
    s0 = _lcg_jump(start_k)
    a_pow = np.empty(count, dtype=np.uint64)
    a_pow[0] = 1
    if count > 1:
        a_pow[1:] = np.uint64(LCG_A)
        a_pow = np.cumprod(a_pow, dtype=np.uint64) & np.uint64(_M32)
    c_sum = np.zeros(count, dtype=np.uint64)
    if count > 1:
        c_sum[1:] = np.cumsum(a_pow[:-1], dtype=np.uint64)
    c_sum = (c_sum * np.uint64(LCG_C)) & np.uint64(_M32)
    return (a_pow * np.uint64(s0) + c_sum) & np.uint64(_M32)


def _sort_records(batch_ids: np.ndarray) -> pa.RecordBatch:
    r0, n = int(batch_ids[0]), len(batch_ids)
    s = _lcg_block(3 * r0 + 1, 3 * n).reshape(n, 3)
    t = s // np.uint64(52)
    chars = np.empty((n, 12), dtype=np.uint8)
    for j in range(3):
        tj = t[:, j]
        for d in range(4):
            chars[:, 4 * j + (3 - d)] = (tj // np.uint64(95 ** d) % np.uint64(95) + np.uint64(32)).astype(np.uint8)
    keys = [bytes(row[:10]).decode("ascii") for row in chars]
    rows = batch_ids.astype(np.int64)
    values = []
    for r in rows.tolist():
        b = (8 * r) % 26
        letters = "".join(chr(65 + (b + i) % 26) * 10 for i in range(7)) + chr(65 + (b + 7) % 26) * 8
        values.append(str(r)[-10:].rjust(10) + letters)
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys), pa.array(values)], ["row_id", "key", "value"])


def generate_sort_records(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Rows 0..n-1 of fixed-width sort records: 10-char printable key and 98-char value."""
    parts = partitions or spark.sparkContext.defaultParallelism

    def gen(batches):
        for b in batches:
            ids = b.column(0).to_numpy()
            if len(ids):
                yield _sort_records(ids)

    return spark.range(0, n, 1, parts).mapInArrow(gen, "row_id bigint, key string, value string")


def wrapped_checksum(df: DataFrame, *cols: str) -> int:
    """Sum modulo 2^64, as a signed long, of xxhash64 over the given columns of every row."""
    total = df.select(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("s")).first()["s"] or 0
    v = int(total) % (1 << 64)
    return v - (1 << 64) if v >= (1 << 63) else v


def generate_bytes(spark: SparkSession, total_bytes: int, writers: int, seed: int) -> DataFrame:
    """Random binary records per writer until key and value bytes reach total_bytes / writers.

    Key length uniform in 10..999 bytes, value length in 0..19,999, each byte
    uniform; writer w draws from a generator seeded by (seed, w).
    """
    budget = total_bytes / max(writers, 1)

    def gen(batches):
        for b in batches:
            for w in b.column(0).to_numpy().tolist():
                rng = np.random.default_rng([seed, w])
                used, seq, out = 0, 0, {"writer": [], "seq": [], "key": [], "value": []}
                while used < budget:
                    kl, vl = int(rng.integers(10, 1000)), int(rng.integers(0, 20000))
                    seq += 1
                    out["writer"].append(w)
                    out["seq"].append(seq)
                    out["key"].append(rng.integers(0, 256, kl, dtype=np.uint8).tobytes())
                    out["value"].append(rng.integers(0, 256, vl, dtype=np.uint8).tobytes())
                    used += kl + vl
                    if len(out["seq"]) >= 256:
                        yield pa.RecordBatch.from_pydict(out, schema=_BYTES_SCHEMA)
                        out = {k: [] for k in out}
                if out["seq"]:
                    yield pa.RecordBatch.from_pydict(out, schema=_BYTES_SCHEMA)

    return spark.range(0, writers, 1, writers).select(F.col("id").cast("int").alias("w")).mapInArrow(
        gen, "writer int, seq bigint, key binary, value binary")


#: Bytes up to which a vocabulary goes whole to every task.
SHARED_WORDS = 16 << 20


def words_at(places: DataFrame, numbered: DataFrame, size: float) -> DataFrame:
    """``places`` with the word at each ``pos``, from the ``numbered`` words, which take about ``size`` bytes.

    Left to choose, Spark may send all places to every task through the
    driver, as it does not foresee how many there are.
    """
    return places.join(F.broadcast(numbered) if size <= SHARED_WORDS else numbered.hint("merge"), "pos")


def generate_text(words: DataFrame, total_bytes: int, writers: int, seed: int) -> DataFrame:
    """Random sentence records (writer, seq, key, value) from the distinct texts in the column ``word``.

    A key has 5 to 9 words and a value 10 to 99.  Each writer's records end
    with the one that brings its text to total_bytes / writers.  Words are
    drawn by number and joined, so the vocabulary may be of any size.  Without
    words there are no records.
    """
    numbered = cut_lineage(global_positions(words.select("word").distinct(), ["word"]))
    n_words, width = numbered.agg(F.count(F.lit(1)), F.avg(F.octet_length("word"))).first()
    budget = total_bytes / max(writers, 1)

    def draw(n, *what):
        return F.pmod(F.xxhash64(F.lit(seed), "writer", "seq", *what), F.lit(n))

    # A record has 61.5 words on average; the spare records make a second try rare.
    tries = int(1.25 * budget / (61.5 * (width or 1) + 59.5)) + 100
    while True:
        records = numbered.sparkSession.range(writers * tries if n_words else 0).select(
            F.expr(f"cast(id div {tries} as int)").alias("writer"), (F.col("id") % tries + 1).alias("seq"))
        sized = records.select("writer", "seq", (draw(5, F.lit("key")) + 5).alias("in_key"), (draw(90, F.lit("value")) + 10).alias("in_value"))
        slots = sized.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("in_key") + F.col("in_value"))).alias("slot"))
        drawn = words_at(slots.withColumn("pos", draw(max(n_words, 1), "slot") + 1), numbered, n_words * ((width or 0) + 40))
        texts = drawn.groupBy("writer", "seq", "in_key", "in_value").agg(F.array_sort(F.collect_list(F.struct("slot", "word")))["word"].alias("w"))
        texts = texts.select("writer", "seq", F.array_join(F.slice("w", 1, F.col("in_key").cast("int")), " ").alias("key"),
                             F.array_join(F.slice("w", F.col("in_key").cast("int") + 1, F.col("in_value").cast("int")), " ").alias("value"))
        size = F.octet_length("key") + F.octet_length("value")
        made = cut_lineage(texts.withColumn("_before", F.sum(size).over(Window.partitionBy("writer").orderBy("seq")) - size))
        if not n_words or made.groupBy("writer").agg(F.max(F.col("_before") + size).alias("size")).where(F.col("size") < budget).isEmpty():
            return made.where(F.col("_before") < budget).drop("_before")
        tries *= 2


_BYTES_SCHEMA = pa.schema([("writer", pa.int32()), ("seq", pa.int64()), ("key", pa.binary()), ("value", pa.binary())])
