"""Bit-array and counter-array membership filters built and probed as joins.

A filter of m slots is a table of at most m rows (64 bits per row for the
bit filter), built by exploding each member's k positions and aggregating;
probes explode their own positions and join it.  Positions use double
hashing, (h1 + i*h2) mod m, from two 64-bit xxhash values.  The filter
table is broadcast only when its size bound (m / 64 rows) is under the
broadcast limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


COUNTER_MAX = 15


def positions(key: Column, m: int, k: int) -> Column:
    """The k slots of a key: (h1 + i*h2) mod m with h1 in [0, m) and h2 in [1, m)."""
    h1 = F.pmod(F.xxhash64(key), F.lit(m))
    h2 = F.pmod(F.xxhash64(key, F.lit("second hash")), F.lit(max(m - 1, 1))) + 1
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.pmod(h1 + h2 * i.cast("bigint"), F.lit(m)))


def bloom_filter(members: DataFrame, key: str, m: int, k: int) -> DataFrame:
    """Bit filter as (word, bits) rows: bit p is bit p mod 64 of word p div 64."""
    pos = members.select(F.explode(positions(F.col(key), m, k)).alias("p")).distinct()
    return pos.groupBy((F.col("p") / 64).cast("bigint").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits"))


def bloom_probe(probes: DataFrame, key: str, bits: DataFrame, m: int, k: int) -> DataFrame:
    """Distinct probe keys whose k bits are all set (members always pass)."""
    p = probes.select(key).distinct().select(key, F.explode(positions(F.col(key), m, k)).alias("p"))
    p = p.withColumn("word", (F.col("p") / 64).cast("bigint"))
    j = p.join(bits, "word", "left")
    hit = F.coalesce(F.col("bits").bitwiseAND(F.expr("shiftleft(1L, cast(p % 64 as int))")) != 0, F.lit(False))
    return j.groupBy(key).agg(F.min(hit.cast("int")).alias("_all")).filter(F.col("_all") == 1).select(key)


def bloom_prefilter(build: DataFrame, build_key: str, probe: DataFrame, probe_key: str, m: int, k: int) -> DataFrame:
    """Probe keys passing the filter with their probe row counts and exact membership."""
    members = build.select(F.col(build_key).alias("_k")).distinct()
    bits = bloom_filter(members, "_k", m, k)
    passing = bloom_probe(probe.select(F.col(probe_key).alias("_k")), "_k", bits, m, k)
    counts = probe.groupBy(F.col(probe_key).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    exact = members.select("_k", F.lit(True).alias("member"))
    out = passing.join(counts, "_k").join(exact, "_k", "left")
    return out.select(F.col("_k").alias(probe_key), "n", F.coalesce(F.col("member"), F.lit(False)).alias("member"))


def counting_filter(items: DataFrame, key: str, m: int, k: int) -> DataFrame:
    """Counters (p, c) saturating at 15, built from every row's key."""
    per_key = items.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    pos = per_key.select(F.explode(positions(F.col(key), m, k)).alias("p"), "c")
    return pos.groupBy("p").agg(F.least(F.sum("c"), F.lit(COUNTER_MAX)).cast("int").alias("count"))


def approx_key_counts(items: DataFrame, item_key: str, probes: DataFrame, probe_key: str, m: int, k: int) -> DataFrame:
    """Estimated occurrences of each distinct probe: the smallest of its k counters."""
    counters = counting_filter(items, item_key, m, k)
    p = probes.select(F.col(probe_key).alias("_k")).distinct().select(
        "_k", F.explode(positions(F.col("_k"), m, k)).alias("p"))
    j = p.join(counters, "p", "left")
    return j.groupBy("_k").agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("int").alias("est")).select(
        F.col("_k").alias(probe_key), "est")


# ---------------------------------------------------------------- counting filters that forget old days


def counting_size(n: int, error: float) -> tuple[int, int]:
    """Counters and hashes of a counting filter whose estimates for ``n`` keys are too high with at most the chance ``error``."""
    hashes = max(1, math.ceil(math.log2(1 / error)))
    return max(hashes, math.ceil(hashes * n / math.log(2))), hashes


def _slots(key: Column, m: int, k: int) -> Column:
    return F.explode(F.array_distinct(positions(key, m, k)))


def counter_changes(keys: DataFrame, day: str, key: str, window: int, m: int, k: int) -> DataFrame:
    """What each day changes in a counting filter of the last ``window`` days: day, slot, change.

    A day adds its distinct keys once and deletes those of the day that leaves
    the window.  The filter as of a day is the sum of all changes up to it, so
    storing a new day's changes brings it up to date without rewriting it.
    """
    added = keys.select(day, key).dropna().distinct().select(day, _slots(F.col(key), m, k).alias("slot")).groupBy(day, "slot").agg(F.count("*").alias("change"))
    deleted = added.select(F.date_add(day, window).alias(day), "slot", (-F.col("change")).alias("change"))
    return added.union(deleted).groupBy(day, "slot").agg(F.sum("change").alias("change")).where("change != 0")


def dated_counts(changes: DataFrame, probes: DataFrame, day: str, key: str, m: int, k: int) -> DataFrame:
    """For each distinct day and key of ``probes``, on how many days of the window the key came: day, key, days (at most 15).

    Changes and probes of a counter pass in order of their days, so any number
    of days takes one pass.
    """
    asked = probes.select(day, key).dropna().distinct().select(day, _slots(F.col(key), m, k).alias("slot"), F.lit(0).cast("long").alias("change"), key)
    both = asked.unionByName(changes, allowMissingColumns=True)
    standing = both.withColumn("count", F.sum("change").over(Window.partitionBy("slot").orderBy(day)))
    return standing.where(F.col(key).isNotNull()).groupBy(day, key).agg(F.least(F.min("count"), F.lit(COUNTER_MAX)).cast("int").alias("days"))


# ---------------------------------------------------------------- filters that are stored and merged

#: 64-bit words of a block.  All bits of a key lie in one block, two in each word.
BLOCK_WORDS = 4
WORDS = [f"w{i}" for i in range(BLOCK_WORDS)]


def filter_blocks(n: int, error: float) -> int:
    """How many blocks a filter of ``n`` keys needs so that other keys pass with at most the chance ``error``.

    A filter with its bits spread evenly takes 1.44 log2(1 / error) bits for
    each key; half as many more make up for blocks that get more keys than others.
    """
    return max(1, math.ceil(1.5 * 1.44 * math.log2(1 / error) * n / (64 * BLOCK_WORDS)))


def _marked(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """Add each key's block and the bits that it sets there."""
    h = F.xxhash64(F.lit("bits"), key)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return keys.withColumns({"block": F.pmod(F.xxhash64(key), F.lit(blocks))} | {w: bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i, w in enumerate(WORDS)})


def key_filters(rows: DataFrame, group: str, key: str, blocks: int) -> DataFrame:
    """A filter of the keys of each group: group, block, words."""
    return _marked(rows.select(group, key), key, blocks).groupBy(group, "block").agg(*(F.bit_or(w).alias(w) for w in WORDS))


def merged_filter(filters: DataFrame, group: str, every: bool) -> DataFrame:
    """One filter from those of all groups: of the keys in any group, or if ``every`` of those in each."""
    if not every:
        return filters.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in WORDS))
    groups = filters.select(group).distinct().count()
    return filters.groupBy("block").agg(F.count("*").alias("n"), *(F.bit_and(w).alias(w) for w in WORDS)).where(F.col("n") == groups).drop("n")


def passing(probes: DataFrame, key: str, merged: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``probes`` (key) that a filter lets through: all keys in it, and few others."""
    found = merged.select("block", *(F.col(w).alias(f"f{w}") for w in WORDS))
    whole = F.lit(True)
    for w in WORDS:
        whole &= F.col(w).bitwiseAND(F.col(f"f{w}")) == F.col(w)
    return _marked(probes.select(key), key, blocks).join(found, "block").where(whole).select(key)
