"""Ranges of keys: cut from the span of a text column or from a sample of keys, and how many rows each one holds."""

from __future__ import annotations

import math
import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.ordering import places_in_groups

#: Texts are read as fractions whose digits are their first characters.
BASE, DIGITS = 1 << 16, 8


def _fraction(text: str) -> Fraction:
    return sum((Fraction(min(ord(c), BASE - 1), BASE ** i) for i, c in enumerate(text[:DIGITS], 1)), Fraction(0))


def _text(value: Fraction, error: Fraction) -> str:
    """The shortest text below ``value`` by at most ``error``; surrogates, which no text holds, become their neighbours."""
    digits = []
    while value > error * BASE ** len(digits) and len(digits) < DIGITS:
        digit = int(value * BASE)
        value = value * BASE - digit
        digits.append(digit if not 0xD800 <= digit < 0xE000 else 0xD7FF if digit < 0xDC00 else 0xE000)
    return "".join(map(chr, digits))


def text_boundaries(lo: str, hi: str, n: int) -> list[str]:
    """``n + 1`` texts from ``lo`` to ``hi`` in code point order that cut the span between them into equal steps.

    What ``lo`` and ``hi`` both begin with begins every boundary.  Boundaries
    are at most a twentieth of a step off, so that they stay short.
    """
    prefix = os.path.commonprefix([lo, hi])
    start, end = _fraction(lo[len(prefix):]), _fraction(hi[len(prefix):])
    step = (end - start) / n
    inner = (prefix + _text(start + i * step, step / 20) for i in range(1, n))
    return [lo, *(min(max(b, lo), hi) for b in inner), hi]


def text_predicates(column: str, boundaries: list[str] | None, nulls: bool = True) -> list[str]:
    """SQL conditions, one for each range and one for nulls, of which every row meets exactly one.

    The reader must compare texts by code point, as Spark does; databases do so under a binary collation.
    """
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries or []]
    last = len(quoted) - 2
    ranges = [f"{column} >= {a} AND {column} {'<=' if i == last else '<'} {b}" for i, (a, b) in enumerate(zip(quoted, quoted[1:]))]
    return ranges + ([f"{column} IS NULL"] if nulls else [])


def range_of(key: Column, cuts: list) -> Column:
    """The number of the range, from 0, that holds ``key``: how many of the ``cuts`` aren't above it."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda cut: cut <= key))


def text_key_ranges(rows: DataFrame, column: str, n: int) -> DataFrame:
    """Ranges of a text column to read it by, and the rows in each: i, lower, upper, rows.

    The upper end belongs to the last range only.  Rows without a value make
    one more range without ends.  A column with a single value has one range,
    an empty table none.
    """
    keys = rows.select(F.col(column).alias("key"))
    ends = keys.agg(F.min("key").alias("lo"), F.max("key").alias("hi")).first()
    bounds = [] if ends.lo is None else [ends.lo, ends.hi] if ends.lo == ends.hi else text_boundaries(ends.lo, ends.hi, n)
    at = F.when(F.col("key").isNotNull(), range_of(F.col("key"), bounds[1:-1]))
    counts = {r.at: r["count"] for r in keys.groupBy(at.alias("at")).count().collect()}  # one row for each range
    found = [(i + 1, a, b, counts.get(i, 0)) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    if None in counts:
        found.append((len(found) + 1, None, None, counts[None]))
    return rows.sparkSession.createDataFrame(found, "i int, lower string, upper string, rows long")


SAMPLERS = ["head", "interval", "random"]


def sampled_keys(rows: DataFrame, key: str, group: str, order: str, size: int, seed: int = 17) -> DataFrame:
    """Samples of about ``size`` keys by each method: method, key.

    'head' takes the first rows of each group, equally many from all;
    'interval' takes evenly spaced rows, each group's share within one row;
    'random' takes each row with the same chance.
    """
    placed = places_in_groups(rows.select(group, order, F.col(key).alias("key")), group, order, "at")
    n, groups = placed.agg(F.count("*"), F.count_distinct(group)).first()
    size = min(size, n)
    passed = lambda row: F.floor(row.cast("decimal(20,0)") * size / max(n, 1))  # rows due once this many were seen
    taken = {
        "head": F.col("at") < max(1, size // max(groups, 1)),
        "interval": passed(F.col("at") + 1) > passed(F.col("at")),
        "random": F.rand(seed) * n < size,
    }
    methods = F.array_compact(F.array(*(F.when(taken[m], F.lit(m)) for m in SAMPLERS)))
    return placed.select(F.explode(methods).alias("method"), "key")


def sampler_ranges(rows: DataFrame, key: str, group: str, order: str, n: int, size: int, seed: int = 17) -> DataFrame:
    """How many rows lie in each of the ``n`` ranges that a sample by each method plans: method, range, lower, rows.

    An empty table gives no rows.
    """
    spark = rows.sparkSession
    sample = places_in_groups(sampled_keys(rows, key, group, order, size, seed), "method", "key", "at")
    sizes = {r.method: r["count"] for r in sample.groupBy("method").count().collect()}
    wanted = [(m, i, min(math.floor(Fraction(i * sizes[m], n) + Fraction(1, 2)), sizes[m] - 1)) for m in sizes for i in range(1, n)]
    cuts = {m: [None] * (n - 1) for m in SAMPLERS}
    if wanted:
        picked = sample.join(F.broadcast(spark.createDataFrame(wanted, "method string, i int, at long")), ["method", "at"])
        for r in picked.collect():  # n - 1 rows for each method
            cuts[r.method][r.i - 1] = r.key
    ranges = F.array(*(F.struct(F.lit(m).alias("method"), range_of(F.col(key), cuts[m]).alias("range")) for m in SAMPLERS))
    counts = {(r.method, r.range): r["count"] for r in rows.select(F.inline(ranges)).groupBy("method", "range").count().collect()}
    found = [(m, i, None if i == 0 else cuts[m][i - 1], counts.get((m, i), 0)) for m in SAMPLERS for i in range(n)] if counts else []
    return spark.createDataFrame(found, "method string, range int, lower string, rows long")
