"""Sorting, ranking and order validation without a single-task global window.

Everything that needs a global order uses the same plan: range-partition
the rows on the order columns (Spark samples the keys to pick boundaries),
sort within each partition, number the rows of each partition, and carry
offsets or boundary values from one small per-partition table.  Each task
therefore holds one key range, never the whole table.

Strings compare as Spark compares them: by unsigned UTF-8 bytes, which is
code point order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.hashing import utf8_hash32, non_negative_mod
from storeline.session import cut_lineage

_LOW33 = (1 << 33) - 1
#: Rows of a range that one task sorts.
RANGE_ROWS = 1_000_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranges_for(table: DataFrame) -> int:
    """How many ranges a stored table needs so that each has about ``RANGE_ROWS`` rows; at least as many as the session shuffles into."""
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), table.count() // RANGE_ROWS)


def ranged(df: DataFrame, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with ``_part`` and ``_row`` (0-based within the partition).

    The result is checkpointed so that the numbering is a stable snapshot.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
    r = r.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW33)))
    return cut_lineage(r)


def global_positions(df: DataFrame, order: Sequence, partitions: int | None = None, name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order (ties in any order)."""
    r = ranged(df, order, partitions)
    counts = r.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = r.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_row") + 1).cast("bigint")).drop("_part", "_row", "_off")


def places_in_groups(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 0, in ``order``.

    Places are global positions less the group's first one, so a long group is
    numbered by many tasks.
    """
    placed = global_positions(df, [group, order], name="_pos")
    first = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_pos").alias("_first"))
    return placed.join(first, F.col(group).eqNullSafe(F.col("_group"))).select(*df.columns, (F.col("_pos") - F.col("_first")).alias(name))


def total_sort(df: DataFrame, key: str, n: int | None = None, path: str | None = None) -> DataFrame:
    """Sort globally into ``n`` range partitions, by default as many as the session shuffles into; adds ``partition`` and ``pos`` (1-based within it).

    When ``path`` is given, one sorted file per partition is written there.
    """
    r = ranged(df, [key], n)
    if path:
        r.drop("_part", "_row").write.parquet(path)
    return r.withColumn("partition", F.col("_part").cast("int")).withColumn(
        "pos", (F.col("_row") + 1).cast("bigint")).drop("_part", "_row")


def shard_hash(key: Column, n: int) -> Column:
    """Shard ``(h AND 0x7fffffff) mod n`` of the 31h + byte hash (start 1) of the key's UTF-8 bytes."""
    return non_negative_mod(utf8_hash32(key, start=1), n)


def sort_within_shards(df: DataFrame, shard: str, key: str, n: int, path: str | None = None) -> DataFrame:
    """Hash rows into shards, sort each shard by key, add ``pos`` within the shard.

    Each shard lives in exactly one task; positions come from the row number
    within the sorted task minus the shard's first row there.
    """
    r = df.repartition(n, shard).sortWithinPartitions(shard, key).withColumn(
        "_row", F.monotonically_increasing_id())
    r = cut_lineage(r)
    first = r.groupBy(shard).agg(F.min("_row").alias("_first"))
    out = r.join(F.broadcast(first), shard).withColumn("pos", (F.col("_row") - F.col("_first") + 1).cast("bigint"))
    if path:
        r.drop("_row").write.partitionBy(shard).parquet(path)
    return out.drop("_row", "_first")


def global_lag(df: DataFrame, order: Sequence, lag_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each of ``lag_cols``: the value of the previous row in ``order`` (null for the first)."""
    r = ranged(df, order, partitions)
    w = Window.partitionBy("_part").orderBy("_row")
    out = r
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = r.groupBy("_part").agg(F.max_by(F.struct(*lag_cols), F.col("_row")).alias("_last"))
    wl = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(wl)).select("_part", "_carry")
    out = out.join(F.broadcast(carry), "_part", "left")
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_row") == 0, F.col("_carry")[c]).otherwise(F.col(f"prev_{c}")))
    return out.drop("_part", "_row", "_carry")


def validate_order(df: DataFrame, file_col: str = "src_file", offset_col: str = "byte_offset",
                   key: str = "line") -> DataFrame:
    """Records whose key is smaller than the key just before them, within a file or across consecutive files."""
    lagged = global_lag(df.select(file_col, offset_col, key), [file_col, offset_col], [file_col, key])
    bad = lagged.filter(F.col(f"prev_{key}").isNotNull() & (F.col(key) < F.col(f"prev_{key}")))
    kind = F.when(F.col(f"prev_{file_col}") == F.col(file_col), F.lit("within")).otherwise(F.lit("across"))
    return bad.select(file_col, offset_col, kind.alias("kind"), F.col(f"prev_{key}").alias("prev_key"), F.col(key).alias("key"))


def validate_same_records(a: DataFrame, b: DataFrame, record: Column) -> DataFrame:
    """Record texts whose multiplicity differs between ``a`` and ``b``, with both counts."""
    ca = a.select(record.alias("record")).groupBy("record").agg(F.count(F.lit(1)).alias("n_a"))
    cb = b.select(record.alias("record")).groupBy("record").agg(F.count(F.lit(1)).alias("n_b"))
    j = ca.join(cb, "record", "full").select(
        "record", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"))
    return j.filter(F.col("n_a") != F.col("n_b"))


def record_set_totals(df: DataFrame, record: Column) -> dict:
    """Total records and bytes of a record set, and an order-free checksum."""
    r = df.select(record.alias("r")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("r")).alias("bytes"),
        F.sum(F.xxhash64("r").cast("decimal(38,0)")).alias("checksum"))
    return r.first().asDict()


_KEY_SPEC = re.compile(r"-k(\d+)(?:\.(\d+))?(?:,(\d+)(?:\.(\d+))?)?([nr]*)")


def parse_sort_spec(spec: str) -> list[tuple[int, int, int | None, int, bool, bool]]:
    """Parse '-kF1[.C1][,F2[.C2]][n][r] ...' into (f1, c1, f2, c2, numeric, reverse) tuples."""
    keys = []
    for m in _KEY_SPEC.finditer(spec):
        f1, c1, f2, c2, opts = m.groups()
        keys.append((int(f1), int(c1 or 1), int(f2) if f2 else None, int(c2 or 0), "n" in opts, "r" in opts))
    return keys


def _field_start(fields: Column, f: int, seplen: int) -> Column:
    """0-based character offset where 1-based field ``f`` starts."""
    before = F.slice(fields, 1, f - 1) if f > 1 else F.array().cast("array<string>")
    return F.aggregate(before, F.lit(0), lambda acc, x: acc + F.length(x) + seplen)


def numeric_order(number: Column) -> Column:
    """A value that sorts decimal texts of any length by the numbers they mean; an empty text means 0.

    More digits before the point mean a larger number, and equally many
    compare as text.  Negative numbers sort the other way round.
    """
    digits = F.regexp_replace(number, "^-?0*", "")
    digits = F.when(digits.contains("."), F.regexp_replace(digits, r"\.?0+$", "")).otherwise(digits)
    whole = F.length(F.substring_index(digits, ".", 1))
    below = number.startswith("-") & (digits != "")
    turned = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.struct(F.when(below, -1).otherwise(1), F.when(below, -whole).otherwise(whole), F.when(below, turned).otherwise(digits))


def sort_key_columns(line: Column, spec: str, sep: str = ",") -> list[tuple[Column, bool]]:
    """(key expression, reverse) pairs for a Unix-sort style key spec over ``line`` split at ``sep``."""
    fields = F.split(line, re.escape(sep), -1)
    nf = F.size(fields)
    out = []
    for f1, c1, f2, c2, numeric, reverse in parse_sort_spec(spec):
        start = _field_start(fields, f1, len(sep)) + (c1 - 1)
        if f2 is None:
            end = F.length(line)
        else:
            end = _field_start(fields, f2, len(sep)) + (F.lit(c2) if c2 > 0 else F.length(F.get(fields, f2 - 1)))
            end = F.when(nf >= f2, end).otherwise(F.length(line))
        text = F.when(nf >= f1, F.substring(line, start + 1, F.greatest(end - start, F.lit(0))))
        if numeric:
            text = F.when(text.isNotNull(), numeric_order(F.regexp_extract(text, r"^-?[0-9]*(\.[0-9]+)?", 0)))
        out.append((text, reverse))
    return out


def sort_by_fields(df: DataFrame, spec: str, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Every row with ``rank``, its 1-based position in the key order."""
    keys = sort_key_columns(F.col(line_col), spec, sep)
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n) for (k, _), n in zip(keys, names)])
    order = [F.col(n).desc_nulls_last() if rev else F.col(n).asc_nulls_first() for n, (_, rev) in zip(names, keys)]
    return global_positions(keyed, order, ranges_for(df), name="rank").drop(*names)


def range_boundaries(df: DataFrame, key: str, n: int, sample_size: int = 100_000, seed: int = 17) -> DataFrame:
    """n-1 cut points from a sorted sample: boundary i is the element at index round(i m / n)."""
    total = df.count()
    frac = min(1.0, sample_size / max(total, 1))
    sample = df.select(F.col(key).alias("k")).sample(False, frac, seed) if frac < 1.0 else df.select(F.col(key).alias("k"))
    pos = global_positions(sample, ["k"], partitions=max(1, min(64, n)))
    m = pos.count()
    idx = df.sparkSession.range(1, n).select(F.col("id").cast("int").alias("i"))
    want = idx.withColumn("_p", F.least(F.round(F.col("i") * F.lit(m) / F.lit(n)).cast("bigint") + 1, F.lit(max(m, 1))))
    return want.join(pos.select(F.col("pos").alias("_p"), F.col("k").alias("boundary")), "_p").select("i", "boundary")


def nearest_key(keys: DataFrame, probes: DataFrame, key: str, mode: str = "exact", partitions: int | None = None) -> DataFrame:
    """For each probe, the equal key ('exact'), the smallest key >= it ('after') or the largest key <= it ('before').

    ``keys`` holds ``key`` plus payload columns; ``probes`` holds ``key``.
    Returns probe_<key>, match_<key> and the payload prefixed ``match_``.
    """
    payload = [c for c in keys.columns if c != key]
    if mode == "exact":
        j = probes.select(F.col(key).alias("_probe")).join(
            keys.select(F.col(key).alias("_probe"), F.lit(True).alias("_found"), *payload), "_probe", "left")
        return j.select(F.col("_probe").alias(f"probe_{key}"),
                        F.when(F.col("_found"), F.col("_probe")).alias(f"match_{key}"),
                        *[F.col(c).alias(f"match_{c}") for c in payload])
    u = keys.select(F.col(key).alias("_k"), F.lit(1).alias("_is_key"),
                    F.struct(F.col(key).alias("k"), *payload).alias("_m")).unionByName(
        probes.select(F.col(key).alias("_k"), F.lit(0).alias("_is_key"), F.lit(None).cast(
            keys.select(F.struct(F.col(key).alias("k"), *payload)).schema[0].dataType).alias("_m")))
    if mode == "before":
        order = [F.col("_k").asc(), F.col("_is_key").desc()]
    elif mode == "after":
        order = [F.col("_k").desc(), F.col("_is_key").desc()]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    r = ranged(u, order, partitions)
    w = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_seen", F.last("_m", ignorenulls=True).over(w))
    last = r.groupBy("_part").agg(F.max_by("_seen", F.col("_row")).alias("_lastseen"))
    wl = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.last("_lastseen", ignorenulls=True).over(wl)).select("_part", "_carry")
    res = r.filter(F.col("_is_key") == 0).join(F.broadcast(carry), "_part", "left").withColumn(
        "_hit", F.coalesce(F.col("_seen"), F.col("_carry")))
    return res.select(F.col("_k").alias(f"probe_{key}"), F.col("_hit.k").alias(f"match_{key}"),
                      *[F.col(f"_hit.{c}").alias(f"match_{c}") for c in payload])
