"""Line-level operators: key/value splitting, field selection, key filters,
deterministic and random sampling, and shard assignment.

All are narrow (no shuffle) except two samples: every n-th row needs the
rows' order, and the capped random sample keeps a bounded top-k by a seeded
random order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.hashing import bytes_hash32, md5_prefix_long, non_negative_mod, utf8_hash32
from storeline.operators.ordering import places_in_groups


def split_first(text: Column, sep: str = "\t") -> tuple[Column, Column]:
    """(before, after) the first ``sep``; without one, (text, '')."""
    pos = F.instr(text, sep)
    key = F.when(pos > 0, text.substr(F.lit(1), pos - 1)).otherwise(text)
    value = F.when(pos > 0, text.substr(pos + len(sep), F.length(text) + 1)).otherwise(F.lit(""))
    return key, value


def read_key_value(lines: DataFrame, sep: str = "\t", keep=("src_file", "byte_offset")) -> DataFrame:
    k, v = split_first(F.col("line"), sep)
    return lines.select(*keep, k.alias("key"), v.alias("value"))


def swap_key_value(lines: DataFrame, keep=("src_file", "byte_offset")) -> DataFrame:
    k, v = split_first(F.col("line"), "\t")
    return lines.select(*keep, v.alias("key"), k.alias("value"))


def _parse_side(side: str) -> list[tuple[int, int | None]]:
    """Field spec side to (start, end) pairs; end None means open range."""
    out = []
    for part in filter(None, side.split(",")):
        if "-" in part:
            a, b = part.split("-", 1)
            out.append((int(a), int(b) if b else None))
        else:
            out.append((int(part), int(part)))
    return out


def _select(fields: Column, spec: list[tuple[int, int | None]], sep: str) -> Column:
    pieces = []
    for a, b in spec:
        if b is None:
            pieces.append(F.slice(fields, a + 1, F.greatest(F.size(fields) - a, F.lit(0))))
        else:
            pieces.append(F.array(*[F.coalesce(F.get(fields, i), F.lit("")) for i in range(a, b + 1)]))
    if not pieces:
        return F.lit("")
    return F.array_join(F.concat(*pieces) if len(pieces) > 1 else pieces[0], sep)


def select_fields(lines: DataFrame, spec: str, sep: str = ",", keep=("src_file", "byte_offset")) -> DataFrame:
    """New key and value from a 'KEYS:VALUES' spec of zero-based fields, ranges a-b and an open range a-."""
    keys, _, values = spec.partition(":")
    fields = F.split(F.col("line"), re.escape(sep), -1)
    return lines.select(*keep, _select(fields, _parse_side(keys), sep).alias("key"),
                        _select(fields, _parse_side(values), sep).alias("value"))


def filter_key_regex(lines: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole key (text before the first tab) matches ``pattern``."""
    k, _ = split_first(F.col("line"), "\t")
    return lines.filter(k.rlike(r"\A(?:" + pattern + r")\z"))


def sample_by_md5(lines: DataFrame, n: int) -> DataFrame:
    """Rows whose key's MD5 prefix, as a signed long, is divisible by ``n``; a key is kept or dropped whole."""
    k, _ = split_first(F.col("line"), "\t")
    return lines.filter(md5_prefix_long(k) % n == 0)


def sample_every_nth(lines: DataFrame, n: int, group: str = "src_file", order: str = "byte_offset") -> DataFrame:
    """Rows 1, n+1, 2n+1, ... of each group in ``order``."""
    if n == 1:
        return lines
    return places_in_groups(lines, group, order, "_at").filter(F.col("_at") % n == 0).drop("_at")


def sample_keys(lines: DataFrame, p: float, cap: int, seed: int = 11, key: str = "line") -> DataFrame:
    """Each row chosen with probability ``p``; when more than ``cap`` are chosen, a uniform ``cap`` of them."""
    chosen = lines.select(F.col(key).alias("key")).sample(False, p, seed)
    return chosen.withColumn("_r", F.rand(seed + 1)).orderBy("_r").limit(cap).drop("_r")


def shard_by_key(lines: DataFrame, n: int, mode: str = "whole", fields: tuple[int, int] = (1, 2),
                 byte_range: tuple[int, int] = (0, -1), keep=("src_file", "byte_offset")) -> DataFrame:
    """Shard of each line's key: hash of the whole key, of key fields f1..f2 (split at ','), or of a byte slice."""
    k, _ = split_first(F.col("line"), "\t")
    if mode == "whole":
        h = utf8_hash32(k, start=1)
    elif mode == "fields":
        f1, f2 = fields
        parts = F.slice(F.split(k, ",", -1), f1, f2 - f1 + 1)
        h = bytes_hash32(F.encode(F.array_join(parts, ""), "UTF-8"), start=0)
    elif mode == "bytes":
        lo, hi = byte_range
        n_b = F.octet_length(k)
        start = F.greatest(F.lit(lo) if lo >= 0 else n_b + lo, F.lit(0))
        end = F.least(F.lit(hi) if hi >= 0 else n_b + hi, n_b - 1)
        lines = lines.withColumn("_b", F.encode(k, "UTF-8")).withColumn("_s", start + 1).withColumn(
            "_l", F.greatest(end - start + 1, F.lit(0)))
        h = bytes_hash32(F.expr("substring(_b, _s, _l)"), start=1)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return lines.select(*keep, non_negative_mod(h, n).alias("shard"))
