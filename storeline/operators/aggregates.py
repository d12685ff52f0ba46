"""Keyed aggregations: sums, extremes, capped distinct counts, frequency reports
and a spec-driven framework that computes several named aggregates in one pass.

All of them are built-in aggregate expressions, so Spark plans a partial
aggregate before every exchange.  Medians of frequencies are taken from the
distribution of frequencies (how many values occur f times), which has far
fewer rows than the values themselves; no group of raw values is ever
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_long(df: DataFrame, keys: Sequence[str], col: str, alias: str = "sum") -> DataFrame:
    """Exact 64-bit integer sum per key; overflow raises (ANSI), nulls skipped."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(alias))


def sum_double(df: DataFrame, keys: Sequence[str], col: str, alias: str = "sum") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("double")).alias(alias))


def min_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Extremes per key; strings compare by code point (UTF-8 byte) order."""
    return df.groupBy(*keys).agg(F.min(col).alias("min"), F.max(col).alias("max"))


def distinct_count(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | str, cap: int | None = None,
                   alias: str = "distinct") -> DataFrame:
    """Exact distinct count per key, saturating at ``cap + 1`` when a cap is given."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    per = df.select(*keys, *cols).dropna(subset=cols).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
    if cap is not None:
        per = per.withColumn(alias, F.least(F.col(alias), F.lit(cap + 1).cast("bigint")))
    return per


def value_histogram(df: DataFrame, keys: Sequence[str], col: str, weight: str | None = None) -> DataFrame:
    """(value, weighted count) per key."""
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    return df.groupBy(*keys, col).agg(w.alias("n"))


def histogram_report(freqs: DataFrame, keys: Sequence[str], freq: str = "n") -> DataFrame:
    """Statistics of frequencies per key.

    ``freqs`` holds one row per (key, distinct value) with its frequency.
    Returns distinct_values N, min_freq, median_freq (the element at
    zero-based index floor(N/2) of the ascending list), max_freq, mean_freq
    and std_freq (population).
    """
    keys = list(keys)
    stats = freqs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(freq).cast("bigint").alias("min_freq"),
        F.max(freq).cast("bigint").alias("max_freq"),
        F.avg(F.col(freq).cast("double")).alias("mean_freq"),
        F.stddev_pop(F.col(freq).cast("double")).alias("std_freq"),
    )
    fof = freqs.groupBy(*keys, freq).agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(freq).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = fof.withColumn("_cum", F.sum("_c").over(w))
    joined = cum.join(stats.select(*keys, "distinct_values"), keys) if keys else cum.crossJoin(
        stats.select("distinct_values"))
    med = joined.filter(F.col("_cum") > F.floor(F.col("distinct_values") / 2)).groupBy(*keys).agg(
        F.min(freq).cast("bigint").alias("median_freq"))
    out = stats.join(med, keys) if keys else stats.crossJoin(med)
    return out.select(*keys, "distinct_values", "min_freq", "median_freq", "max_freq", "mean_freq", "std_freq")


@dataclass
class AggSpec:
    """One named aggregate: ``kind`` is one of long_sum, long_min, long_max,
    string_min, string_max, distinct_count, value_counts; ``value`` the input expression."""
    agg_id: str
    kind: str
    value: Column


def aggregate_by_spec(df: DataFrame, key: str, specs: Sequence[AggSpec]) -> DataFrame:
    """Compute every aggregate of ``specs`` per key; one (key, agg_id, value text) row each.

    All kinds share one pass: each row gives an entry for each aggregate, and
    only those that tell values apart are grouped by value first.
    ``value_counts`` gives 'VALUE:count' entries sorted by value and joined by
    ','.  Aggregates with no non-null input give no row.
    """
    entry = F.explode(F.array(*[F.struct(F.lit(s.agg_id).alias("agg_id"), F.lit(s.kind).alias("kind"), s.value.cast("string").alias("v")) for s in specs]))
    entries = df.select(key, entry.alias("e")).select(key, "e.*").where("v is not null")
    apart = F.when(F.col("kind").isin("distinct_count", "value_counts"), F.col("v"))
    number = F.when(F.col("kind").startswith("long"), F.col("v").cast("bigint"))
    first = entries.groupBy(key, "agg_id", "kind", apart.alias("v")).agg(
        F.count("*").alias("n"), F.sum(number).alias("long_sum"), F.min(number).alias("long_min"), F.max(number).alias("long_max"), F.min("v").alias("string_min"), F.max("v").alias("string_max"))
    scalars = ["long_sum", "long_min", "long_max", "string_min", "string_max"]  # one row for each aggregate of these kinds already
    counted = F.when(F.col("kind") == "value_counts", F.struct("v", "n"))
    both = first.groupBy(key, "agg_id", "kind").agg(F.count("*").alias("distinct_count"), F.array_sort(F.collect_list(counted)).alias("pairs"), *(F.any_value(c).alias(c) for c in scalars))
    value = F.when(F.col("kind") == "value_counts", F.array_join(F.transform("pairs", lambda p: F.concat(p["v"], F.lit(":"), p["n"].cast("string"))), ","))
    for kind in [*scalars, "distinct_count"]:
        value = value.when(F.col("kind") == kind, F.col(kind).cast("string"))
    return both.select(key, "agg_id", value.alias("value"))


#: Kinds of totals that a printed record can name.
PRINTED_KINDS = ("LongValueSum", "LongValueMax", "LongValueMin", "DoubleValueSum", "StringValueMax", "StringValueMin", "UniqValueCount", "ValueHistogram")


def printed_records(lines: DataFrame) -> DataFrame:
    """``lines`` (value) of the form TYPE:ID, tab, VALUE -> line, type, id, value, number; type is null where a line cannot be used.

    TYPE ends at the first colon, in any case, and ID at the first tab.
    """
    line = F.col("value")
    kinds = F.create_map(*[F.lit(x) for k in PRINTED_KINDS for x in (k.lower(), k)])
    cut = lines.select(line.alias("line"), F.substring_index(line, ":", 1).alias("head"), F.instr(line, "\t").alias("tab"))
    cut = cut.select("line", F.try_element_at(kinds, F.lower("head")).alias("type"), F.expr("substring(line, length(head) + 2, tab - length(head) - 2)").alias("id"), F.expr("substring(line, tab + 1)").alias("value"), "tab")
    whole = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), F.col("value").try_cast("long")).cast("double")
    number = F.when(F.col("type").startswith("Long"), whole).when(F.col("type") == "DoubleValueSum", F.col("value").try_cast("double"))
    usable = (F.col("tab") > 0) & (F.col("number").isNotNull() | ~F.col("type").rlike("^(Long|Double)"))
    return cut.withColumn("number", number).select("line", F.when(usable, F.col("type")).alias("type"), "id", "value", "number")


def totals_by_named_kind(records: DataFrame) -> DataFrame:
    """``records`` (type, id, value), each naming how the values of its id combine -> type, id, value as text.

    All kinds share one pass over the records.  Only those that ask for
    different values are grouped by value first; of a histogram, no more than
    its distinct frequencies meet in one row.
    """
    by_value = F.when(F.col("type").isin("UniqValueCount", "ValueHistogram"), F.col("value"))
    is_long, is_text = F.col("type").startswith("Long"), F.col("type").startswith("String")
    number = F.when(is_long, F.col("value").try_cast("long"))
    text = F.when(is_text, F.col("value"))
    first = records.groupBy("type", "id", by_value.alias("single")).agg(
        F.count("*").alias("n"), F.sum(number.cast("decimal(20,0)")).alias("long_sum"), F.max(number).alias("long_max"), F.min(number).alias("long_min"),
        F.sum(F.when(F.col("type") == "DoubleValueSum", F.col("value").try_cast("double"))).alias("double_sum"), F.max(text).alias("text_max"), F.min(text).alias("text_min"),
    )
    rest = ["long_sum", "long_max", "long_min", "double_sum", "text_max", "text_min"]  # one row for each id of these kinds already
    frequency = F.when(F.col("type") == "ValueHistogram", F.col("n"))
    second = first.groupBy("type", "id", frequency.alias("f")).agg(F.count("*").alias("m"), *(F.any_value(c, True).alias(c) for c in rest))
    both = second.groupBy("type", "id").agg(
        F.sum("m").alias("m"), F.sum(F.col("f") * F.col("m")).alias("all"), F.array_sort(F.collect_list(F.when(F.col("f").isNotNull(), F.struct("f", "m")))).alias("p"), *(F.any_value(c, True).alias(c) for c in rest)
    )
    mean = F.col("all") / F.col("m")
    spread = F.sqrt(F.aggregate("p", F.lit(0.0), lambda s, p: s + p["m"] * (p["f"] - mean) * (p["f"] - mean)) / F.col("m"))
    # The value in the middle: frequencies are passed until more than half of all values lie behind.
    zero = F.struct(F.lit(0).cast("long").alias("passed"), F.lit(0).cast("long").alias("f"))
    middle = F.aggregate("p", zero, lambda s, p: F.when(s["passed"] > F.floor(F.col("m") / 2), s).otherwise(F.struct((s["passed"] + p["m"]).alias("passed"), p["f"].alias("f"))))["f"]
    histogram = F.concat_ws("\t", *(c.cast("string") for c in (F.col("m"), F.get("p", F.lit(0))["f"], middle, F.try_element_at("p", F.lit(-1))["f"], mean, spread)))
    results = dict(zip(PRINTED_KINDS, (F.col(c) for c in ("long_sum", "long_max", "long_min", "double_sum", "text_max", "text_min", "m"))))
    value = F.when(F.col("type") == "ValueHistogram", histogram)
    for kind, result in results.items():
        value = value.when(F.col("type") == kind, result.cast("string"))
    return both.select("type", "id", value.alias("value"))


def record_counts(df: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Rows per input file plus one total row whose file is null."""
    return df.rollup(file_col).agg(F.count(F.lit(1)).alias("n")).select(F.col(file_col).alias("file"), "n")
