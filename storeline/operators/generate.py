"""Synthetic store transactions generated from the store catalog.

Every random draw is a hash of (seed, state, position), so the same seed
gives the same rows whatever the partitioning.  Rows come from
``spark.range`` over id blocks joined to the small per-state block ranges,
so no state is generated inside a single task.  Customer names run for
1 + max(0, trunc(10 g)) consecutive ids (g standard normal, Box-Muller from
two hashed uniforms).  Runs are drawn in blocks of ``BLOCK``; a small table of
block lengths places each block, so runs never end at a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators.retail import catalog_products

BLOCK = 4096
# The generator's own name lists (lower case, invented).
FIRST_NAMES = ["ada", "bo", "cyra", "dov", "ena", "fitz", "gale", "hal", "ines", "jory", "kai", "lev",
               "mara", "nils", "oda", "pim", "quin", "rhea", "sol", "tova", "uri", "vida", "wren", "yara"]
LAST_NAMES = ["moss", "ito", "park", "vale", "orr", "lund", "brandt", "kerr", "sato", "rowe", "haas", "nagy",
              "pike", "quist", "ruiz", "stone", "toft", "ueda", "voss", "wald", "yoon", "zell"]


def _u(seed: int, *parts: Column) -> Column:
    """Uniform double in [0, 1) from a 53-bit slice of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def store_quotas(catalog: DataFrame, n: int) -> DataFrame:
    """Rows per state: ceil(n x weight) in exact decimal arithmetic on the weight's text; weight 0 gives none."""
    w = F.col("weight").cast("string").cast("decimal(38,18)")
    q = F.ceil(F.lit(n).cast("decimal(38,0)") * w).cast("bigint")
    return catalog.select("state", q.alias("quota")).filter(F.col("quota") > 0)


def price_of(product: Column, base: Column) -> Column:
    """Base price adjusted by the first matching word: dog +0.50, cat -0.50, fish -0.25, else +0.10."""
    adj = (F.when(product.contains("dog"), 0.50).when(product.contains("cat"), -0.50)
           .when(product.contains("fish"), -0.25).otherwise(0.10))
    return (base.cast("decimal(12,2)") + adj.cast("decimal(12,2)")).cast("decimal(12,2)")


def generate_transactions(catalog: DataFrame, n: int, seed: int = 42, app: str = "Shop") -> DataFrame:
    """Transactions (state, txn_id, names, ts, price, product) and their raw ``line``."""
    spark = catalog.sparkSession
    quotas = store_quotas(catalog, n)
    blocks = quotas.withColumn("nb", F.ceil(F.col("quota") / BLOCK).cast("bigint"))
    w = Window.orderBy("state").rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.withColumn("b0", F.coalesce(F.sum("nb").over(w), F.lit(0)).cast("bigint"))
    total_blocks = ranges.agg(F.sum("nb")).first()[0] or 0
    ids = spark.range(0, total_blocks)
    sb = ids.join(F.broadcast(ranges), (ids.id >= ranges.b0) & (ids.id < ranges.b0 + ranges.nb)).select(
        "state", "quota", (F.col("id") - F.col("b0")).alias("block"))
    # A run has at least one id, so as many runs as ids are enough; lengths come from a hashed normal draw.
    k = F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))).alias("k")
    runs = sb.select("state", "quota", "block", k)
    u1 = F.greatest(_u(seed, F.col("state"), F.col("block"), F.col("k"), F.lit("g1")), F.lit(1e-300))
    u2 = _u(seed, F.col("state"), F.col("block"), F.col("k"), F.lit("g2"))
    g = F.sqrt(-2 * F.log(u1)) * F.cos(2 * 3.141592653589793 * u2)
    # 1 + max(0, trunc(10 g)): truncation and floor agree wherever the result is positive.
    runs = runs.withColumn("len", (1 + F.greatest(F.lit(0), F.floor(F.lit(10) * g))).cast("int"))
    wr = Window.partitionBy("state", "block").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.partitionBy("state").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.groupBy("state", "block").agg(F.sum("len").alias("total")).select(
        "state", "block", F.coalesce(F.sum("total").over(wb), F.lit(0)).alias("before"))
    runs = runs.withColumn("inside", F.coalesce(F.sum("len").over(wr), F.lit(0))).join(before, ["state", "block"]).withColumn(
        "start", (F.col("before") + F.col("inside")).cast("bigint")).filter(F.col("start") < F.col("quota"))
    fi = F.floor(_u(seed, F.col("state"), F.col("block"), F.col("k"), F.lit("first")) * len(FIRST_NAMES)).cast("int")
    li = F.floor(_u(seed, F.col("state"), F.col("block"), F.col("k"), F.lit("last")) * len(LAST_NAMES)).cast("int")
    runs = runs.withColumn("first_name", F.element_at(F.array(*[F.lit(x) for x in FIRST_NAMES]), fi + 1)).withColumn(
        "last_name", F.element_at(F.array(*[F.lit(x) for x in LAST_NAMES]), li + 1))
    end = F.least(F.col("start") + F.col("len"), F.col("quota")) - 1
    rows = runs.select("state", "quota", "block", "first_name", "last_name",
                       F.explode(F.sequence(F.col("start"), end)).alias("off"))
    rows = rows.withColumn("txn_id", F.col("off") + 1)
    prods = catalog_products(catalog).groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct("pos", "product", "base_price"))).alias("plist"))
    rows = rows.join(F.broadcast(prods), "state")
    pi = F.floor(_u(seed, F.col("state"), F.col("txn_id"), F.lit("product")) * F.size("plist")).cast("int")
    rows = rows.withColumn("_p", F.element_at("plist", pi + 1))
    ms = (F.xxhash64(F.lit(seed), F.col("state"), F.col("txn_id"), F.lit("time")).bitwiseAND(F.lit(0xFFFFFFFF))
          - F.lit(1 << 31))
    ts = F.timestamp_micros(ms * 1000)
    rows = rows.select("state", F.col("txn_id").cast("bigint"), "first_name", "last_name", ts.alias("ts"),
                       price_of(F.col("_p.product"), F.col("_p.base_price")).alias("price"),
                       F.col("_p.product").alias("product"))
    tz = spark.conf.get("spark.sql.session.timeZone")
    shown = F.to_utc_timestamp(F.col("ts"), tz)
    date = F.concat(F.date_format(shown, "EEE MMM dd HH:mm:ss"), F.lit(" UTC "), F.date_format(shown, "yyyy"))
    line = F.concat(F.lit(app), F.lit(",storeCode_"), F.col("state"), F.lit(","), F.col("txn_id").cast("string"),
                    F.lit("\t"), F.concat_ws(",", "first_name", "last_name"), F.lit(","), date, F.lit(","),
                    F.col("price").cast("string"), F.lit(","), F.col("product"))
    return rows.withColumn("line", line)
