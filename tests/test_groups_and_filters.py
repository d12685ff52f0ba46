"""Groups that pass as streams, and filters that merge."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storeline.operators import sketches, udfs
from storeline.plans import files


def test_a_group_larger_than_a_batch_is_one_stream(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 < 2, "big").when(F.col("id") % 2 == 0, F.concat(F.lit("g"), F.col("id") % 50)).alias("k"), (-F.col("id")).alias("v"))

    def summary(frames):
        sizes, order, key, last = [], True, None, None
        for f in frames:
            order &= f["v"].is_monotonic_increasing and (last is None or last <= f["v"].iloc[0])
            key, last = f["k"].iloc[0], f["v"].iloc[-1]
            sizes.append(len(f))
            if key == "g4":
                break  # the rest of this group is left unread
        return pd.DataFrame({"k": [key], "n": [sum(sizes)], "largest": [max(sizes)], "sorted": [order]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    got = {r.k: r for r in udfs.reduce_groups(rows, ["k"], summary, ["v"], "k string, n long, largest long, sorted boolean").collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {r.k: r.n for r in rows.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert set(got) == set(want) and None in want
    assert all(r.sorted and r.largest <= 1000 and (k == "g4" or r.n == want[k]) for k, r in got.items())


@pytest.mark.parametrize("every", [False, True])
def test_merged_filters_keep_all_members_and_few_others(spark, every):
    numbers = spark.range(6000).select((F.col("id") % 3).alias("day"), F.when(F.col("id") < 3000, F.floor(F.col("id") / 3)).otherwise(F.col("id")).cast("string").alias("key"))
    blocks = sketches.filter_blocks(4000, 0.01)
    merged = sketches.merged_filter(sketches.key_filters(numbers, "day", "key", blocks), "day", every)
    probes = spark.range(40_000).select(F.col("id").cast("string").alias("key"))
    passed = {int(r.key) for r in sketches.passing(probes, "key", merged, blocks).collect()}
    members = set(range(1000)) | (set() if every else set(range(3000, 6000)))
    assert members <= passed and len(passed - members) <= 0.015 * (40_000 - len(members))


def test_page_filters_of_a_period(spark, odd_root):
    passed = {mode: {r.referrer: r.member for r in files.merged_page_filters(spark, odd_root, "2026-02-01", "2026-02-03", mode).collect()} for mode in ("any", "all")}
    access = spark.read.parquet(f"{odd_root}/access_log.parquet").withColumn("day", F.timestamp_millis("time").cast("date"))
    period = access.where("day between '2026-02-01' and '2026-02-03'").select("url", "day").distinct().toPandas()
    days = period.groupby("url").day.nunique()
    probes = {r.referrer for r in access.select("referrer").distinct().collect()}
    assert {r for r, member in passed["any"].items() if member} == probes & set(days.index)
    assert {r for r, member in passed["all"].items() if member} == probes & set(days.index[days == period.day.nunique()])
    assert set(passed["all"]) <= set(passed["any"])
