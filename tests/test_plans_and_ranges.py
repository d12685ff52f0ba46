"""Key ranges, samplers, folder trees, counting filters, merge plans and job diagnoses against plain Python."""

import collections
import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.operators import files, key_ranges, retail, sketches, tasks
from storeline.plans import retail as retail_jobs
from storeline.sinks.files import read_mirrored, write_mirrored


@pytest.mark.parametrize("alphabet", ["ab", "a'é漢퟿😀", "0123456789abcdef"])
def test_text_ranges_hold_every_value_exactly_once(spark, alphabet):
    rnd = random.Random(4)
    texts = ["k/" + "".join(rnd.choice(alphabet) for _ in range(rnd.randrange(12))) for _ in range(300)] + [None, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    bounds = key_ranges.text_boundaries(min(filter(None, texts)), max(filter(None, texts)), 7)
    assert bounds == sorted(bounds)
    parts = [[r.t for r in rows.where(p).collect()] for p in key_ranges.text_predicates("t", bounds)]
    assert sorted(sum(parts, []), key=str) == sorted(texts, key=str)
    found = key_ranges.text_key_ranges(rows, "t", 7).collect()
    assert [r.rows for r in found] == [len(p) for p in parts]
    assert [r.lower for r in found] == [*bounds[:-1], None] and [r.upper for r in found] == [*bounds[1:], None]


def test_text_ranges_are_equal_steps():
    bounds = key_ranges.text_boundaries("file-a", "file-i", 8)
    assert all(abs(ord(b[5]) + (ord(b[6]) / 65536 if len(b) > 6 else 0) - ord("a") - i) <= 0.1 for i, b in enumerate(bounds))


@pytest.mark.parametrize("texts,ranges", [([], []), ([None], [(1, None, None, 1)]), (["x", "x"], [(1, "x", "x", 2)]), (["", None], [(1, "", "", 1), (2, None, None, 1)])])
def test_text_ranges_of_few_values(spark, texts, ranges):
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [tuple(r) for r in key_ranges.text_key_ranges(rows, "t", 4).collect()] == ranges


def test_samplers_take_their_share_of_each_file(spark):
    sizes = {"a": 700, "b": 250, "c": 50}
    rows = spark.createDataFrame([(f, i, f"{f}{i:04}") for f, n in sizes.items() for i in range(n)], "f string, o long, k string")
    found = collections.defaultdict(list)
    for r in key_ranges.sampled_keys(rows, "k", "f", "o", 100).collect():
        found[r.method].append(r.key)
    assert sorted(found["head"]) == [f"{f}{i:04}" for f in sizes for i in range(33)]
    for f, n in sizes.items():
        places = sorted(int(k[1:]) for k in found["interval"] if k[0] == f)
        assert abs(len(places) - n / 10) <= 1 and set(np.diff(places)) <= {10}
    assert abs(len(found["random"]) - 100) < 40


def test_sampler_ranges_count_all_rows(spark):
    keys = [f"{i % 97:02}" for i in range(500)]
    rows = spark.createDataFrame([("f", i, k) for i, k in enumerate(keys)], "f string, o long, k string")
    found = collections.defaultdict(list)
    for r in key_ranges.sampler_ranges(rows, "k", "f", "o", 4, 1000).orderBy("range").collect():
        found[r.method].append((r.lower, r.rows))
    cuts = [None, *(sorted(keys)[math.floor(i * 500 / 4 + 0.5)] for i in (1, 2, 3))]
    want = [(lo, sum((lo is None or k >= lo) and (hi is None or k < hi) for k in keys)) for lo, hi in zip(cuts, [*cuts[1:], None])]
    assert dict(found) == {m: want for m in key_ranges.SAMPLERS}  # a sample of all rows is the same by any method
    assert key_ranges.sampler_ranges(rows.limit(0), "k", "f", "o", 4, 10).count() == 0


def test_a_folder_tree_comes_back_as_it_was(spark, tmp_path):
    sources = ["in/a/b", "in/a", "a", "in//_tmp/.hidden", "x/100% sure/a+b*c?=d:é", "..", "", "y/in/a/b"]
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(sources * 2)], "src string, i long")
    out = str(tmp_path / "tree")
    write_mirrored(rows, out, "src", 2)
    assert os.path.isdir(f"{out}/in/a") and os.path.isdir(f"{out}/a/b")
    found = {(r.path, r.src, r.i) for r in read_mirrored(spark, out, rows.schema).collect()}
    assert found == {("/".join([p for p in s.split("/") if p][-2:]), s, i) for i, s in enumerate(sources * 2)}


def test_a_counting_filter_forgets_days_that_leave(spark):
    rnd, first = random.Random(5), dt.date(2026, 1, 30)
    seen = [(first + dt.timedelta(d), f"k{rnd.randrange(60)}") for d in range(30) if d not in range(8, 14) for _ in range(40)]
    asked = [(first + dt.timedelta(d), f"k{i}") for d in range(30) for i in range(0, 120, 2)]
    m, k = sketches.counting_size(5 * 60, 0.01)
    changes = sketches.counter_changes(spark.createDataFrame(seen, "day date, key string"), "day", "key", 5, m, k)
    found = {(r.day, r.key): r.days for r in sketches.dated_counts(changes, spark.createDataFrame(asked, "day date, key string"), "day", "key", m, k).collect()}
    days = collections.defaultdict(set)
    for day, key in seen:
        days[key].add(day)
    want = {(day, key): sum(dt.timedelta(0) <= day - d < dt.timedelta(5) for d in days[key]) for day, key in asked}
    assert set(found) == set(want) and all(found[p] >= want[p] for p in want)
    assert sum(found[p] > want[p] for p in want) <= 0.02 * len(want)


def test_merge_plan_follows_path_order(spark):
    rnd = random.Random(6)
    listing = [("source", f"{d}/f{i:03}", rnd.choice([0, 0, 3, 10, 40, 100, 101, 250]), False) for d in ("", "/a", "/a/b") for i in range(120)]
    listing += [("source", "top", 5, False), ("source", "/a/_x", 5, False), ("source", "/a/.x", 5, False), ("source", "/a/b", 0, True), ("target", "/a/f000", 7, False)]
    rnd.shuffle(listing)
    want, now = [], None
    for side, path, size, is_dir in sorted(listing, key=lambda r: (r[0], r[1].rpartition("/")[0], r[1])):
        folder, _, name = path.rpartition("/")
        if is_dir or name[0] in "_.":
            continue
        if now is None or now[:2] != [side, folder]:
            want.append(now := [side, folder, 0, 0, 0, path, path])
        elif now[4] > 0 and now[4] + size > 100:
            want.append(now := [side, folder, now[2] + 1, 0, 0, path, path])
        now[3], now[4], now[6] = now[3] + 1, now[4] + size, path
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # so that parts cross batches
    rows = spark.createDataFrame(listing, "listing string, path string, size long, is_dir boolean")
    found = [list(r) for r in files.compaction_plan(rows, 100).collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found) == sorted(want)


def test_rules_judge_jobs_by_the_reported_impacts(spark, odd_root):
    attempts = spark.read.parquet(f"{odd_root}/task_attempts.parquet")
    rules = {"map spill": tasks.Rule("low", 0.1), "side reads": tasks.Rule("medium", 0.9)}
    found = {(r.job_id, r.rule): (r.impact, r.severity, r.failed) for r in tasks.diagnose_jobs(attempts, rules).collect()}
    retries = tasks.retry_impact(attempts).collect()
    impacts = {(r.job_id, "map retries"): (r.map_impact, 0.99, 0.4) for r in retries} | {(r.job_id, "reduce retries"): (r.reduce_impact, 0.99, 0.4) for r in retries}
    for rule, job, weight, threshold in [("reduce skew", tasks.reduce_skew_impact, 0.99, 0.4), ("map spill", tasks.map_spill_impact, 0.33, 0.1), ("side reads", tasks.side_read_impact, 0.66, 0.9)]:
        impacts |= {(r.job_id, rule): (r.impact, weight, threshold) for r in job(attempts).collect()}
    assert found == {k: (i, i * w, i >= t) for k, (i, w, t) in impacts.items() if i is not None}


def test_gaps_in_transaction_numbers(spark):
    sales = [("Shop_A", 3, "f2"), ("shop_a", 3, "f1"), ("shop_A", 7, "f3"), ("shop_a", 8, "f4"), ("é", 1, "f1"), ("É", 9, "f1"), ("z", 2**63 - 1, "f1"), ("z", 2**63 - 3, "f0")]
    found = retail.missing_sales(spark.createDataFrame(sales, "store_code string, txn_id long, src_file string"))
    assert sorted(map(tuple, found.collect())) == [("shop_a", 4, 6, "f1", "f3"), ("z", 2**63 - 2, 2**63 - 2, "f0", "f1")]


def test_customer_pages_hold_purchases_and_recommendations(spark, odd_root):
    pages = retail_jobs.customer_pages(spark, odd_root).collect()
    txns = collections.defaultdict(list)
    for t in retail_jobs.cleaned(spark, odd_root).collect():
        txns[t.store_code, t.last_name, t.first_name].append((t.ts, t.txn_id, t.src_file, t.byte_offset, t["product"], t.price))
    recs = collections.defaultdict(list)
    for r in retail_jobs.recommend_products(spark, odd_root).orderBy("user_id", "rank").collect():
        recs[r.user_id].append((r.item_id, r["rank"]))
    assert len(pages) == len(txns)
    for p in pages:
        mine = sorted(txns[p.store_code, p.last_name, p.first_name])
        assert [tuple(x) for x in p.purchases] == [(t[0], t[1], t[4], t[5]) for t in mine]
        assert (p.n_purchases, p.total_spent) == (len(mine), sum(t[5] for t in mine))
        assert [(r.item_id, r["rank"]) for r in p.recommendations] == recs[p.user_id]
