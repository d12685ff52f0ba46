"""Operators on small rows built here, including odd ones, against brute force or known values."""

import datetime
import math

from pyspark.sql import functions as F
from storeline.operators import aggregates, fields, generators, indexing, ordering, retail, tasks


def _lines(spark, rows):
    return spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "src_file string, byte_offset bigint, line string")


def _java_utf8(s, start=0):
    h = start
    for b in s.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _java_utf16(s):
    h, b = 0, s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + (b[i] << 8 | b[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_clean_transactions_edge_cases(spark):
    # Made up for the test: one line for each shape that the parser accepts or rejects.
    rows = [
        "Till,storeCode_OR,51\tvida,toft,Wed Mar 04 09:15:42 EST 2026,12.25,bird seed",
        "Till,storeCode_OR,52\tnils,yoon,Sat Mar 07 18:40:05 EST 2026,3.99,rabbit hay\r",
        "Till,storeCode_ME,7\toda,kerr,Sun Mar 01 00:00:59 EST 2026,44,aquarium, 60 litres",
        "Till,storeCode_OR,53 vida,toft,Wed Mar 04 09:15:42 EST 2026,12.25,bird seed",
        "Till,storeCode_OR,54\tvida,toft,Wed Mar 04 09:15:42 EST 2026,12.25",
        "Till,storeCode_OR,55\tvida,toft,Wed Mar 04 09:15:42 EST 2026,free,bird seed",
        "Till,storeCode_OR,56\tvida,toft,Wed Feb 31 09:15:42 EST 2026,2,bird seed",
        "Till,storeCode_OR,n57\tvida,toft,Wed Mar 04 09:15:42 EST 2026,2,bird seed",
        "Till,storeCode_OR,58\tvida,toft,Wed Mar 04 09:15:42 QQQ 2026,2,bird seed",
        "Till,storeCode_OR,59\tvida,toft,Wed Mar 04 09:15:42 EST,2,bird seed",
        "",
        "Till,storeCode_OR,60\tvida,toft,Wed Mar 04 09:15:42 HST 2026,8.125,bird\tseed",
    ]
    got = {(r.state, r.txn_id): r for r in retail.clean_transactions(_lines(spark, rows)).collect()}
    assert sorted(got) == [("ME", 7), ("OR", 51), ("OR", 52), ("OR", 60)]
    assert got[("ME", 7)].product == "aquarium, 60 litres"
    assert got[("OR", 60)].product == "bird\tseed" and str(got[("OR", 60)].price) == "8.13"
    # 09:15:42 at UTC-5 is 14:15:42 UTC (the session zone is UTC).
    assert got[("OR", 51)].ts == datetime.datetime(2026, 3, 4, 14, 15, 42)
    assert got[("OR", 52)].product == "rabbit hay"
    rej = retail.rejected_transactions(_lines(spark, rows)).collect()
    assert sorted(r.byte_offset for r in rej) == [3, 4, 5, 6, 7, 8, 9, 10]


def test_state_product_counts(spark):
    # Made up for the test: three sales of two products in one state, one in another.
    sales = [("OR", "leash"), ("OR", "leash"), ("ME", "leash"), ("OR", "perch")]
    rows = [f"Till,storeCode_{s},{i}\turi,wald,Mon Apr 06 10:0{i}:00 PST 2026,{i}.5,{p}" for i, (s, p) in enumerate(sales)]
    got = {(r.state, r.product): r.n for r in retail.state_product_counts(retail.clean_transactions(_lines(spark, rows))).collect()}
    assert got == {("OR", "leash"): 2, ("OR", "perch"): 1, ("ME", "leash"): 1}


def test_field_selection(spark):
    got = fields.select_fields(_lines(spark, ["red;green;blue;grey"]), "3,1-2:0-", ";").first()
    assert (got.key, got.value) == ("grey;green;blue", "red;green;blue;grey")


def test_capped_distinct_count_and_text_extremes(spark):
    df = spark.createDataFrame([("k", w) for w in ["pear", "fig", "pear", "kiwi", "plum", "Apple"]], "k string, v string")
    assert aggregates.distinct_count(df, ["k"], "v", cap=3).first().distinct == 4
    assert aggregates.distinct_count(df, ["k"], "v").first().distinct == 5
    extremes = aggregates.min_max(df, ["k"], "v").first()
    assert (extremes["min"], extremes["max"]) == ("Apple", "plum")


def test_histogram_report_matches_definition(spark):
    freqs = [3, 1, 4, 1, 5, 9, 2, 6]
    df = spark.createDataFrame([("k", i, f) for i, f in enumerate(freqs)], "k string, v int, n long")
    r = aggregates.histogram_report(df, ["k"], "n").first()
    s = sorted(freqs)
    mean = sum(s) / len(s)
    assert r.median_freq == s[len(s) // 2] and r.min_freq == 1 and r.max_freq == 9
    assert math.isclose(r.std_freq, math.sqrt(sum((x - mean) ** 2 for x in s) / len(s)))


def test_sort_by_fields(spark):
    nines, tens = "9" * 35, "1" + "0" * 35
    df = _lines(spark, [f"b {tens} x9", f"a {nines} x10", "c -3.5 x2"])
    for spec, order in [("-k1,1", "abc"), ("-k2,2n", "cab"), ("-k2,2nr", "bac"), ("-k3.2,3n", "cba"), ("-k3,3", "acb")]:
        got = ordering.sort_by_fields(df, spec, " ").orderBy("rank").collect()
        assert "".join(r.line[0] for r in got) == order, spec

def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    got = ordering.global_positions(df, ["v"], partitions=7).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_nearest_key_modes(spark):
    keys = spark.createDataFrame([("b", 1), ("d", 2), ("f", 3)], "path string, size long")
    probes = spark.createDataFrame([("a",), ("b",), ("c",), ("g",)], "path string")
    after = {r.probe_path: r.match_path for r in ordering.nearest_key(keys, probes, "path", "after", 3).collect()}
    before = {r.probe_path: r.match_path for r in ordering.nearest_key(keys, probes, "path", "before", 3).collect()}
    exact = {r.probe_path: r.match_path for r in ordering.nearest_key(keys, probes, "path", "exact").collect()}
    assert after == {"a": "b", "b": "b", "c": "d", "g": None}
    assert before == {"a": None, "b": "b", "c": "b", "g": "f"}
    assert exact == {"a": None, "b": "b", "c": None, "g": None}


def test_validate_order_reports_within_and_across(spark):
    df = spark.createDataFrame([("f1", 0, "a"), ("f1", 1, "c"), ("f1", 2, "b"), ("f2", 0, "a"), ("f2", 1, "z")],
                               "src_file string, byte_offset long, line string")
    got = sorted((r.src_file, r.kind, r.prev_key, r.key) for r in ordering.validate_order(df).collect())
    assert got == [("f1", "within", "c", "b"), ("f2", "across", "b", "a")]


def test_sort_records_match_reference_stream(spark):
    def lcg():
        s = 0
        while True:
            s = (3141592621 * s + 663896637) % (1 << 32)
            yield s

    g = lcg()
    want = []
    for r in range(50):
        chars = []
        for _ in range(3):
            t = next(g) // 52
            chars += [chr(32 + (t // 95 ** d) % 95) for d in (3, 2, 1, 0)]
        want.append("".join(chars)[:10])
    got = [r.key for r in generators.generate_sort_records(spark, 50, 3).orderBy("row_id").collect()]
    assert got == want


def test_document_index_updates(spark):
    changes = spark.createDataFrame([
        (1, "s", "d1 i hello world"), (2, "s", "d1 ins hello again"), (3, "s", "d2 i other doc"),
        (4, "s", "d1 u replaced text"), (5, "s", "d2 del trailing"), (6, "s", "d1 i later insert"), (7, "s", "d3"),
    ], "seq long, src_file string, line string")
    parsed = indexing.parse_document_changes(changes)
    assert parsed.filter(~F.col("valid")).count() == 1
    post = indexing.update_index(parsed.filter("valid"), 4)
    assert sorted({(r.doc_id, r.seq) for r in post.collect()}) == [("d1", 4), ("d1", 6)]


def test_task_runtime_cdf_steps(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"a{i}", "j", f"t{i}", "MAP", "SUCCESS", base, base + dt.timedelta(milliseconds=10 * (i + 1)))
            for i in range(20)]
    df = spark.createDataFrame(rows, "attempt_id string, job_id string, task_id string, task_type string, status string, "
                                     "start_ts timestamp, finish_ts timestamp")
    got = {r.step: r.runtime_ms for r in tasks.task_runtime_cdf(df, steps=(5, 50, 99)).collect()}
    assert got == {0: 10, 5: 10, 50: 100, 99: 190, 100: 200}
