"""Archives, url rules, mixing and nearest neighbours against plain Python."""

import hashlib
import random
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import mixing, nearest, urls, warc

MAGIC = "\r\n\r\nWARC/1.0\r\n"


def test_archives_give_back_all_pages(spark, tmp_path):
    # Made up for the test: payloads that are empty, equal, or look like archive records themselves.
    pages = [(1, None), (2, ""), (3, "a" * 1500), (4, "a" * 1500), (5, f"x{MAGIC}Content-Length: 3\r\n\r\nabc"), (6, MAGIC * 3), (7, "\r\n" * 9),
             (8, "é" * 2000 + f"{MAGIC}Content-Length: 5\r\n\r\nhello\r\n\r\n{MAGIC}" + "y" * 300_000), (9, f"{MAGIC}Content-Length: 999999\r\n\r\n"), (10, "a" * 999), (11, "a" * 999)]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([(i, "http://a\r\nb", h, "x") for i, h in pages], "page_id long, url string, html string, file string").coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, path).collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for i, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 4) if i == 3 else ("response", None)
        assert got.pop(i) == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert not got


def test_a_repeated_page_keeps_all_its_payloads(spark, tmp_path):
    pages = [(5, "a" * 2000), (5, "b" * 2000), (9, "a" * 2000)]
    warc.write_archives(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect())
    a, b = (hashlib.sha1(2000 * c).hexdigest() for c in (b"a", b"b"))
    assert got == sorted([(5, a, "revisit", 9), (5, b, "response", None), (9, a, "response", None)])


def test_rules_and_aliases(spark):
    # Made up for the test: a redirecting page, one with a canonical link, and addresses without a host.
    pages = [(1, "http://bad.com/de/x", ""), (2, "http://new.net/a", '<link rel="canonical" href="http://bad.com/de/x">'), (3, "http://www.new.net/a/?utm_source=z#top", None),
             (4, "http://free.net/b", '<meta http-equiv="refresh" content="0; url=http://ok.org/b">'), (5, "http://EXAMPLE.org/es/1", ""), (6, None, None), (7, "no host", ""), (8, "http://x.com", "")]
    rules = spark.createDataFrame(urls.RULES, "verdict string, rule_host string, rule_path string")
    sent = spark.createDataFrame([("http://old.net/c", "http://bad.com/de/x")], "from_url string, to_url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_pages(spark.createDataFrame(pages + [(9, "http://old.net/c", "")], "page_id long, url string, html string"), rules, sent).collect()}
    assert got == {
        1: ("bad.com", "/de/x", "com/de/", "block"), 2: ("new.net", "/a", None, "block"), 3: ("www.new.net", "/a/", None, "block"), 4: ("free.net", "/b", None, "allow"),
        5: ("example.org", "/es/1", "example.org/es/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("x.com", "", None, "allow"), 9: ("old.net", "/c", None, "block"),
    }


def test_links_relative_to_the_page(spark):
    bases = ["http://a.com", "http://a.com/", "http://a.com/x/y/z.html?q=1", "http://a.com/x/y/"]
    links = ["page.html", "index.php?to=http://b.org/c", "../up", "../../../../top.html", "./here/./a", "d/../e", "?p=2", "#part", "/root/../r", "//c.net/f", "https://d.net/g"]
    rows = spark.createDataFrame([(b, k, urljoin(b, k)) for b in bases for k in links], "url string, link string, want string")
    got = rows.select("url", "link", urls.canonical_address(urls.absolute(F.col("link"), F.col("url"))).alias("got"), urls.canonical_address(F.col("want")).alias("want")).collect()
    assert [r for r in got if r.got != r.want] == []
    none = spark.createDataFrame([("http://a.com/x", "mailto:me"), ("no host", "page.html"), (None, "page.html")], "url string, link string")
    assert none.where(urls.absolute(F.col("link"), F.col("url")).isNotNull()).count() == 0


def test_aliases_by_relative_links_share_a_verdict(spark):
    # Made up for the test: a page that names its canonical address, and one that sends readers on, both relative to their folder.
    pages = [(1, "http://a.net/de/x", ""), (2, "http://a.net/print/x", '<link rel="canonical" href="../de/x">'), (3, "http://a.net/b/old", '<meta http-equiv="refresh" content="0; url=new.php">'), (4, "http://a.net/b/new.php", "")]
    rules = spark.createDataFrame([("block", "a.net", "/de/x"), ("block", "a.net", "/b/new")], "verdict string, rule_host string, rule_path string")
    got = urls.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys([1, 2, 3, 4], "block")


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rnd = random.Random(1)
    groups = {g: ([rnd.choice([0, 1, 5, 70, 900]) * rnd.random() for _ in range(8)], seats) for g, seats in enumerate([0, 1, 7, 100, 999])}
    rows = [(g, p, w, s) for g, (weights, s) in groups.items() for p, w in enumerate(weights)]
    got = {(r.g, r.p): r.quota for r in mixing.apportion(spark.createDataFrame(rows, "g int, p int, w double, s int"), ["g"], F.col("p"), F.col("w"), F.col("s")).collect()}
    for g, (weights, seats) in groups.items():
        won = [0] * len(weights)
        for _ in range(seats):
            won[max(range(len(won)), key=lambda p: (weights[p] / (2 * won[p] + 1), -p))] += 1
        assert [got[g, p] for p in range(len(won))] == won


def test_the_mix_meets_its_targets(spark, odd_documents):
    assert [r.taken for r in mixing.mixture(odd_documents.where("doc_id < 3")).collect()] == [0, 0, 0]
    assert mixing.mixture(odd_documents.limit(0)).count() == 0
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"), F.repeat(F.lit(" a b"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = mixing.mixture(docs).collect()
    assert rows == mixing.mixture(docs.repartition(7)).orderBy("doc_id").collect() or sorted(rows) == sorted(mixing.mixture(docs.repartition(7)).collect())
    for s in range(4):
        own = [r for r in rows if r.doc_id % 4 == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK and all(0 <= r.taken <= 2 * r.size for r in own)
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = {}
    for r in mixing.mixed_documents(docs, F.col("doc_id")).collect():
        assert texts[r.doc_id].startswith(r.text)
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(r.text.split())
    assert taken == {r.doc_id: r.taken for r in rows if r.taken}


def test_targets_above_a_source_go_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 290)], "source string, source_size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == pytest.approx({"a": 20, "b": 200, None: 380})


def test_nearest_neighbours_are_exact(spark):
    # Made up for the test: vectors with ties and repeats, and some that take no part.
    x = np.random.default_rng(2).integers(-3, 4, (500, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [0.0] * 6), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors.where("vec_id % 100 = 0 or vec_id = 904"), vectors, 5).collect()
    usable = [i for i in range(500) if x[i].any()]
    want = [(q, k + 1, i, d) for q in usable if q % 100 == 0 for k, (d, i) in enumerate(sorted((float(np.sqrt(((x[i] - x[q]) ** 2).sum())), i) for i in usable if i != q)[:5])]
    assert sorted(map(tuple, got)) == want
