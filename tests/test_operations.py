"""Jobs on directories, searches, external programs, line files, samples and daily sales, against plain Python."""

import datetime
import gzip
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException

from storeline.operators import fields, ordering, udfs
from storeline.operators.files import directory_usage
from storeline.operators.indexing import search_coverage
from storeline.plans import retail
from storeline.plans import udfs as programs
from storeline.session import read_table


def test_directory_usage_sums_whole_subtrees(spark, odd_root):
    listing = read_table(spark, odd_root, "fs_listing")
    want, below = defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for r in listing.collect():
        parts = [p for p in r.path.split("/") if p]
        above = ["/" + "/".join(parts[:k]) for k in range(len(parts) + r.is_dir)]
        for i, d in enumerate(above):
            below[r.listing, d] |= set(above[i:])
            if not r.is_dir:
                for k, n in enumerate((1, r.size, r.size * r.replication)):
                    want[r.listing, d][k] += n
    got = {(r.listing, r.path): (r.files, r.dirs, r.bytes, r.space) for r in directory_usage(listing).collect()}
    assert got == {d: (want[d][0], len(dirs), want[d][1], want[d][2]) for d, dirs in below.items()}


def test_search_coverage_counts_documents_with_every_term(spark):
    # Made up for the test: searches in several spellings, and an address that is no search.
    urls = ["http://s.test/search?q=Red+leash", "http://s.test/search?page=2&q=leash%20red%20RED", "http://s.test/search?q=leash", "https://s.test/search?q=50%+red",
            "http://s.test/search?q=perch#q=x", "http://s.test/search?q=", "http://s.test/search/?q=leash", "http://s.test/item?q=leash"]
    versions = [("a", 1, "a red, red leash"), ("a", 4, "Leash: red"), ("b", 2, "leash"), ("c", 3, "red 50")]
    got = search_coverage(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(versions, "doc_id string, seq long, text string"))
    assert {tuple(r) for r in got.collect()} == {("leash red", 2, 1), ("leash", 1, 2), ("50 red", 1, 1), ("perch", 1, 0)}


def test_external_programs_see_each_key_once(spark, odd_root):
    lines = [r.line for r in read_table(spark, odd_root, "txn_lines").select("line").collect()]
    keys = Counter(",".join(line.split(",")[:2]).partition("\t")[0] for line in lines)
    assert {r.key: int(r.value) for r in programs.external_map_reduce(spark, odd_root).collect()} == keys
    copied = programs.external_map_reduce(spark, odd_root, reduce_command="cat").collect()
    assert Counter(r.key for r in copied) == keys


@pytest.mark.parametrize("commands", [("exit 3", "cat"), ("cat", "cat > /dev/null; exit 3")])
def test_failing_program_fails_the_job(spark, commands):
    with pytest.raises(PythonException, match="exit code 3"):
        udfs.external_map_reduce(spark.createDataFrame([("a",)], "line string"), *commands).collect()


def test_every_nth_row_starts_anew_in_each_file(spark):
    rows = [(f, i, f"{f}{i}") for f in "abc" for i in range(23)]
    df = spark.createDataFrame(rows, "src_file string, byte_offset long, line string")
    assert sorted(tuple(r) for r in fields.sample_every_nth(df, 5).collect()) == [r for r in rows if r[1] % 5 == 0]


def test_total_sort_orders_rows_across_partitions(spark, tmp_path):
    rows = [(f"{i * 7919 % 500:03}",) for i in range(1000)]
    got = ordering.total_sort(spark.createDataFrame(rows, "line string"), "line", path=str(tmp_path / "sorted")).orderBy("partition", "pos").collect()
    assert [(r.line,) for r in got] == sorted(rows)
    assert len({r.partition for r in got}) > 1 and len({(r.partition, r.pos) for r in got}) == 1000


def test_daily_sales_do_not_depend_on_the_order_of_loads(spark, odd_root, tmp_path):
    whole = {tuple(r) for r in retail.daily_sales_load(spark, odd_root, out=str(tmp_path / "whole")).collect()}
    names = [r.src_file for r in read_table(spark, odd_root, "txn_lines").select("src_file").distinct().collect()]
    days = sorted({n.split("dt=")[1][:10] for n in names if "dt=" in n}, reverse=True)
    for some in (days[1::2], days[::2], days[:3]):
        again = retail.daily_sales_load(spark, odd_root, some, str(tmp_path / "parts"))
    assert {tuple(r) for r in again.collect()} == whole and whole


def test_late_sales_are_told_apart(spark, tmp_path):
    # Made up for the test: a sale late in the evening on the store's clock, delivered twice over, and one that came a day later.
    def line(k, price):
        return f"Till,storeCode_OR,{k}\turi,wald,Mon Apr 06 23:30:00 PST 2026,{price},perch"

    rows = [("x/dt=2026-04-07/p", 0, line(1, "2.50")), ("x/dt=2026-04-07/p", 0, line(1, "2.50")), ("x/dt=2026-04-08/p", 0, line(2, "4.00")), ("x/p", 0, line(3, "9.00"))]
    spark.createDataFrame(rows, "src_file string, byte_offset long, line string").write.parquet(str(tmp_path / "txn_lines.parquet"))
    (got,) = retail.daily_sales_load(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
    day = lambda d: datetime.date(2026, 4, d)
    assert (got.sale_date, got.state, got.n, str(got.revenue), got.first_delivery, got.last_delivery, str(got.late_revenue)) == (day(6), "OR", 2, "6.50", day(7), day(8), "4.00")
