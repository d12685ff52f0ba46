"""Cases that long values, several files, hidden letters or mirrored pairs once got wrong."""


from pyspark.sql import functions as F

from storeline.operators import generate, indexing, logs
from storeline.session import read_table
from storeline.streaming.jobs import state_product_counts_stream


def test_history_values_of_any_length(spark):
    long = "x" * 200_000
    rows = [f'Job A="{long}" B="say \\"hi\\"" A="last" .', 'Task T="open', ""]
    got = [r.attrs for r in logs.parse_history(spark.createDataFrame([(r,) for r in rows], "line string")).collect()]
    assert got[0] == {"B": 'say "hi"', "A": "last"} and not got[1] and not got[2]
    kept = logs.parse_history(spark.createDataFrame([(f'Job A="{long}" .',)], "line string")).first().attrs
    assert kept == {"A": long}


def test_index_terms_have_one_lower_case(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İz",)], "t string")
    assert df.select(indexing.index_terms(F.col("t")).alias("t")).first().t == ["οδοσ", "iz"]


def test_name_runs_cross_the_blocks_they_are_drawn_in(spark, root):
    catalog = read_table(spark, root, "store_catalog")
    rows = generate.generate_transactions(catalog, 60_000).select("state", "txn_id", "first_name", "last_name").collect()
    names = {(r.state, r.txn_id): (r.first_name, r.last_name) for r in rows}
    assert len(names) == len(rows) == generate.store_quotas(catalog, 60_000).agg(F.sum("quota")).first()[0]
    edges = [k for k in names if k[1] % 64 == 0 and (k[0], k[1] + 1) in names]
    same = sum(names[k] == names[k[0], k[1] + 1] for k in edges)
    assert same > 0.5 * len(edges)
    assert max(i for _, i in names) > generate.BLOCK


def test_stream_reads_a_table_of_several_files_once(spark, tmp_path):
    # Made up for the test: four deliveries of two sales each, the last one after a restart.
    def deliver(k):
        lines = [(f"f{k}", i, f"Till,storeCode_OR,{k}{i}\turi,wald,Mon Apr 06 10:00:00 PST 2026,2.5,item{i}") for i in (1, 2)]
        spark.createDataFrame(lines, "src_file string, byte_offset long, line string").coalesce(1).write.mode("append").parquet(table)

    table, out = str(tmp_path / "lines.parquet"), str(tmp_path / "out")
    for k in (1, 2, 3):
        deliver(k)
    assert {(r.product, r.n) for r in state_product_counts_stream(spark, table, out).collect()} == {("item1", 3), ("item2", 3)}
    deliver(4)
    assert {(r.product, r.n) for r in state_product_counts_stream(spark, table, out).collect()} == {("item1", 4), ("item2", 4)}
