"""Writes, groups and sorts whose tasks stay small however large the table is."""

from pyspark.sql import functions as F

from storeline.operators import generators, indexing
from storeline.sinks.files import NamedOutput, materialize, write_mirrored, write_named
from storeline.streaming import jobs


def test_a_table_of_few_folders_is_written_without_a_sort(spark, tmp_path):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(1000, numPartitions=1).withColumn("half", F.col("id") % 2)
    materialize(rows, str(tmp_path / "t"), partition_by=["half"], folders=2)
    stored = spark.read.parquet(str(tmp_path / "t")).where("half = 1")
    assert [r.id for r in stored.collect()] == list(range(1, 1000, 2))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_a_mirrored_folder_gets_few_files(spark, tmp_path):
    rows = spark.range(800, numPartitions=8).select("id", F.concat(F.lit("a/b"), F.col("id") % 4).alias("src"))
    write_mirrored(rows, str(tmp_path / "t"), "src", 2)
    assert len(list(tmp_path.glob("t/a/b*/*.parquet"))) == 4


def test_named_outputs_work_rows_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def parity(i):
        seen.add(1)
        return i % 2

    rows = spark.range(50).select("id", F.udf(parity, "long")("id").alias("odd"))
    outputs = [NamedOutput(name, F.col("odd") == i, "json") for i, name in enumerate(["even", "odd"])]
    assert write_named(rows, str(tmp_path), outputs) == {"even": 25, "odd": 25}
    assert seen.value == 50


def test_postings_are_grouped_without_a_shuffle_of_their_own(spark, capsys):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b")], "doc_id long, text string")
    postings = indexing.build_inverted_index(docs)
    assert sorted(map(tuple, postings.collect())) == [("a", 1, 2, [0, 2]), ("b", 1, 1, [1]), ("b", 2, 1, [0])]
    capsys.readouterr()
    indexing.build_inverted_index(docs).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_drawn_places_of_words_are_never_sent_to_every_task(spark, capsys):
    words = spark.createDataFrame([(i, f"w{i}") for i in range(1, 8)], "pos long, word string")
    places = spark.range(3).select("id", F.explode(F.expr("sequence(1L, 7L)")).alias("pos"))
    for size, join in (100, "BuildRight"), (1 << 40, "SortMergeJoin"):
        joined = generators.words_at(places, words, size)
        assert {(r.id, r.word) for r in joined.collect()} == {(i, f"w{p}") for i in range(3) for p in range(1, 8)}
        capsys.readouterr()
        joined.explain()
        assert join in capsys.readouterr().out


def test_a_stream_parses_each_line_once_for_each_output(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def reason(offset):
        seen.add(1)
        return "odd" if offset % 2 else None

    def parse(lines):
        parsed = lines.withColumn("reject_reason", F.udf(reason, "string")("byte_offset"))
        return parsed.withColumn("state", F.lit("CA")).withColumn("product", F.col("line"))

    monkeypatch.setattr(jobs.retail, "parse_transaction_lines", parse)
    spark.range(50).select(F.lit("f").alias("src_file"), F.col("id").alias("byte_offset"), F.lit("x").alias("line")).write.parquet(str(tmp_path / "t"))
    counts = jobs.state_product_counts_stream(spark, str(tmp_path / "t"), str(tmp_path / "out"))
    assert [tuple(r) for r in counts.collect()] == [("CA", "x", 25)]
    assert spark.read.parquet(str(tmp_path / "out/rejects")).count() == 25
    assert seen.value == 100
