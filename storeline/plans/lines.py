"""Line-level jobs over the raw sales lines ``txn_lines``: key/value views,
field selection, filters, samples, shards, sorts, order checks and the sort
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import fields, generators, key_ranges, ordering
from storeline.session import cut_lineage, read_table, run_dir
from storeline.sinks.files import write_sequence

FIELD_SPEC = "6,5,1-3:0-"
KEY_PATTERN = r"Shop,storeCode_CA,\d+"
SORT_SPEC = "-k2,2 -k3n"
#: Random bytes that one writer makes.
WRITER_BYTES = 1 << 24


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")


def swap_key_value(spark: SparkSession, root: str) -> DataFrame:
    return fields.swap_key_value(_lines(spark, root))


def read_key_value(spark: SparkSession, root: str, sep: str = "\t") -> DataFrame:
    return fields.read_key_value(_lines(spark, root), sep)


def field_selection(spark: SparkSession, root: str, spec: str = FIELD_SPEC, sep: str = ",") -> DataFrame:
    return fields.select_fields(_lines(spark, root), spec, sep)


def filter_key_regex(spark: SparkSession, root: str, pattern: str = KEY_PATTERN) -> DataFrame:
    return fields.filter_key_regex(_lines(spark, root), pattern)


def sample_every_nth(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return fields.sample_every_nth(_lines(spark, root), n)


def sample_by_md5(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    return fields.sample_by_md5(_lines(spark, root), n)


def sample_keys(spark: SparkSession, root: str, p: float = 0.01, cap: int = 1000, seed: int = 11) -> DataFrame:
    return fields.sample_keys(_lines(spark, root), p, cap, seed)


def compare_key_samplers(spark: SparkSession, root: str, n: int = 10, size: int = 10_000, seed: int = 17) -> DataFrame:
    """Rows in each of ``n`` sort ranges, planned from a head, an interval and a random sample of the lines."""
    return key_ranges.sampler_ranges(_lines(spark, root), "line", "src_file", "byte_offset", n, size, seed)


def shard_by_key(spark: SparkSession, root: str, n: int = 8, mode: str = "whole", out: str | None = None) -> DataFrame:
    """Shard per line, written as one folder per shard."""
    out = out or run_dir(spark, "shard_by_key")
    lines = _lines(spark, root)
    sharded = cut_lineage(fields.shard_by_key(lines, n, mode, keep=("src_file", "byte_offset", "line")))
    sharded.write.partitionBy("shard").parquet(out)
    return sharded.select("src_file", "byte_offset", "shard")


def total_sort(spark: SparkSession, root: str, n: int | None = None, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "total_sort")
    res = ordering.total_sort(_lines(spark, root), "line", n, out)
    return res.select("partition", "pos", "src_file", "byte_offset", "line")


def sort_within_shards(spark: SparkSession, root: str, n: int | None = None, out: str | None = None) -> DataFrame:
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = out or run_dir(spark, "sort_within_shards")
    k, v = fields.split_first(F.col("line"), "\t")
    kv = _lines(spark, root).select(k.alias("key"), v.alias("value"))
    kv = kv.withColumn("shard", ordering.shard_hash(F.col("key"), n))
    return ordering.sort_within_shards(kv, "shard", "key", n, out).select("shard", "pos", "key", "value")


def validate_order(spark: SparkSession, root: str) -> DataFrame:
    return ordering.validate_order(_lines(spark, root))


def sort_by_fields(spark: SparkSession, root: str, spec: str = SORT_SPEC, sep: str = ",") -> DataFrame:
    return ordering.sort_by_fields(_lines(spark, root), spec, sep).select("rank", "src_file", "byte_offset", "line")


def range_boundaries(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    return ordering.range_boundaries(_lines(spark, root), "line", n)


def generate_sort_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One sort record per txn_lines row, written as a folder of files."""
    out = out or run_dir(spark, "generate_sort_records")
    n = read_table(spark, root, "txn_lines").count()
    generators.generate_sort_records(spark, n).write.parquet(out)
    return spark.read.parquet(out)


def sort_benchmark(spark: SparkSession, root: str, partitions: int | None = None, out: str | None = None) -> DataFrame:
    """Generate, sort into range partitions and validate; one report row."""
    out = out or run_dir(spark, "sort_benchmark")
    n = read_table(spark, root, "txn_lines").count()
    generators.generate_sort_records(spark, n).write.parquet(f"{out}/generated")
    gen = spark.read.parquet(f"{out}/generated")
    before = generators.wrapped_checksum(gen, "key", "value")
    ordering.total_sort(gen, "key", partitions, f"{out}/sorted")
    inv = _inversions(spark, f"{out}/sorted")
    after = generators.wrapped_checksum(spark.read.parquet(f"{out}/sorted"), "key", "value")
    ext = spark.read.parquet(f"{out}/sorted").agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    report = [(int(ext["n"]), int(inv), ext["lo"], ext["hi"], after if after == before else None)]
    res = spark.createDataFrame(report, "records bigint, inversions bigint, first_key string, last_key string, checksum bigint")
    res.write.json(f"{out}/report")
    return res


def _inversions(spark: SparkSession, path: str) -> int:
    """Out-of-order places in the sorted files read in file order, then row order within each file.

    Partition files are named part-NNNNN in partition order, so file name
    order is the order of the concatenated output.
    """
    df = spark.read.parquet(path).withColumn("_file", F.input_file_name()).withColumn(
        "_r", F.monotonically_increasing_id())
    return ordering.validate_order(df, "_file", "_r", "key").count()


def generate_bytes(spark: SparkSession, root: str, writers: int | None = None, seed: int = 5, out: str | None = None) -> DataFrame:
    """Random binary records whose total size matches the raw sales lines, written as binary key-value files, one per writer."""
    out = out or run_dir(spark, "generate_bytes")
    total = read_table(spark, root, "txn_lines").agg(F.sum(F.octet_length("line"))).first()[0] or 0
    records = generators.generate_bytes(spark, int(total), writers or max(1, total // WRITER_BYTES), seed)
    write_sequence(records, out, "key", "value")
    return records


# ---------------------------------------------------------------- reference SQL

SWAP_KEY_VALUE_SQL = r"""
SELECT src_file, byte_offset,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS key,
  CASE WHEN strpos(line, chr(9)) > 0 THEN left(line, strpos(line, chr(9)) - 1) ELSE line END AS value
FROM txn_lines
"""

READ_KEY_VALUE_SQL = r"""
SELECT src_file, byte_offset,
  CASE WHEN strpos(line, chr(9)) > 0 THEN left(line, strpos(line, chr(9)) - 1) ELSE line END AS key,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM txn_lines
"""

FILTER_KEY_REGEX_SQL = r"""
SELECT src_file, byte_offset, line FROM txn_lines
WHERE regexp_full_match(CASE WHEN strpos(line, chr(9)) > 0 THEN left(line, strpos(line, chr(9)) - 1) ELSE line END,
                        'Shop,storeCode_CA,\d+')
"""

SAMPLE_EVERY_NTH_SQL = """
SELECT src_file, byte_offset, line FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY byte_offset) AS rn FROM txn_lines)
WHERE (rn - 1) % 10 = 0
"""

FIELD_SELECTION_SQL = """
WITH f AS (SELECT src_file, byte_offset, string_split(line, ',') AS p FROM txn_lines)
SELECT src_file, byte_offset,
  concat_ws(',', coalesce(p[7], ''), coalesce(p[6], ''), coalesce(p[2], ''), coalesce(p[3], ''), coalesce(p[4], '')) AS key,
  array_to_string(p, ',') AS value
FROM f
"""


def read_line_batches(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Per file, distinct lines in offset order cut into batches of ``n``."""
    from storeline.sources.text import line_batches

    return line_batches(_lines(spark, root), n)
