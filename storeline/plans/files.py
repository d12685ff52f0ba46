"""Jobs over the file-system listings ``fs_listing`` and the shop's ``access_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators import files, key_ranges, ordering, sketches
from storeline.session import read_table, run_dir
from storeline.sinks.files import write_key_value as _write_kv, write_sequence
from storeline.sources.sequence import read_sequence_modes

BLOOM_BITS = 1 << 22
BLOOM_HASHES = 4
COUNTERS = 1 << 20
COUNTER_HASHES = 4


def _listing(spark: SparkSession, root: str, side: str, files_only: bool = True) -> DataFrame:
    df = read_table(spark, root, "fs_listing").filter(F.col("listing") == side)
    return df.filter(~F.col("is_dir")) if files_only else df


def sequence_file_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Page requests written as binary key-value files (url, time) and read back as typed values, as text and as stored bytes."""
    out = out or run_dir(spark, "sequence_file_roundtrip")
    write_sequence(read_table(spark, root, "access_log"), out, "url", "time")
    return read_sequence_modes(spark, out, "url string, time bigint")


def file_size_distribution(spark: SparkSession, root: str, step: int = 2097152, max_size: int = 134217728,
                           out: str | None = None) -> DataFrame:
    """Buckets of file sizes; totals of files and replicated space are written as a one-line report."""
    out = out or run_dir(spark, "file_size_distribution")
    src = _listing(spark, root, "source")
    dist = files.file_size_distribution(src, step, max_size)
    dist.agg(F.sum("files").alias("total_files"), F.sum("replicated").alias("total_replicated")).write.json(out)
    return dist


def directory_usage(spark: SparkSession, root: str) -> DataFrame:
    """What each directory of either listing holds in its whole subtree."""
    return files.directory_usage(read_table(spark, root, "fs_listing"))


def manifest_diff(spark: SparkSession, root: str, skip_checksum: bool = False) -> DataFrame:
    return files.manifest_diff(_listing(spark, root, "source"), _listing(spark, root, "target"), skip_checksum)


def validate_same_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records whose counts differ between the two listings; totals of both sides are written as a report."""
    out = out or run_dir(spark, "validate_same_records")
    a = _listing(spark, root, "source", files_only=False)
    b = _listing(spark, root, "target", files_only=False)
    rec = files.listing_record()
    totals = [("source", *ordering.record_set_totals(a, rec).values()), ("target", *ordering.record_set_totals(b, rec).values())]
    spark.createDataFrame(totals, "side string, records bigint, bytes bigint, checksum decimal(38,0)").write.json(out)
    return ordering.validate_same_records(a, b, rec)


def sorted_table_lookup(spark: SparkSession, root: str, mode: str = "after", out: str | None = None) -> DataFrame:
    """Store source paths sorted in range partitions, then look up each target path."""
    out = out or run_dir(spark, "sorted_table_lookup")
    keys = _listing(spark, root, "source", files_only=False).select("path", "size").dropDuplicates(["path"])
    keys.repartitionByRange("path").sortWithinPartitions("path").write.parquet(out)
    table = spark.read.parquet(out)
    probes = _listing(spark, root, "target", files_only=False).select("path").distinct()
    res = ordering.nearest_key(table, probes, "path", mode)
    return res.select(F.col("probe_path"), F.col("match_path"), F.col("match_size"))


def bloom_prefilter(spark: SparkSession, root: str, m: int = BLOOM_BITS, k: int = BLOOM_HASHES) -> DataFrame:
    access = read_table(spark, root, "access_log")
    probe = access.filter(F.col("referrer").isNotNull()).select("referrer")
    return sketches.bloom_prefilter(access, "url", probe, "referrer", m, k)


def _requests_by_day(spark: SparkSession, root: str) -> DataFrame:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time") / 86_400_000).cast("int"))
    return read_table(spark, root, "access_log").select("url", "referrer", day.alias("day"))


def merged_page_filters(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None, mode: str = "any", error: float = 0.01, out: str | None = None) -> DataFrame:
    """Referrers that were requested as pages on any day of a period, or with ``mode`` 'all' on every day that has requests.

    Each day's filter is stored under ``out``; the period's are merged without
    reading its requests again.  ``member`` tells the few that pass by chance
    from the others.
    """
    out = out or run_dir(spark, "merged_page_filters")
    access = _requests_by_day(spark, root)
    blocks = sketches.filter_blocks(access.select("url").distinct().count(), error)
    sketches.key_filters(access, "day", "url", blocks).repartition("day").write.partitionBy("day").parquet(out)

    in_period = F.lit(True) if first_day is None else F.col("day") >= F.lit(first_day).cast("date")
    in_period &= F.lit(True) if last_day is None else F.col("day") <= F.lit(last_day).cast("date")
    stored = spark.read.schema("block long, " + ", ".join(f"{w} long" for w in sketches.WORDS) + ", day date").parquet(out).where(in_period)
    probes = access.select("referrer").where("referrer is not null").distinct()
    passed = sketches.passing(probes, "referrer", sketches.merged_filter(stored, "day", every=mode == "all"), blocks)

    requested = access.where(in_period).select("url", "day").distinct()
    days = requested.select("day").distinct().count() if mode == "all" else 1
    members = requested.groupBy(F.col("url").alias("referrer")).agg((F.count("*") >= days).alias("member"))
    return passed.join(members, "referrer", "left").select("referrer", F.coalesce("member", F.lit(False)).alias("member"))


def recent_page_days(spark: SparkSession, root: str, window: int = 7, error: float = 0.01, out: str | None = None) -> DataFrame:
    """For each day's referrers, on how many of the last ``window`` days they were requested as pages, up to 14.

    What each day adds to and deletes from a counting filter is stored under
    ``out``, so days can follow later without reading earlier requests again.
    """
    if not 1 <= window < sketches.COUNTER_MAX:
        raise ValueError(f"the window must have 1 to {sketches.COUNTER_MAX - 1} days")
    out = out or run_dir(spark, "recent_page_days")
    access = _requests_by_day(spark, root)
    daily = access.groupBy("day").agg(F.count_distinct("url").alias("urls")).withColumn("number", F.unix_date("day"))
    recent = Window.orderBy("number").rangeBetween(1 - window, 0)  # one row a day
    most = daily.select(F.sum("urls").over(recent).alias("n")).agg(F.max("n")).first()[0]
    m, k = sketches.counting_size(most or 1, error)
    sketches.counter_changes(access, "day", "url", window, m, k).repartition("day").write.partitionBy("day").parquet(out)
    changes = spark.read.schema("slot long, change long, day date").parquet(out)
    return sketches.dated_counts(changes, access, "day", "referrer", m, k)


def text_key_ranges(spark: SparkSession, root: str, column: str = "path", n: int = 8) -> DataFrame:
    """Ranges of a text column by which ``n`` tasks can read the file listings, and the rows in each."""
    return key_ranges.text_key_ranges(read_table(spark, root, "fs_listing"), column, n)


def compaction_plan(spark: SparkSession, root: str, size: int = 1 << 31) -> DataFrame:
    """How to merge each directory's files into a few of about ``size`` bytes."""
    return files.compaction_plan(read_table(spark, root, "fs_listing"), size)


def approx_key_counts(spark: SparkSession, root: str, m: int = COUNTERS, k: int = COUNTER_HASHES) -> DataFrame:
    access = read_table(spark, root, "access_log")
    probes = access.filter(F.col("referrer").isNotNull()).select("referrer")
    return sketches.approx_key_counts(access, "url", probes, "referrer", m, k)


def write_key_value(spark: SparkSession, root: str, sep: str = "\t", codec: str | None = None,
                    out: str | None = None) -> DataFrame:
    """url<sep>referrer lines written as text (optionally compressed) and read back."""
    out = out or run_dir(spark, "write_key_value")
    _write_kv(read_table(spark, root, "access_log"), out, "url", "referrer", sep, codec)
    return spark.read.text(out).select(F.col("value").alias("line"))


def page_views(spark: SparkSession, root: str, url: str | None = None, out_table: str = "pageview") -> DataFrame:
    """Views per URL with a totals check.

    With a JDBC URL (argument, or the session setting ``storeline.jdbc.url``)
    the access table is read from the database in parallel ranges of
    ``time`` and the page-view table written back there; otherwise the
    access table is read from ``root``.
    """
    from storeline.operators.aggregates import value_histogram
    from storeline.sinks.jdbc import write_jdbc
    from storeline.sources.jdbc import read_jdbc

    url = url or spark.conf.get("storeline.jdbc.url", None)
    if url:
        access = read_jdbc(spark, url, "access", "time")
    else:
        access = read_table(spark, root, "access_log")
    views = value_histogram(access, [], "url").withColumnRenamed("n", "pageview")
    if url:
        write_jdbc(views, url, out_table)
        views = read_jdbc(spark, url, out_table)
    total, viewed = access.count(), views.agg(F.sum("pageview")).first()[0] or 0
    if total != viewed:
        raise RuntimeError(f"page views sum to {viewed} but the access table has {total} rows")
    return views


# ---------------------------------------------------------------- reference SQL

FILE_SIZE_DISTRIBUTION_SQL = """
WITH f AS (
  SELECT CASE WHEN size <= 134217728 THEN ceil(size / 2097152) ELSE 65 END::BIGINT AS bucket, size, replication
  FROM fs_listing WHERE listing = 'source' AND NOT is_dir
)
SELECT bucket, (bucket * 2097152)::BIGINT AS upper_bytes, count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes,
       sum(size * replication)::BIGINT AS replicated
FROM f GROUP BY bucket
"""

MANIFEST_DIFF_SQL = """
WITH s AS (SELECT path, size, checksum FROM fs_listing WHERE listing = 'source' AND NOT is_dir),
t AS (SELECT path, size, checksum FROM fs_listing WHERE listing = 'target' AND NOT is_dir)
SELECT coalesce(s.path, t.path) AS path,
  CASE WHEN s.path IS NULL THEN 'delete' WHEN t.path IS NULL THEN 'copy'
       WHEN s.size = t.size AND (s.checksum IS NULL OR t.checksum IS NULL OR s.checksum = t.checksum) THEN 'skip'
       ELSE 'update' END AS action,
  s.size AS source_size, t.size AS target_size
FROM s FULL OUTER JOIN t ON s.path = t.path
"""

VALIDATE_SAME_RECORDS_SQL = """
WITH r AS (SELECT listing, path || chr(9) || size::VARCHAR || chr(9) || coalesce(checksum, '') AS record FROM fs_listing),
c AS (SELECT record, count(*) FILTER (WHERE listing = 'source')::BIGINT AS n_a,
             count(*) FILTER (WHERE listing = 'target')::BIGINT AS n_b FROM r GROUP BY record)
SELECT record, n_a, n_b FROM c WHERE n_a <> n_b
"""

SORTED_TABLE_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT path, size FROM fs_listing WHERE listing = 'source'),
p AS (SELECT DISTINCT path FROM fs_listing WHERE listing = 'target')
SELECT p.path AS probe_path, m.path AS match_path, m.size AS match_size
FROM p LEFT JOIN LATERAL (SELECT path, size FROM k WHERE k.path >= p.path ORDER BY k.path LIMIT 1) m ON TRUE
"""

WRITE_KEY_VALUE_SQL = """
SELECT CASE WHEN url IS NOT NULL AND referrer IS NOT NULL THEN url || chr(9) || referrer
            WHEN url IS NOT NULL THEN url ELSE referrer END AS line
FROM access_log WHERE url IS NOT NULL OR referrer IS NOT NULL
"""

PAGE_VIEWS_SQL = "SELECT url, count(*)::BIGINT AS pageview FROM access_log GROUP BY url"
