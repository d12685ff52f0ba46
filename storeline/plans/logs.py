"""Log jobs over ``service_logs`` and ``job_history``.

Each job is ``(spark, root) -> DataFrame``; ``*_SQL`` constants state the
same results in DuckDB SQL where it can express them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import logs, traces
from storeline.operators.aggregates import record_counts as _record_counts
from storeline.session import read_table, run_dir
from storeline.sinks.files import NamedOutput, write_named as _write_named

GREP_PATTERN = r"blk_\d+"


def _service(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_logs")


def parse_service_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_service_logs(_service(spark, root).select("host", "src_file", "byte_offset", "line")).drop("line")


def parse_syslog(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    return logs.parse_syslog(_service(spark, root).select("src_file", "byte_offset", "line"), year).drop("line")


def parse_mixed_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_mixed_logs(_service(spark, root))


def anonymize_logs(spark: SparkSession, root: str, salt: str = "", suffix: str = "grid.test") -> DataFrame:
    return logs.anonymize_logs(_service(spark, root), salt, suffix)


def grep_logs(spark: SparkSession, root: str, pattern: str = GREP_PATTERN, sort_cols=(0,), sep: str = " ",
              out: str | None = None) -> DataFrame:
    """Matching lines with match counts, ordered by chosen fields, also written as sorted text."""
    out = out or run_dir(spark, "grep_logs")
    res = logs.grep_logs(_service(spark, root), pattern, sort_cols, sep)
    res.select(F.concat_ws("\t", F.col("n").cast("string"), "line").alias("value")).write.text(out)
    return res


def reorder_events(spark: SparkSession, root: str) -> DataFrame:
    return logs.reorder_events(logs.parse_mixed_logs(_service(spark, root), keep=["arrival_ts"]))


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return _record_counts(_service(spark, root), "src_file")


def write_named(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Errors as JSON lines, warnings as CSV with a header, invalid lines as text; empty outputs leave no file."""
    out = out or run_dir(spark, "write_named")
    parsed = logs.parse_service_logs(_service(spark, root).select("host", "src_file", "byte_offset", "line"))
    cols = ["host", "src_file", "byte_offset", "ts", "level", "source", "message"]
    outputs = [
        NamedOutput("errors", F.col("valid") & F.col("level").isin("ERROR", "FATAL"), "json", cols),
        NamedOutput("warnings", F.col("valid") & (F.col("level") == "WARN"), "csv", cols, {"header": "true"}),
        NamedOutput("invalid", ~F.col("valid"), "text", ["line"]),
    ]
    written = _write_named(parsed, out, outputs)
    readers = {
        "errors": lambda p: spark.read.json(p),
        "warnings": lambda p: spark.read.option("header", "true").csv(p),
        "invalid": lambda p: spark.read.text(p),
    }
    rows = [(name, readers[name](f"{out}/{name}").count()) for name in written]
    return spark.createDataFrame(rows, "name string, n bigint")


def parse_job_history(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_history(read_table(spark, root, "job_history")).drop("line")


def host_topology(spark: SparkSession, root: str) -> DataFrame:
    return logs.host_topology(logs.parse_history(read_table(spark, root, "job_history")))



def build_job_traces(spark: SparkSession, root: str) -> DataFrame:
    """One record per job of the history: who ran it, when, how it ended and what it took."""
    return traces.job_traces(parse_job_history(spark, root))


def slot_usage(spark: SparkSession, root: str) -> DataFrame:
    """Task slots held per hour, user, queue and task type."""
    return traces.slot_usage(traces.attempt_traces(parse_job_history(spark, root)))


# ---------------------------------------------------------------- reference SQL

RECORD_COUNTS_SQL = """
SELECT src_file AS file, count(*)::BIGINT AS n FROM service_logs GROUP BY src_file
UNION ALL SELECT NULL, count(*)::BIGINT FROM service_logs
"""

PARSE_SERVICE_LOGS_SQL = r"""
WITH m AS (
  SELECT host, src_file, byte_offset,
    regexp_extract(line, '(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}).{4}\s(\w*)\s\s*([\w+.?]+):\s+(.+)',
                   ['d', 't', 'lv', 'src', 'msg']) AS g,
    regexp_matches(line, '(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}).{4}\s(\w*)\s\s*([\w+.?]+):\s+(.+)') AS hit
  FROM service_logs
), t AS (
  SELECT *, CASE WHEN hit THEN try_cast(g.d || ' ' || g.t AS TIMESTAMP) END AS wall FROM m
)
SELECT host, src_file, byte_offset, timezone('UTC', wall) AS ts,
  CASE WHEN wall IS NOT NULL THEN g.lv END AS level,
  CASE WHEN wall IS NOT NULL THEN g.src END AS source,
  CASE WHEN wall IS NOT NULL THEN g.msg END AS message,
  wall IS NOT NULL AS valid
FROM t
"""
