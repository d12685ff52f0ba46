"""Cluster job reports over the task attempt table ``task_attempts``.

Each job is ``(spark, root) -> DataFrame``; the ``*_SQL`` constants give the
same results in DuckDB SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import tasks
from storeline.operators.aggregates import aggregate_by_spec as _by_spec
from storeline.session import read_table, run_dir


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_attempts")


def task_summary(spark: SparkSession, root: str) -> DataFrame:
    return tasks.task_summary(_attempts(spark, root))


def task_runtime_cdf(spark: SparkSession, root: str) -> DataFrame:
    return tasks.task_runtime_cdf(_attempts(spark, root))


def reduce_skew_impact(spark: SparkSession, root: str, share: float = 0.9) -> DataFrame:
    return tasks.reduce_skew_impact(_attempts(spark, root), share)


def map_spill_impact(spark: SparkSession, root: str, norm: float = 3.0) -> DataFrame:
    return tasks.map_spill_impact(_attempts(spark, root), norm)


def retry_impact(spark: SparkSession, root: str) -> DataFrame:
    return tasks.retry_impact(_attempts(spark, root))


def side_read_impact(spark: SparkSession, root: str, norm: float = 2.0) -> DataFrame:
    return tasks.side_read_impact(_attempts(spark, root), norm)


def diagnose_jobs(spark: SparkSession, root: str, rules: dict[str, tasks.Rule] | None = None, out: str | None = None) -> DataFrame:
    """Every job judged by the performance rules; one JSON report per job is written to ``out``."""
    out = out or run_dir(spark, "diagnose_jobs")
    judged = tasks.diagnose_jobs(_attempts(spark, root), rules)
    judged.groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct("rule", "impact", "severity", "failed"))).alias("rules")).write.json(out)
    reports = spark.read.schema("job_id string, rules array<struct<rule: string, impact: double, severity: double, failed: boolean>>").json(out)
    return reports.select("job_id", F.inline("rules"))


def slowest_tasks(spark: SparkSession, root: str) -> DataFrame:
    return tasks.slowest_tasks(_attempts(spark, root))


def failures_by_host(spark: SparkSession, root: str, status: str = "FAILED") -> DataFrame:
    return tasks.failures_by_host(_attempts(spark, root), status)


def job_record_totals(spark: SparkSession, root: str) -> DataFrame:
    return tasks.job_record_totals(_attempts(spark, root))


def job_time_extremes(spark: SparkSession, root: str) -> DataFrame:
    return tasks.job_time_extremes(_attempts(spark, root))


def secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    return tasks.secondary_sort(_attempts(spark, root))


def aggregate_by_spec(spark: SparkSession, root: str) -> DataFrame:
    return _by_spec(_attempts(spark, root), "job_id", tasks.job_aggregate_specs())


# ---------------------------------------------------------------- reference SQL

_UNIQUE = "(SELECT * FROM task_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1)"


def _ms(later: str, earlier: str) -> str:
    return f"floor((epoch_us({later}) - epoch_us({earlier})) / 1000)::BIGINT"


TASK_SUMMARY_SQL = f"""
SELECT job_id, task_type, count(*)::BIGINT AS attempts,
  count(*) FILTER (WHERE upper(status) = 'FAILED')::BIGINT AS failed,
  count(*) FILTER (WHERE upper(status) = 'KILLED')::BIGINT AS killed,
  min(start_ts) AS first_start, max(finish_ts) AS last_finish,
  avg(CASE WHEN task_type = 'REDUCE' AND upper(status) = 'SUCCESS' AND shuffle_end_ts IS NOT NULL
           AND sort_end_ts IS NOT NULL THEN (epoch_us(shuffle_end_ts) - epoch_us(start_ts)) / 1000 END)::DOUBLE AS shuffle_ms,
  avg(CASE WHEN task_type = 'REDUCE' AND upper(status) = 'SUCCESS' AND shuffle_end_ts IS NOT NULL
           AND sort_end_ts IS NOT NULL THEN (epoch_us(sort_end_ts) - epoch_us(shuffle_end_ts)) / 1000 END)::DOUBLE AS sort_ms
FROM {_UNIQUE} GROUP BY job_id, task_type
"""

REDUCE_SKEW_IMPACT_SQL = f"""
WITH r AS (
  SELECT job_id, coalesce(input_records, 0) AS rec FROM {_UNIQUE} WHERE task_type = 'REDUCE' AND upper(status) = 'SUCCESS'
), c AS (
  SELECT job_id, rec, sum(rec) OVER (PARTITION BY job_id ORDER BY rec DESC ROWS UNBOUNDED PRECEDING) AS cum,
         sum(rec) OVER (PARTITION BY job_id) AS total, count(*) OVER (PARTITION BY job_id) AS n FROM r
), g AS (
  SELECT job_id, max(n) AS reducers, max(total) AS total, count(*) FILTER (WHERE cum < 0.9 * total) AS below FROM c GROUP BY job_id
)
SELECT j.job_id, coalesce(g.reducers, 0)::BIGINT AS reducers,
  (CASE WHEN coalesce(g.reducers, 0) > 0 AND g.total > 0 THEN g.below + 1 ELSE 0 END)::BIGINT AS busy,
  CASE WHEN coalesce(g.reducers, 0) > 0 AND g.total > 0 THEN 1 - (g.below + 1) / g.reducers ELSE 0.0 END::DOUBLE AS impact
FROM (SELECT DISTINCT job_id FROM task_attempts) j LEFT JOIN g USING (job_id)
"""

MAP_SPILL_IMPACT_SQL = f"""
WITH m AS (
  SELECT job_id, sum(coalesce(local_bytes_written, 0))::BIGINT AS local_bytes,
         sum(coalesce(map_output_bytes, 0))::BIGINT AS map_output_bytes
  FROM {_UNIQUE} WHERE task_type = 'MAP' AND upper(status) = 'SUCCESS' GROUP BY job_id
), r AS (SELECT job_id, bool_or(task_type = 'REDUCE') AS has_reduce FROM task_attempts GROUP BY job_id)
SELECT job_id, local_bytes, map_output_bytes,
  CASE WHEN map_output_bytes = 0 THEN NULL
       ELSE least(1.0, CASE WHEN has_reduce THEN (local_bytes - map_output_bytes) / map_output_bytes
                            ELSE local_bytes / map_output_bytes END / 3.0) END::DOUBLE AS impact
FROM m JOIN r USING (job_id)
"""

RETRY_IMPACT_SQL = """
SELECT job_id,
  CASE WHEN count(DISTINCT task_id) FILTER (WHERE task_type = 'MAP') = 0 THEN NULL ELSE
    (count(DISTINCT attempt_id) FILTER (WHERE task_type = 'MAP') - count(DISTINCT task_id) FILTER (WHERE task_type = 'MAP'))
    / count(DISTINCT task_id) FILTER (WHERE task_type = 'MAP') END::DOUBLE AS map_impact,
  CASE WHEN count(DISTINCT task_id) FILTER (WHERE task_type = 'REDUCE') = 0 THEN NULL ELSE
    (count(DISTINCT attempt_id) FILTER (WHERE task_type = 'REDUCE') - count(DISTINCT task_id) FILTER (WHERE task_type = 'REDUCE'))
    / count(DISTINCT task_id) FILTER (WHERE task_type = 'REDUCE') END::DOUBLE AS reduce_impact
FROM task_attempts GROUP BY job_id
"""

SIDE_READ_IMPACT_SQL = f"""
WITH s AS (
  SELECT job_id, sum(coalesce(hdfs_bytes_read, 0)) AS b,
         sum(CASE WHEN task_type = 'MAP' THEN coalesce(input_bytes, 0) ELSE 0 END) AS i
  FROM {_UNIQUE} WHERE upper(status) = 'SUCCESS' GROUP BY job_id
)
SELECT j.job_id, coalesce(b, 0)::BIGINT AS bytes_read, coalesce(i, 0)::BIGINT AS input_bytes,
  CASE WHEN coalesce(b, 0) = 0 THEN 0.0 WHEN coalesce(i, 0) = 0 THEN 1.0 ELSE least(1.0, b / i / 2.0) END::DOUBLE AS impact
FROM (SELECT DISTINCT job_id FROM task_attempts) j LEFT JOIN s USING (job_id)
"""

FAILURES_BY_HOST_SQL = """
SELECT host, count(DISTINCT task_id)::BIGINT AS n, list_sort(list(DISTINCT task_id)) AS tasks
FROM task_attempts WHERE upper(status) = 'FAILED' AND host IS NOT NULL GROUP BY host
"""

JOB_RECORD_TOTALS_SQL = f"SELECT job_id, sum(input_records)::BIGINT AS records FROM {_UNIQUE} GROUP BY job_id"

JOB_TIME_EXTREMES_SQL = """
SELECT job_id, floor(epoch_us(min(start_ts)) / 1000)::BIGINT AS first_start_ms,
       floor(epoch_us(max(finish_ts)) / 1000)::BIGINT AS last_finish_ms
FROM task_attempts GROUP BY job_id
"""

SECONDARY_SORT_SQL = """
SELECT job_id, list(attempt_id ORDER BY start_ts, attempt_id) AS attempts,
       list(start_ts ORDER BY start_ts, attempt_id) AS starts
FROM task_attempts GROUP BY job_id
"""

AGGREGATE_BY_SPEC_SQL = """
WITH s AS (
  SELECT job_id,
    sum(input_records)::VARCHAR AS records,
    floor(epoch_us(min(start_ts)) / 1000)::BIGINT::VARCHAR AS first_start,
    floor(epoch_us(max(finish_ts)) / 1000)::BIGINT::VARCHAR AS last_finish,
    max(host) AS max_host, min(host) AS min_host,
    CASE WHEN count(host) > 0 THEN count(DISTINCT host)::VARCHAR END AS hosts
  FROM task_attempts GROUP BY job_id
), st AS (
  SELECT job_id, string_agg(status || ':' || n::VARCHAR, ',' ORDER BY status) AS status
  FROM (SELECT job_id, status, count(*) AS n FROM task_attempts WHERE status IS NOT NULL GROUP BY job_id, status)
  GROUP BY job_id
)
SELECT job_id, agg_id, value FROM (
  SELECT job_id, 'records' AS agg_id, records AS value FROM s UNION ALL
  SELECT job_id, 'first_start', first_start FROM s UNION ALL
  SELECT job_id, 'last_finish', last_finish FROM s UNION ALL
  SELECT job_id, 'max_host', max_host FROM s UNION ALL
  SELECT job_id, 'min_host', min_host FROM s UNION ALL
  SELECT job_id, 'hosts', hosts FROM s UNION ALL
  SELECT job_id, 'status', status FROM st
) WHERE value IS NOT NULL
"""
