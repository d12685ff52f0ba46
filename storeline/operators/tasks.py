"""Analytics over task attempt metrics of a batch cluster.

Input rows are attempts (attempt_id, job_id, task_id, task_type, status,
host, timestamps and counters).  Durations are whole milliseconds, the floor
of the microsecond difference.  Every per-job report is a grouped
aggregate; the few that need an order inside a group (skew, slowest tasks)
rank only the reduce attempts of one job or keep a bounded top-k.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.timeparse import epoch_millis, millis_between

CDF_STEPS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """Each attempt once: rows sharing an attempt_id are copies of one attempt."""
    return attempts.dropDuplicates(["attempt_id"])


def _status_is(value: str) -> Column:
    return F.upper(F.col("status")) == F.lit(value)


def task_summary(attempts: DataFrame) -> DataFrame:
    """Per (job, task type): attempts, failures, kills, first start, last finish, mean shuffle and sort ms."""
    a = unique_attempts(attempts)
    ok_reduce = ((F.col("task_type") == "REDUCE") & _status_is("SUCCESS")
                 & F.col("shuffle_end_ts").isNotNull() & F.col("sort_end_ts").isNotNull())
    shuffle = F.when(ok_reduce, F.unix_micros("shuffle_end_ts") - F.unix_micros("start_ts")) / 1000
    sort = F.when(ok_reduce, F.unix_micros("sort_end_ts") - F.unix_micros("shuffle_end_ts")) / 1000
    return a.groupBy("job_id", "task_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_status_is("FAILED")).alias("failed"),
        F.count_if(_status_is("KILLED")).alias("killed"),
        F.min("start_ts").alias("first_start"),
        F.max("finish_ts").alias("last_finish"),
        F.avg(shuffle).alias("shuffle_ms"),
        F.avg(sort).alias("sort_ms"),
    )


def value_at_ranks(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame, buckets: int = 64) -> DataFrame:
    """For each (keys, target rank r >= 1), the smallest value v with at least r values <= v.

    ``values`` holds (keys, value, c): distinct values with their counts.
    Values are first cut into ``buckets`` ranges per key by approximate
    quantiles; cumulative counts are taken over the small bucket table, and
    only the bucket holding a target rank is ordered value by value, so no
    task sees more than about 1/buckets of a key's distinct values.
    """
    keys = list(keys)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("_b"))
    vb = values.join(bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_b", lambda b: b < F.col(value)))).drop("_b")
    per_bucket = vb.groupBy(*keys, "_bucket").agg(F.sum("c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_hi", F.sum("_bc").over(wb)).withColumn("_lo", F.col("_hi") - F.col("_bc"))
    hit = targets.join(per_bucket, keys).filter((F.col("r") > F.col("_lo")) & (F.col("r") <= F.col("_hi"))).select(
        *keys, "r", "_bucket", "_lo")
    wanted = vb.join(hit.select(*keys, "_bucket").distinct(), [*keys, "_bucket"], "left_semi")
    wv = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = wanted.withColumn("_cum", F.sum("c").over(wv))
    return hit.join(cum, [*keys, "_bucket"]).filter(F.col("_lo") + F.col("_cum") >= F.col("r")).groupBy(*keys, "r").agg(
        F.min(value).alias(value))


def task_runtime_cdf(attempts: DataFrame, steps: Sequence[int] = CDF_STEPS, scale: int = 100) -> DataFrame:
    """Discrete run-time distribution per task type of successful attempts."""
    a = unique_attempts(attempts).filter(_status_is("SUCCESS") & F.col("start_ts").isNotNull() & F.col("finish_ts").isNotNull())
    rt = a.select("task_type", millis_between(F.col("finish_ts"), F.col("start_ts")).alias("runtime_ms"))
    counts = rt.groupBy("task_type", "runtime_ms").agg(F.count(F.lit(1)).alias("c"))
    n = counts.groupBy("task_type").agg(F.sum("c").alias("n"), F.min("runtime_ms").alias("lo"), F.max("runtime_ms").alias("hi"))
    step_df = counts.sparkSession.createDataFrame([(int(s),) for s in steps], "step int")
    targets = n.crossJoin(F.broadcast(step_df)).withColumn("r", F.floor(F.col("step") * F.col("n") / scale).cast("bigint"))
    found = value_at_ranks(counts, ["task_type"], "runtime_ms", targets.filter("r >= 1").select("task_type", "r").distinct())
    mid = targets.join(found, ["task_type", "r"], "left").select(
        "task_type", "step", F.when(F.col("r") < 1, F.col("lo")).otherwise(F.col("runtime_ms")).alias("runtime_ms"), "n")
    ends = n.select("task_type", F.lit(0).alias("step"), F.col("lo").alias("runtime_ms"), "n").unionByName(
        n.select("task_type", F.lit(scale).alias("step"), F.col("hi").alias("runtime_ms"), "n"))
    return ends.unionByName(mid.filter((F.col("step") != 0) & (F.col("step") != scale))).select(
        "task_type", F.col("step").cast("int").alias("step"), F.col("runtime_ms").cast("bigint").alias("runtime_ms"),
        F.col("n").cast("bigint").alias("n"))


def reduce_skew_impact(attempts: DataFrame, share: float = 0.9) -> DataFrame:
    """Per job: 1 - busy/R, busy the fewest reducers whose records reach ``share`` of the total."""
    jobs = attempts.select("job_id").distinct()
    r = unique_attempts(attempts).filter((F.col("task_type") == "REDUCE") & _status_is("SUCCESS")).select(
        "job_id", F.coalesce(F.col("input_records"), F.lit(0)).alias("rec"))
    tot = r.groupBy("job_id").agg(F.count(F.lit(1)).alias("reducers"), F.sum("rec").alias("total"))
    w = Window.partitionBy("job_id").orderBy(F.col("rec").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = r.withColumn("_cum", F.sum("rec").over(w)).join(tot, "job_id")
    below = cum.groupBy("job_id").agg(F.count_if(F.col("_cum") < F.lit(share) * F.col("total")).alias("_below"))
    out = jobs.join(tot, "job_id", "left").join(below, "job_id", "left")
    reducers = F.coalesce(F.col("reducers"), F.lit(0)).cast("bigint")
    live = (reducers > 0) & (F.col("total") > 0)
    busy = F.when(live, F.col("_below") + 1).otherwise(F.lit(0)).cast("bigint")
    return out.select("job_id", reducers.alias("reducers"), busy.alias("busy"),
                      F.when(live, 1 - busy / reducers).otherwise(F.lit(0.0)).alias("impact"))


def map_spill_impact(attempts: DataFrame, norm: float = 3.0) -> DataFrame:
    """Per job: local bytes written beyond map output, relative to map output, scaled by ``norm`` and capped at 1."""
    has_reduce = attempts.groupBy("job_id").agg(F.max((F.col("task_type") == "REDUCE").cast("int")).alias("_r"))
    maps = unique_attempts(attempts).filter((F.col("task_type") == "MAP") & _status_is("SUCCESS")).groupBy("job_id").agg(
        F.sum(F.coalesce(F.col("local_bytes_written"), F.lit(0))).alias("local_bytes"),
        F.sum(F.coalesce(F.col("map_output_bytes"), F.lit(0))).alias("map_output_bytes"),
    )
    j = maps.join(has_reduce, "job_id")
    L, M = F.col("local_bytes"), F.col("map_output_bytes")
    raw = F.when(F.col("_r") == 1, (L - M) / M).otherwise(L / M) / F.lit(norm)
    return j.select("job_id", "local_bytes", "map_output_bytes",
                    F.when(M == 0, F.lit(None).cast("double")).otherwise(F.least(raw, F.lit(1.0))).alias("impact"))


def retry_impact(attempts: DataFrame) -> DataFrame:
    """Per job: extra attempts beyond one per task, relative to tasks, for maps and reduces."""
    each_task = attempts.select("job_id", "task_type", "task_id", "attempt_id").distinct().groupBy("job_id", "task_type", "task_id").agg(F.count("*").alias("launched"))

    def impact(kind: str) -> Column:
        launched, tasks = F.sum(F.when(F.col("task_type") == kind, F.col("launched"))), F.count_if(F.col("task_type") == kind)
        return F.when(tasks > 0, (launched - tasks) / tasks)

    return each_task.groupBy("job_id").agg(impact("MAP").alias("map_impact"), impact("REDUCE").alias("reduce_impact"))


def side_read_impact(attempts: DataFrame, norm: float = 2.0) -> DataFrame:
    """Per job: bytes read from shared storage relative to declared map input, scaled by ``norm``, capped at 1."""
    jobs = attempts.select("job_id").distinct()
    ok = unique_attempts(attempts).filter(_status_is("SUCCESS")).groupBy("job_id").agg(
        F.sum(F.coalesce(F.col("hdfs_bytes_read"), F.lit(0))).alias("bytes_read"),
        F.sum(F.when(F.col("task_type") == "MAP", F.coalesce(F.col("input_bytes"), F.lit(0))).otherwise(0)).alias("input_bytes"),
    )
    j = jobs.join(ok, "job_id", "left")
    B = F.coalesce(F.col("bytes_read"), F.lit(0)).cast("bigint")
    I = F.coalesce(F.col("input_bytes"), F.lit(0)).cast("bigint")
    impact = F.when(B == 0, F.lit(0.0)).when(I == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), B / I / F.lit(norm)))
    return j.select("job_id", B.alias("bytes_read"), I.alias("input_bytes"), impact.alias("impact"))


@dataclass(frozen=True)
class Rule:
    """How much a rule weighs, and the impact from which a job fails it."""
    importance: str = "high"
    threshold: float = 0.4


WEIGHTS = {"high": 0.99, "medium": 0.66, "low": 0.33}
RULES = ["reduce skew", "map spill", "map retries", "reduce retries", "side reads"]


def diagnose_jobs(attempts: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Each job judged by each rule: job_id, rule, impact, severity, failed.

    Rules missing from ``rules`` weigh high and fail from an impact of 0.4.  A
    job has no row for a rule that cannot be applied to it.
    """
    retries = retry_impact(attempts)
    impacts = [reduce_skew_impact(attempts), map_spill_impact(attempts), retries.withColumnRenamed("map_impact", "impact"),
               retries.withColumnRenamed("reduce_impact", "impact"), side_read_impact(attempts)]
    judged = []
    for name, found in zip(RULES, impacts):
        rule, impact = (rules or {}).get(name, Rule()), F.col("impact")
        judged.append(found.where("impact is not null").select(
            "job_id", F.lit(name).alias("rule"), impact, (impact * WEIGHTS[rule.importance]).alias("severity"), (impact >= rule.threshold).alias("failed")))
    return functools.reduce(DataFrame.union, judged)


def slowest_tasks(attempts: DataFrame, k: int = 10) -> DataFrame:
    """For successful jobs, per phase: best and mean ms, the k slowest tasks and the task that ended last."""
    a = unique_attempts(attempts).filter(_status_is("SUCCESS") & (F.upper(F.col("job_status")) == "SUCCESS"))
    phases = [
        ("map", F.col("task_type") == "MAP", F.col("start_ts"), F.col("finish_ts"), F.col("finish_ts")),
        ("shuffle", F.col("task_type") == "REDUCE", F.col("start_ts"), F.col("shuffle_end_ts"), F.col("shuffle_end_ts")),
        ("reduce", F.col("task_type") == "REDUCE", F.col("sort_end_ts"), F.col("finish_ts"), F.col("finish_ts")),
    ]
    d = None
    for name, cond, start, end, last in phases:
        p = a.filter(cond & start.isNotNull() & end.isNotNull()).select(
            "job_id", F.lit(name).alias("phase"), "task_id", millis_between(end, start).alias("ms"),
            F.unix_micros(last).alias("_end"))
        d = p if d is None else d.unionByName(p)
    stats = d.groupBy("job_id", "phase").agg(
        F.min("ms").alias("best_ms"), F.avg("ms").alias("mean_ms"),
        F.min_by("task_id", F.struct((-F.col("_end")).alias("e"), F.col("task_id").alias("t"))).alias("last_task"),
    )
    w = Window.partitionBy("job_id", "phase").orderBy(F.col("ms").desc(), F.col("task_id").asc())
    top = d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).groupBy("job_id", "phase").agg(
        F.array_sort(F.collect_list(F.struct("_rn", "task_id", "ms"))).alias("_s"))
    top = top.select("job_id", "phase", F.transform("_s", lambda s: F.struct(s["task_id"].alias("task_id"),
                                                                            s["ms"].alias("ms"))).alias("slowest"))
    return stats.join(top, ["job_id", "phase"]).select("job_id", "phase", "best_ms", "mean_ms", "slowest", "last_task")


def failures_by_host(attempts: DataFrame, status: str = "FAILED") -> DataFrame:
    """Per host, the sorted distinct tasks with an attempt of the given status there."""
    f = attempts.filter(_status_is(status) & F.col("host").isNotNull()).select("host", "task_id").distinct()
    return f.groupBy("host").agg(F.array_sort(F.collect_list("task_id")).alias("tasks")).select(
        "host", F.size("tasks").cast("bigint").alias("n"), "tasks")


def job_record_totals(attempts: DataFrame) -> DataFrame:
    """Exact 64-bit sum of input records per job over unique attempts (overflow raises)."""
    return unique_attempts(attempts).groupBy("job_id").agg(F.sum(F.col("input_records").cast("bigint")).alias("records"))


def job_time_extremes(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("job_id").agg(
        epoch_millis(F.min("start_ts")).alias("first_start_ms"),
        epoch_millis(F.max("finish_ts")).alias("last_finish_ms"),
    )


def secondary_sort(attempts: DataFrame) -> DataFrame:
    """Per job, attempt ids and start times ordered by (start, attempt id), repeats kept."""
    g = attempts.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("start_ts", "attempt_id"))).alias("_s"))
    return g.select("job_id", F.transform("_s", lambda s: s["attempt_id"]).alias("attempts"),
                    F.transform("_s", lambda s: s["start_ts"]).alias("starts"))


def job_aggregate_specs():
    """The named per-job aggregates of the attempt table."""
    from storeline.operators.aggregates import AggSpec

    return [
        AggSpec("records", "long_sum", F.col("input_records")),
        AggSpec("first_start", "long_min", epoch_millis(F.col("start_ts"))),
        AggSpec("last_finish", "long_max", epoch_millis(F.col("finish_ts"))),
        AggSpec("max_host", "string_max", F.col("host")),
        AggSpec("min_host", "string_min", F.col("host")),
        AggSpec("hosts", "distinct_count", F.col("host")),
        AggSpec("status", "value_counts", F.col("status")),
    ]
