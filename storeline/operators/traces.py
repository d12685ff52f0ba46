"""What ran on the cluster, from the events of its job history, and who used its task slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _last(name: str, kind: str = "string") -> Column:
    """The last value that the events of a group give for an attribute."""
    value = F.col("attrs")[name]
    return F.max_by(value, F.when(value.isNotNull(), F.col("line_no"))).try_cast(kind)


def attempt_traces(history: DataFrame) -> DataFrame:
    """One row per task attempt, with its task's type and its job's user and queue.

    ``history`` holds parsed history lines (src_file, line_no, record_type,
    attrs) with one file per job.  Later events override earlier ones; what no
    event tells, as in files that were cut off, is null.
    """
    jobs = history.where("record_type = 'Job'").groupBy("src_file").agg(
        _last("JOBID").alias("job_id"), _last("USER").alias("user"), _last("JOB_QUEUE").alias("queue"))
    tasks = history.where("record_type = 'Task'").groupBy("src_file", F.col("attrs")["TASKID"].alias("task_id")).agg(_last("TASK_TYPE").alias("_type"))
    attempts = history.where("record_type in ('MapAttempt', 'ReduceAttempt')").groupBy("src_file", F.col("attrs")["TASK_ATTEMPT_ID"].alias("attempt_id")).agg(
        _last("TASKID").alias("task_id"), _last("TASK_TYPE").alias("_own_type"), _last("TASK_STATUS").alias("status"), _last("HOSTNAME").alias("host"),
        _last("START_TIME", "bigint").alias("start_time"), _last("FINISH_TIME", "bigint").alias("finish_time")).where("attempt_id is not null")
    return attempts.join(tasks, ["src_file", "task_id"], "left").join(jobs, "src_file", "left").select(
        "src_file", "job_id", "user", "queue", "task_id", F.coalesce("_type", "_own_type").alias("task_type"), "attempt_id", "status", "host", "start_time", "finish_time")


def job_traces(history: DataFrame) -> DataFrame:
    """One row per job: who ran it, when, how it ended, and how many tasks and attempts it took.

    Attempts stay rows of their own in :func:`attempt_traces`, as one job may have millions.
    """
    jobs = history.where("record_type = 'Job'").groupBy("src_file").agg(
        _last("JOBID").alias("job_id"), _last("JOBNAME").alias("job_name"), _last("USER").alias("user"), _last("JOB_QUEUE").alias("queue"), _last("JOB_STATUS").alias("status"),
        *[_last(f"{x}_TIME", "bigint").alias(f"{x.lower()}_time") for x in ("SUBMIT", "LAUNCH", "FINISH")])
    tasks = attempt_traces(history).groupBy("src_file", "task_id", "task_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "FAILED").alias("failed"), F.sum(F.col("finish_time") - F.col("start_time")).alias("ms"))
    totals = tasks.groupBy("src_file").agg(
        F.count_if(F.col("task_type") == "MAP").alias("maps"), F.count_if(F.col("task_type") == "REDUCE").alias("reduces"),
        F.sum("n").alias("attempts"), F.sum("failed").alias("failed_attempts"), F.sum("ms").alias("busy_ms"))
    return jobs.join(totals, "src_file", "left").fillna(0, ["maps", "reduces", "attempts", "failed_attempts", "busy_ms"])


def slot_usage(attempts: DataFrame) -> DataFrame:
    """Per hour, user, queue and task type: attempts that held a slot, the time they held it, and the most at one instant.

    An attempt holds a slot from its start until just before its finish.
    Starts and ends are first summed per millisecond, so the running count
    that finds the peak passes over 3.6 million instants at most.
    """
    group = ["hour", "user", "queue", "task_type"]
    start, finish = F.col("start_time"), F.col("finish_time")
    hours = attempts.where(finish > start).select(
        "user", "queue", "task_type", "start_time", "finish_time", F.explode(F.sequence(F.floor(start / HOUR_MS), F.floor((finish - 1) / HOUR_MS))).alias("_hour"))
    begin, end = F.greatest(start, F.col("_hour") * HOUR_MS), F.least(finish, (F.col("_hour") + 1) * HOUR_MS)
    edges = hours.select(F.timestamp_millis(F.col("_hour") * HOUR_MS).alias("hour"), *group[1:], F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("step"), (end - begin).alias("ms")), F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("ms")))))
    instants = edges.groupBy(*group, "at").agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started"), F.sum("ms").alias("ms"))
    held = instants.withColumn("held", F.sum("step").over(Window.partitionBy(*group).orderBy("at")))
    return held.groupBy(*group).agg(F.sum("started").alias("attempts"), F.sum("ms").alias("busy_ms"), F.max("held").alias("peak"))
