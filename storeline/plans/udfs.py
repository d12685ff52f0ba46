"""Jobs that exercise the user-function surface on the project's tables.

* flat_map: every sales line's detail fields, one row per field, numbered
  (per-task setup compiles the field separator once).
* reduce_groups: per collected log file, in offset order, the number of level
  changes between consecutive parsed lines and the longest arrival gap.
* custom_aggregate: per job, count, mean and variance of attempt run times
  from mergeable (count, mean, M2) partial states.
* chain_steps: clean -> keep positive prices -> count per state -> share of all rows.
* pipe_through_command: sales lines through ``tr`` to upper case.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.timeparse import millis_between
from storeline.operators import aggregates, logs, retail, skipping, udfs
from storeline.operators.tasks import unique_attempts
from storeline.session import read_table, run_dir

# The per-batch functions below run on executors and travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _detail_fields(batch: pd.DataFrame, sep: re.Pattern) -> pd.DataFrame:
    rows = []
    for f, o, line in zip(batch["src_file"], batch["byte_offset"], batch["line"]):
        tab = line.find("\t")
        if tab < 0:
            continue
        for i, piece in enumerate(sep.split(line[tab + 1:])):
            rows.append((f, int(o), i, piece))
    return pd.DataFrame(rows, columns=["src_file", "byte_offset", "field_no", "field"])


def flat_map(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")
    return udfs.flat_map(lines, _detail_fields, "src_file string, byte_offset bigint, field_no int, field string",
                         setup=lambda: re.compile(","))


def _file_summary(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    lines = changes = 0
    level = arrival = gap = None  # level and arrival of the row before
    for f in frames:
        levels, arrivals = f["level"].fillna("").to_numpy(), f["arrival_ts"].astype("int64").to_numpy() // 1000
        if lines:
            levels, arrivals = np.concatenate([[level], levels]), np.concatenate([[arrival], arrivals])
        changes += int((levels[1:] != levels[:-1]).sum())
        gaps = np.diff(arrivals)
        if len(gaps):
            gap = int(gaps.max() if gap is None else max(gap, gaps.max()))
        lines, level, arrival = lines + len(f), levels[-1], arrivals[-1]
    return pd.DataFrame({"src_file": [f["src_file"].iloc[0]], "lines": [lines], "level_changes": [changes], "max_arrival_gap_us": [gap or 0]})


def reduce_groups(spark: SparkSession, root: str) -> DataFrame:
    parsed = logs.parse_service_logs(read_table(spark, root, "service_logs")).select(
        "src_file", "byte_offset", "arrival_ts", "level")
    return udfs.reduce_groups(parsed, ["src_file"], _file_summary, ["byte_offset"],
                              "src_file string, lines long, level_changes long, max_arrival_gap_us long")


def _partial_moments(b: pd.DataFrame) -> pd.DataFrame:
    g = b.groupby("job_id")["ms"]
    out = pd.DataFrame({"n": g.count(), "mean": g.mean(), "m2": g.var(ddof=0) * g.count()}).reset_index()
    return out


def _merge_moments(s: pd.DataFrame) -> pd.DataFrame:
    n, mean, m2 = 0, 0.0, 0.0
    for nb, mb, m2b in zip(s["n"], s["mean"], s["m2"]):
        if nb == 0:
            continue
        delta = mb - mean
        tot = n + nb
        mean += delta * nb / tot
        m2 += m2b + delta * delta * n * nb / tot
        n = tot
    return pd.DataFrame({"job_id": [s["job_id"].iloc[0]], "n": [n], "mean_ms": [mean],
                         "var_ms": [m2 / n if n else None]})


def custom_aggregate(spark: SparkSession, root: str) -> DataFrame:
    a = unique_attempts(read_table(spark, root, "task_attempts")).filter(
        F.col("start_ts").isNotNull() & F.col("finish_ts").isNotNull())
    ms = a.select("job_id", millis_between(F.col("finish_ts"), F.col("start_ts")).cast("double").alias("ms"))
    return udfs.custom_aggregate(ms, ["job_id"], _partial_moments, _merge_moments,
                                 "job_id string, n long, mean double, m2 double",
                                 "job_id string, n long, mean_ms double, var_ms double")


def chain_steps(spark: SparkSession, root: str) -> DataFrame:
    """Row steps (clean, keep positive prices), one grouping step (count per state), then a row step (share)."""
    lines = read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")
    return udfs.chain(
        lines,
        retail.clean_transactions,
        lambda df: df.filter(F.col("price") > 0),
        retail.transactions_by_state,
        # One row per state reaches this step, so the total is a window over a handful of rows.
        lambda df: df.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy())),
    )


def pipe_through_command(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")
    out = udfs.pipe(lines, ["tr", "[:lower:]", "[:upper:]"], ["src_file", "byte_offset", "line"],
                    ["src_file", "byte_offset", "line"])
    return out.select("src_file", F.col("byte_offset").cast("bigint").alias("byte_offset"), "line")


#: Each line up to its second comma, and how many lines each key has.
KEY_OF_LINE = "LC_ALL=C cut -d, -f1-2"
LINES_PER_KEY = r"""LC_ALL=C awk -F'\t' '{ key = $1 "" } NR > 1 && key != last { print last "\t" n; n = 0 } { last = key; n++ } END { if (NR) print last "\t" n }'"""


def external_map_reduce(spark: SparkSession, root: str, map_command: str = KEY_OF_LINE, reduce_command: str = LINES_PER_KEY) -> DataFrame:
    """The raw sales lines through a user's own map and reduce programs."""
    return udfs.external_map_reduce(read_table(spark, root, "txn_lines").select("line"), map_command, reduce_command)


#: Prints, for the second piece between commas: 1, and the last piece in three ways.
STORE_TOTALS = """LC_ALL=C awk -F, 'NF > 1 { printf "LongValueSum:%s\\t1\\nUniqValueCount:%s\\t%s\\nStringValueMin:%s\\t%s\\nStringValueMax:%s\\t%s\\n", $2, $2, $NF, $2, $NF, $2, $NF }'"""


def aggregate_program_output(spark: SparkSession, root: str, program: str = STORE_TOTALS, out: str | None = None) -> DataFrame:
    """Totals over what a user's program prints for the raw sales lines; records that cannot be used are written to ``out/unreadable``."""
    out = out or run_dir(spark, "aggregate_program_output")
    printed = udfs.through_command(read_table(spark, root, "txn_lines").select("line"), program)
    aggregates.printed_records(printed).write.parquet(f"{out}/printed")
    records = spark.read.parquet(f"{out}/printed")
    records.where("type is null").select("line").write.text(f"{out}/unreadable")
    return aggregates.totals_by_named_kind(records.where("type is not null"))


def after_first_tab(line: str) -> str:
    """What follows the first tab; an error if there is none."""
    return line[line.index("\t") + 1 :]


def skip_crashing_lines(spark: SparkSession, root: str, function: Callable[[str], str | None] = after_first_tab, limit: float = 10.0, out: str | None = None) -> DataFrame:
    """A user's function over all raw sales lines; those that crash it are written to ``out/skipped`` with their errors."""
    lines = read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")
    stored = skipping.store_and_report(skipping.apply_or_skip(lines, "line", function, limit), out or run_dir(spark, "skip_crashing_lines"))
    return stored.select("src_file", "byte_offset", "skipped", "result")


# ---------------------------------------------------------------- reference SQL

AGGREGATE_PROGRAM_OUTPUT_SQL = r"""
WITH a AS (SELECT string_split(line, ',') AS p FROM txn_lines WHERE contains(line, ',')),
b AS (SELECT p[2] AS s, p[-1] AS v FROM a)
SELECT unnest(['LongValueSum', 'UniqValueCount', 'StringValueMin', 'StringValueMax']) AS type, s AS id,
       unnest([count(*)::VARCHAR, count(DISTINCT v)::VARCHAR, min(v), max(v)]) AS value
FROM b GROUP BY s
"""

SKIP_CRASHING_LINES_SQL = r"""
SELECT src_file, byte_offset, NOT contains(line, chr(9)) AS skipped,
       CASE WHEN contains(line, chr(9)) THEN substr(line, strpos(line, chr(9)) + 1) END AS result
FROM txn_lines
"""
