"""Log analytics: parse daemon and system log lines, anonymize them, grep
them, restore event order, and parse job history records.

Parsers are regular expressions evaluated JVM-side; each group is pulled
into its own column once and the timestamp is integer arithmetic on the
pieces (see :mod:`storeline.functions.timeparse`).  Invalid lines are
flagged, never dropped, unless the caller asks only for valid events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.timeparse import MONTHS, millis_between, month_number, with_utc_instant

# 'yyyy-MM-dd HH:mm:ss,SSS LEVEL source: message' daemon lines (first match anywhere in the line).
SERVICE_LINE = r"(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}).{4}\s(\w*)\s\s*([\w+.?]+):\s+(.+)"
# 'MMM d HH:mm:ss host proc[pid]: message' system lines, which carry no year.
SYSLOG_LINE = r"(" + "|".join(MONTHS) + r")\s+(\d+)\s+(\d{2}:\d{2}:\d{2})\s+(\S*)\s:?\s*(.+)"

EVENT_COLUMNS = ["host", "src_file", "byte_offset", "kind", "ts", "log_host", "level", "source", "message"]


def _groups(df: DataFrame, text: str, pattern: str, names: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag`` (pattern found) and one column per group of the first match."""
    df = df.withColumn(flag, F.col(text).rlike(pattern))
    return df.select("*", *[F.when(F.col(flag), F.regexp_extract(F.col(text), pattern, i + 1)).alias(n)
                            for i, n in enumerate(names)])


def parse_service_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Daemon log lines to ts (UTC), level, source, message and a validity flag; other columns kept."""
    g = _groups(lines, line_col, SERVICE_LINE, ["_d", "_t", "_lv", "_src", "_msg"], "_hit")
    g = with_utc_instant(
        g, "ts", F.substring("_d", 1, 4), F.substring("_d", 6, 2), F.substring("_d", 9, 2),
        F.substring("_t", 1, 2), F.substring("_t", 4, 2), F.substring("_t", 7, 2), valid=F.col("_hit"),
    )
    ok = F.col("ts").isNotNull()
    return g.select(
        *lines.columns, "ts",
        F.when(ok, F.col("_lv")).alias("level"), F.when(ok, F.col("_src")).alias("source"),
        F.when(ok, F.col("_msg")).alias("message"), ok.alias("valid"),
    )


def parse_syslog(lines: DataFrame, year: int = 2026, line_col: str = "line") -> DataFrame:
    """System log lines to ts (in ``year``, UTC), log_host and message; level and source 'Unknown'."""
    g = _groups(lines, line_col, SYSLOG_LINE, ["_mon", "_day", "_t", "_lh", "_msg"], "_hit")
    day = F.col("_day")
    g = with_utc_instant(
        g, "ts", F.lit(year), month_number(F.col("_mon")), day,
        F.substring("_t", 1, 2), F.substring("_t", 4, 2), F.substring("_t", 7, 2), valid=F.col("_hit"),
    )
    ok = F.col("ts").isNotNull()
    return g.select(
        *lines.columns, "ts",
        F.when(ok, F.col("_lh")).alias("log_host"),
        F.when(ok, F.lit("Unknown")).alias("level"), F.when(ok, F.lit("Unknown")).alias("source"),
        F.when(ok, F.col("_msg")).alias("message"), ok.alias("valid"),
    )


def is_system_file(src_file: Column) -> Column:
    return src_file.contains("/messages.")


def parse_mixed_logs(lines: DataFrame, year: int = 2026, keep: Sequence[str] = ()) -> DataFrame:
    """Valid events of both formats, the parser chosen by path, tagged with ``kind``.

    System files ('/messages.' in the path) use the syslog parser; all others
    the daemon parser, whose log_host is the collecting host.
    """
    sys_ = parse_syslog(lines.filter(is_system_file(F.col("src_file"))), year).filter("valid").select(
        "host", "src_file", "byte_offset", F.lit("system").alias("kind"), "ts", "log_host", "level", "source",
        "message", *keep)
    svc = parse_service_logs(lines.filter(~is_system_file(F.col("src_file")))).filter("valid").select(
        "host", "src_file", "byte_offset", F.lit("service").alias("kind"), "ts", F.col("host").alias("log_host"),
        "level", "source", "message", *keep)
    return sys_.unionByName(svc)


def anonymize_logs(logs: DataFrame, salt: str = "", suffix: str = "grid.test") -> DataFrame:
    """Replace host names, IPs and paths in ``line``; pseudonymize the host column with a salted MD5."""
    escaped = suffix.replace(".", r"\.")
    line = F.col("line")
    line = F.regexp_replace(line, r"(\S+\.)*" + escaped, "_hn_")
    line = F.regexp_replace(line, r"(\d{1,3}\.){3}\d{1,3}", "_ip_")
    line = F.regexp_replace(line, r"hdfs://\S*", "hdfs://_fn_")
    line = F.regexp_replace(line, r"\s+/(\S+/)*[^:\s]*", " _fn_")
    token = F.concat(F.lit("_hn_"), F.md5(F.encode(F.concat(F.lit(salt), F.col("host")), "UTF-8")))
    return logs.select("src_file", "byte_offset", token.alias("host_token"), line.alias("line"))


def field_key(line: Column, index: int, sep: str) -> Column:
    """Zero-based field ``index`` of ``line`` split at the literal ``sep``; '' when missing."""
    import re

    return F.coalesce(F.get(F.split(line, re.escape(sep), -1), index), F.lit(""))


def grep_logs(lines: DataFrame, pattern: str, sort_cols: Sequence[int] = (0,), sep: str = " ") -> DataFrame:
    """Matching lines with their match counts, one row per distinct line, ordered by chosen fields."""
    m = lines.select("line", F.regexp_count(F.col("line"), F.lit(pattern)).alias("_m")).filter(F.col("_m") > 0)
    g = m.groupBy("line").agg(F.sum("_m").cast("bigint").alias("n"))
    return g.orderBy(*[field_key(F.col("line"), i, sep) for i in sort_cols], F.col("line"))


def reorder_events(events: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Lateness of each event against its host's stream, and its global position in event-time order.

    Lateness is the running maximum of ts per host in arrival order minus
    ts.  The running maximum is computed per (host, arrival chunk) and
    carried across chunks from a small per-chunk table, so a busy host is
    processed in many tasks.  Positions come from range buckets plus
    per-bucket offsets.
    """
    from storeline.operators.ordering import global_positions

    ev = events.withColumn("_chunk", F.floor(F.unix_seconds("arrival_ts") / chunk_seconds))
    chunk_max = ev.groupBy("host", "_chunk").agg(F.max("ts").alias("_cmax"))
    wc = Window.partitionBy("host").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_carry", F.max("_cmax").over(wc)).select("host", "_chunk", "_carry")
    wr = Window.partitionBy("host", "_chunk").orderBy("arrival_ts", "src_file", "byte_offset").rowsBetween(
        Window.unboundedPreceding, 0)
    run = ev.withColumn("_run", F.max("ts").over(wr)).join(carry, ["host", "_chunk"])
    top = F.greatest(F.col("_run"), F.coalesce(F.col("_carry"), F.col("_run")))
    late = run.withColumn("lateness_ms", F.greatest(F.lit(0).cast("bigint"), millis_between(top, F.col("ts"))))
    pos = global_positions(late.select("host", "src_file", "byte_offset", "ts", "arrival_ts", "lateness_ms"),
                           ["ts", "host", "src_file", "byte_offset"])
    return pos.select("host", "src_file", "byte_offset", "ts", "arrival_ts", "lateness_ms", "pos")


# Attribute pairs KEY="value" of job history records; backslash escapes any character.
HISTORY_PAIR = r'(\w+)="((?:[^"\\]|\\.)*+)"'


def parse_history(lines: DataFrame) -> DataFrame:
    """Job history lines to record_type and an attribute map (last duplicate key wins, values unescaped)."""
    line = F.col("line")
    junk = (F.length(line) == 0) | line.startswith(" ")
    sp = F.instr(line, " ")
    rtype = F.when(junk, F.lit(None).cast("string")).when(sp > 0, line.substr(F.lit(1), sp - 1)).otherwise(line)
    rest = F.when(sp > 0, line.substr(sp + 1, F.length(line))).otherwise(F.lit(""))
    df = lines.select("*", rtype.alias("record_type"), F.when(junk, F.lit("")).otherwise(rest).alias("_rest"))
    df = df.select("*", F.regexp_extract_all("_rest", F.lit(HISTORY_PAIR), 1).alias("_k"),
                   F.regexp_extract_all("_rest", F.lit(HISTORY_PAIR), 2).alias("_v"))
    pairs = F.arrays_zip(F.col("_k").alias("k"), F.col("_v").alias("v"))
    last = F.filter(pairs, lambda e, i: ~F.array_contains(F.slice(F.col("_k"), i + 2, F.size("_k") + 1), e["k"]))
    unesc = F.transform(last, lambda e: F.struct(e["k"].alias("k"), F.regexp_replace(e["v"], r"\\(.)", "$1").alias("v")))
    attrs = F.map_from_entries(unesc)
    return df.select(*lines.columns, "record_type", attrs.alias("attrs"))


_LOCATION = r"^/([^/]+)/([^/]+)\z"


def host_topology(history: DataFrame) -> DataFrame:
    """Racks with their sorted distinct hosts, from attempt host names and task split locations."""
    att = history.filter(F.col("record_type").isin("MapAttempt", "ReduceAttempt")).select(
        F.col("attrs")["HOSTNAME"].alias("loc"))
    spl = history.filter(F.col("record_type") == "Task").select(
        F.explode(F.split(F.col("attrs")["SPLITS"], ",", -1)).alias("loc"))
    locs = att.unionByName(spl).filter(F.col("loc").rlike(_LOCATION)).select(
        F.regexp_extract("loc", _LOCATION, 1).alias("rack"), F.regexp_extract("loc", _LOCATION, 2).alias("host")
    ).distinct()
    return locs.groupBy("rack").agg(F.array_sort(F.collect_list("host")).alias("hosts"))

