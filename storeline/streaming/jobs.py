"""Structured Streaming jobs that keep results current as rows arrive.

Two read a folder of Parquet files as a stream, so each new file is
processed once; one follows text files that grow.  Progress and aggregation state live in the checkpoint
folder, which makes a stop and restart neither lose nor double-count rows.
Runs use ``trigger(availableNow=True)``: process what is there, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import logs, retail
from storeline.sources import growing


def _stream(spark: SparkSession, table: str) -> DataFrame:
    """The Parquet table at a path, one file or a folder to which files are added, as a stream."""
    # A stream takes a plain path for a folder; as a pattern it may name either.
    pattern = f"{table[:-1]}[{table[-1]}]"
    return spark.readStream.schema(spark.read.parquet(table).schema).option("maxFilesPerTrigger", 64).parquet(pattern)


def state_product_counts_stream(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Keep per-(state, product) counts of accepted lines current; rejected lines are appended aside.

    ``out`` receives ``checkpoints/``, ``rejects/`` and ``counts/``.  The
    counts table is rewritten from the aggregation state after every batch,
    which is idempotent if a batch is replayed after a restart.
    """
    lines = _stream(spark, table).select("src_file", "byte_offset", "line")
    parsed = retail.parse_transaction_lines(lines)
    rejects = retail.rejected_transactions(lines)
    q1 = (rejects.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoints/rejects")
          .option("path", f"{out}/rejects").outputMode("append").trigger(availableNow=True).start())
    counts = retail.emit_if(parsed, F.col("reject_reason").isNull(), ["state", "product"]).groupBy(
        "state", "product").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    q2 = (counts.writeStream.outputMode("complete").foreachBatch(publish)
          .option("checkpointLocation", f"{out}/checkpoints/counts").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{out}/counts")


def ingest_logs_stream(spark: SparkSession, table: str, out: str, year: int = 2026) -> DataFrame:
    """Append valid parsed log events (kind chosen by path) to ``out/events``; resumes from ``out/checkpoint``."""
    lines = _stream(spark, table)
    events = logs.parse_mixed_logs(lines, year)
    q = (events.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
         .option("path", f"{out}/events").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/events").select(*logs.EVENT_COLUMNS)


def log_levels_stream(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Hourly numbers of valid log lines per host and level, from files below ``folder/host=<name>/`` that may still grow.

    Each run takes in what was added since the last one and rewrites the table
    ``out/counts`` from the aggregation state.  Returns hour, host, level, n.
    """
    growing.register(spark)
    lines = spark.readStream.format("growing_lines").load(folder)
    name = F.regexp_replace(F.regexp_extract("path", "/host=([^/]*)/", 1), r"\+", "%2B")
    events = logs.parse_service_logs(lines.select(F.url_decode(name).alias("host"), "line")).where("valid")
    counts = events.groupBy(F.date_trunc("hour", "ts").alias("hour"), "host", "level").agg(F.count("*").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    query = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema("hour timestamp, host string, level string, n long").parquet(f"{out}/counts")
