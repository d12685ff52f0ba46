"""Streaming jobs over the table folder: the table file is read as a stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.session import run_dir
from storeline.streaming import jobs


def stream_state_product_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_state_product_counts")
    return jobs.state_product_counts_stream(spark, f"{root}/txn_lines.parquet", out)


def ingest_service_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_service_logs")
    return jobs.ingest_logs_stream(spark, f"{root}/service_logs.parquet", out)
