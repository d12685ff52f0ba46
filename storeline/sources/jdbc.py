"""Database tables as DataFrames, read in parallel ranges of a split column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.key_ranges import text_boundaries, text_predicates


def read_jdbc(spark: SparkSession, url: str, table: str, split_col: str | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``split_col``, the column's min and max bound ``partitions`` parallel range scans.

    The split column holds whole numbers, or texts that the database compares by code point.
    """
    props = dict(properties or {})
    if not split_col:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    if isinstance(bounds["lo"], str):
        return read_jdbc_predicates(spark, url, table, text_predicates(split_col, text_boundaries(bounds["lo"], bounds["hi"], partitions)), props)
    return spark.read.jdbc(url, table, column=split_col, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=props)


def read_jdbc_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                         properties: dict | None = None) -> DataFrame:
    """One parallel scan per WHERE predicate, for text or boolean split columns."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {})).select(F.col("*"))
