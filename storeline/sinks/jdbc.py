"""Write a DataFrame to a database table with batched parameterized inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
