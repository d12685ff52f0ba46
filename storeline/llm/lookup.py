"""Joining rows with a table that has one row for each key, even where a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are at most so many frequent keys.
FREQUENT = 10_000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """``rows`` joined with ``table``, whose column ``count`` tells how many of the ``total`` rows have its key.

    Frequent keys are sent to all tasks, and their rows stay where they are.
    The others are shuffled, so no task gets more than a small share of rows.
    Rows whose key is not in the table, or null, are left out.
    """
    is_frequent = F.col(count) * FREQUENT > total
    frequent = F.broadcast(table.where(is_frequent))
    others = rows.join(frequent.select(*keys), keys, "left_anti").join(table.where(~is_frequent), keys)
    return rows.join(frequent, keys).unionByName(others)
