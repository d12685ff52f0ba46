"""Jobs on customers, their orders and their web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.stored_joins import store_for_joins, stored_tables
from storeline.session import read_table


def customer_activity(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Orders, money spent and web events of each customer number that occurs in any of the three tables."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = {"customer": ("c_custkey", ["c_name"]), "orders": ("o_custkey", ["o_totalprice"]), "events": ("user_id", [])}
    names = []
    for table, (number, others) in sources.items():
        rows = read_table(spark, root, table).select(F.col(number).cast("long").alias("customer"), *others).where("customer is not null")
        names.append(store_for_joins(rows, "customer", buckets))
    customers, orders, events = stored_tables(spark, *names)
    orders = orders.groupBy("customer").agg(F.count("*").alias("orders"), F.sum("o_totalprice").alias("spent"))
    events = events.groupBy("customer").agg(F.count("*").alias("events"))
    joined = customers.join(orders, "customer", "full").join(events, "customer", "full")
    return joined.select("customer", F.col("c_name").alias("name"), *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("orders", "long"), ("spent", "double"), ("events", "long"))))


# ---------------------------------------------------------------- reference SQL

CUSTOMER_ACTIVITY_SQL = """
WITH o AS (SELECT o_custkey AS k, count(*) AS orders, sum(o_totalprice) AS spent FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1),
e AS (SELECT user_id AS k, count(*) AS events FROM events WHERE user_id IS NOT NULL GROUP BY 1),
k AS (SELECT c_custkey AS k FROM customer UNION SELECT k FROM o UNION SELECT k FROM e)
SELECT k.k::BIGINT AS customer, c_name AS name, coalesce(orders, 0)::BIGINT AS orders, coalesce(spent, 0)::DOUBLE AS spent, coalesce(events, 0)::BIGINT AS events
FROM k LEFT JOIN customer ON c_custkey = k.k LEFT JOIN o ON o.k = k.k LEFT JOIN e ON e.k = k.k
"""
