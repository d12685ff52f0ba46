"""A daily sales table that grows with each delivery and takes late sales.

Every load appends, for each delivery day, the sales of each sale date and
state.  Nothing is rewritten: where a day has been loaded again, its latest
load counts.  So loads may come in any order, and a repeated one does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.retail import parse_transaction_lines
from storeline.session import cut_lineage


def load(lines: DataFrame, path: str, rejected: str, days: Sequence[str] | None = None) -> None:
    """Load ``lines`` (src_file, byte_offset, line) of the delivery ``days``, by default all, into the table at ``path``.

    A sale's date is that on the store's own clock.  Lines that do not parse,
    or come from a file without a delivery date, are written to ``rejected``.
    """
    delivery = F.regexp_extract("src_file", "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    lines = lines.select("src_file", "byte_offset", "line").withColumn("delivery", delivery)
    if days is not None:
        lines = lines.where(F.col("delivery").isin([F.lit(d).cast("date") for d in days]))
    parsed = cut_lineage(parse_transaction_lines(lines.dropDuplicates(["src_file", "byte_offset"])))
    accepted = F.col("reject_reason").isNull() & F.col("delivery").isNotNull()
    reason = F.coalesce("reject_reason", F.lit("no_delivery_date"))
    parsed.where(~accepted).select("src_file", "byte_offset", "line", reason.alias("reject_reason")).write.mode("append").parquet(rejected)
    words = F.split("date_text", " +")
    sale_date = F.to_date(F.concat_ws(" ", F.get(words, 1), F.get(words, 2), F.element_at(words, -1)), "MMM d yyyy")
    sales = parsed.where(accepted).groupBy(sale_date.alias("sale_date"), "state", "delivery").agg(F.count("*").alias("n"), F.sum("price").alias("revenue"))
    sales.withColumn("loaded", F.current_timestamp()).repartition("sale_date").write.mode("append").partitionBy("sale_date").parquet(path)


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Sales per date and state, with the first and last delivery that brought some and the revenue that came after the first."""
    schema = "state string, delivery date, n bigint, revenue decimal(22,2), loaded timestamp, sale_date date"
    loads = spark.read.schema(schema).parquet(path)
    latest = loads.groupBy("sale_date", "state", "delivery").agg(F.max_by(F.struct("n", "revenue"), "loaded").alias("sales")).select("sale_date", "state", "delivery", "sales.*")
    revenue = F.sum("revenue")
    return latest.groupBy("sale_date", "state").agg(
        F.sum("n").alias("n"), revenue.cast("decimal(22,2)").alias("revenue"), F.min("delivery").alias("first_delivery"), F.max("delivery").alias("last_delivery"),
        (revenue - F.min_by("revenue", "delivery")).cast("decimal(22,2)").alias("late_revenue"),
    )
