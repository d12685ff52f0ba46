"""Tables stored ready for joining: in the same buckets and in order of their key.

Rows with equal keys lie in the bucket of the same number in each table, and a
bucket is one sorted file.  So grouping by the key and joining on it read the
buckets side by side: nothing is shuffled or sorted again.  It pays where
tables are stored once and joined often.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storeline.session import run_dir

#: Let plans rely on the order of the stored files, and group rows as they come.
IN_ORDER = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true", "spark.sql.execution.replaceHashWithSortAgg": "true", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def store_for_joins(df: DataFrame, key: str, buckets: int) -> str:
    """Store ``df`` by ``key`` and return the table's name.  Tables join without a shuffle if their keys' types and numbers of buckets agree."""
    name = f"by_{key}_{uuid.uuid4().hex[:12]}"
    path = run_dir(df.sparkSession, name)
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return name


def stored_tables(spark: SparkSession, *names: str) -> list[DataFrame]:
    """Stored tables as DataFrames of a session of their own, whose plans keep to the stored order.

    The settings for this hold in that session alone; ``spark`` stays as it is.
    """
    own = spark.newSession()
    for setting, value in IN_ORDER.items():
        own.conf.set(setting, value)
    return [own.table(name) for name in names]
