"""A stored document index that takes changes one batch at a time.

Loading a batch only adds files: the postings of its new versions, in the
folder of their shard, and marks that tell which older versions its updates and
deletes removed.  Marks reach all shards, as a version may lie in any.  Readers
merge both, so shards without new versions are never written.

Versions are dealt to shards in turn, so shards stay equally large whatever the
documents are called.  The last step of a load is a row in the table ``loads``
that names the load's folders.  Until then readers don't see the batch, a
failed load leaves no trace in the index, and a batch that has a row is not
loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.indexing import index_terms
from storeline.operators.ordering import global_positions
from storeline.session import cut_lineage

LOADS = "batch int, load string, added long, removed long, documents long, shard_added array<long>, shard_versions array<long>"
VERSIONS = "doc_id string, seq long, shard int"
POSTINGS = "doc_id string, seq long, term string, tf long, shard int"
MARKS = "doc_id string, reset long"


def loads(spark: SparkSession, path: str) -> DataFrame:
    """What each load did."""
    return spark.read.schema(LOADS).parquet(f"{path}/loads")


def _stored(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    """The files of one kind from all finished loads."""
    folders = [f"{path}/{kind}/load={r.load}" for r in loads(spark, path).select("load").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/{kind}").parquet(*folders).drop("load")


def _living(versions: DataFrame, marks: DataFrame) -> DataFrame:
    """Versions that no later update or delete has removed."""
    last = marks.groupBy("doc_id").agg(F.max("reset").alias("reset"))
    return versions.join(last, "doc_id", "left").where("reset is null or seq >= reset").drop("reset")


def postings(spark: SparkSession, path: str) -> DataFrame:
    """The index as it stands: shard, doc_id, seq, term, tf."""
    found = _living(_stored(spark, path, "postings", POSTINGS), _stored(spark, path, "marks", MARKS))
    return found.select("shard", "doc_id", "seq", "term", "tf")


def load_batch(changes: DataFrame, path: str, batch: int, shards: int) -> None:
    """Apply ``changes`` (seq, doc_id, op, text), which follow all earlier ones, to the index at ``path``.

    An insert adds a version, an update removes the document's versions and
    adds one, a delete removes them.  Nothing happens if the batch was loaded
    before or has no changes.
    """
    spark = changes.sparkSession
    spark.createDataFrame([], LOADS).write.mode("ignore").parquet(f"{path}/loads")  # an index that is not there yet starts empty
    before = loads(spark, path).orderBy(F.desc("batch")).collect()  # one row for each batch
    if any(r.batch == batch for r in before):
        return
    first = sum(r.added for r in before)
    standing = before[0].shard_versions if before else [0] * shards

    changes = cut_lineage(changes.select("seq", "doc_id", "op", "text"))
    marks = changes.where("op != 'insert'").groupBy("doc_id").agg(F.max("seq").alias("reset"))
    new = cut_lineage(global_positions(changes.where("op != 'delete'"), ["seq"], name="place").withColumn("shard", F.pmod(F.col("place") - 1 + first, F.lit(shards)).cast("int")))
    earlier = _living(_stored(spark, path, "versions", VERSIONS), _stored(spark, path, "marks", MARKS)).join(changes.select("doc_id").distinct(), "doc_id", "left_semi")
    both = earlier.select("doc_id", "seq", "shard", F.lit(False).alias("is_new")).unionByName(new.select("doc_id", "seq", "shard", F.lit(True).alias("is_new")))
    touched = cut_lineage(both.join(marks, "doc_id", "left").withColumn("stays", F.expr("reset is null or seq >= reset")).drop("reset"))

    by_shard = {r.shard: r for r in touched.groupBy("shard").agg(F.count_if("is_new").alias("added"), F.count_if(~F.col("stays")).alias("removed")).collect()}
    added, removed = ([getattr(by_shard[s], kind) if s in by_shard else 0 for s in range(shards)] for kind in ("added", "removed"))
    by_document = touched.groupBy("doc_id").agg(F.bool_or(~F.col("is_new")).alias("was_there"), F.bool_or("stays").alias("is_there"))
    more = by_document.agg(F.coalesce(F.sum(F.col("is_there").cast("int") - F.col("was_there").cast("int")), F.lit(0))).first()[0]
    if changes.isEmpty():
        return

    load = f"{batch}-{uuid.uuid4().hex[:12]}"
    kept = touched.where("is_new and stays").select("doc_id", "seq", "shard")
    kept.write.parquet(f"{path}/versions/load={load}")
    marks.write.parquet(f"{path}/marks/load={load}")
    terms = new.join(kept.select("seq"), "seq", "left_semi").select("doc_id", "seq", "shard", F.explode(index_terms(F.col("text"))).alias("term"))
    terms.groupBy("shard", "doc_id", "seq", "term").agg(F.count("*").alias("tf")).repartition("shard", "seq").write.partitionBy("shard").parquet(f"{path}/postings/load={load}")
    row = (batch, load, sum(added), sum(removed), (before[0].documents if before else 0) + more, added, [s + a - r for s, a, r in zip(standing, added, removed)])
    spark.createDataFrame([row], LOADS).coalesce(1).write.mode("append").parquet(f"{path}/loads")
