"""From crawled documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read again, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from storeline.llm.tables import read
from storeline.session import run_dir


def document_key() -> Column:
    """The doc_id, or a negative number from the text for rows without one."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(2**63))))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    classifier = toxicity.fitted(docs, read(spark, sf_dir, "labels"))
    return docs.where(classifier.column(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.  Rows that repeat an id count as one document."""
    groups = near_duplicates.near_duplicate_groups(docs.select(document_key().alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    found = docs.select(document_key().alias("key"), F.expr("struct(*)").alias("document"))
    return found.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each address or number in its place."""
    model = personal_data.fitted(docs)
    return with_length(docs.withColumn("text", personal_data.without_personal_data(F.col("text"), model)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take more of some sources and less of others; a document taken twice has two rows."""
    return with_length(mixing.mixed_documents(docs, document_key()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
