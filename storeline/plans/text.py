"""Text jobs over the search index change feed ``index_changes`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import document_index, generators, indexing
from storeline.operators.ordering import global_positions
from storeline.plans.lines import WRITER_BYTES
from storeline.session import cut_lineage, read_table, run_dir
from storeline.sinks.files import write_delimited
from storeline.sources.text import read_delimited

# Capitalized words, case-sensitive.
GREP_PATTERN = r"\b\p{Lu}\p{Ll}+\b"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_changes")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return indexing.word_count(_changes(spark, root))


def aggregate_word_histogram(spark: SparkSession, root: str) -> DataFrame:
    return indexing.word_histogram(_changes(spark, root))


def grep_count(spark: SparkSession, root: str, pattern: str = GREP_PATTERN, group: int = 0) -> DataFrame:
    return indexing.grep_count(_changes(spark, root), pattern, group)


def generate_text(spark: SparkSession, root: str, total_bytes: int | None = None, writers: int | None = None, seed: int = 5, out: str | None = None) -> DataFrame:
    """Random sentences from the words of the change feed, by default as many bytes as the feed has, written as text files."""
    out = out or run_dir(spark, "generate_text")
    changes = _changes(spark, root)
    total = total_bytes or changes.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    tokens = changes.select(indexing.whitespace_tokens(F.col("line")).alias("tokens"))
    words = tokens.select(F.explode(F.slice("tokens", 3, F.size("tokens"))).alias("word"))
    write_delimited(generators.generate_text(words, total, writers or max(1, total // WRITER_BYTES), seed), out)
    return read_delimited(spark, out, "writer int, seq bigint, key string, value string")


def parse_document_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parsed changes; lines without a space are written aside with their seq."""
    out = out or run_dir(spark, "parse_document_changes")
    parsed = cut_lineage(indexing.parse_document_changes(_changes(spark, root)))
    parsed.filter(~F.col("valid")).select("seq", "src_file", "line").write.parquet(f"{out}/rejected")
    return parsed.filter("valid").select("seq", "src_file", "doc_id", "op", "text")


def build_inverted_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings of ``documents``, written as a table."""
    out = out or run_dir(spark, "build_inverted_index")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    indexing.build_inverted_index(docs).write.parquet(out)
    return spark.read.parquet(out)


def update_document_index(spark: SparkSession, root: str, n: int = 4, out: str | None = None) -> DataFrame:
    """Apply the change feed; bad lines are written aside and each shard's postings to its own folder."""
    out = out or run_dir(spark, "update_document_index")
    parsed = cut_lineage(indexing.parse_document_changes(_changes(spark, root).dropDuplicates(["seq"])))
    parsed.filter(~F.col("valid")).select("seq", "src_file", "line").write.parquet(f"{out}/rejected")
    post = indexing.update_index(parsed.filter("valid"), n)
    post.write.partitionBy("shard").parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings").select("shard", "doc_id", "seq", "term", "tf")


def load_document_batches(spark: SparkSession, root: str, batches: int = 8, shards: int = 4, out: str | None = None) -> DataFrame:
    """Bring a stored index up to date in batches of equally many changes, and tell what each changed.

    Lines that hold no change are written to ``out/rejected``, the index to ``out/index``.
    """
    out = out or run_dir(spark, "load_document_batches")
    parsed = cut_lineage(indexing.parse_document_changes(_changes(spark, root).dropDuplicates(["seq"])))
    parsed.filter(~F.col("valid")).select("seq", "src_file", "line").write.parquet(f"{out}/rejected")
    numbered = cut_lineage(global_positions(parsed.filter("valid").select("seq", "doc_id", "op", "text"), ["seq"], name="j"))
    total = numbered.count()
    for batch in range(batches):
        document_index.load_batch(numbered.where((F.col("j") > -(-batch * total // batches)) & (F.col("j") <= -(-(batch + 1) * total // batches))), f"{out}/index", batch, shards)
    return document_index.loads(spark, f"{out}/index").select("batch", "added", "removed", "documents", "shard_versions")


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors searched for something, and how many indexed documents answer it."""
    parsed = indexing.parse_document_changes(_changes(spark, root).dropDuplicates(["seq"])).filter("valid")
    return indexing.search_coverage(read_table(spark, root, "access_log"), indexing.surviving_versions(parsed))


# ---------------------------------------------------------------- reference SQL

WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM index_changes)
GROUP BY word
"""

PARSE_DOCUMENT_CHANGES_SQL = r"""
WITH a AS (
  SELECT seq, src_file, line, strpos(line, ' ') AS p1 FROM index_changes WHERE strpos(line, ' ') > 0
), b AS (
  SELECT seq, src_file, left(line, p1 - 1) AS doc_id, substr(line, p1 + 1) AS rest FROM a
), c AS (
  SELECT seq, src_file, doc_id,
    CASE WHEN strpos(rest, ' ') > 0 THEN left(rest, strpos(rest, ' ') - 1) ELSE rest END AS tok,
    CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, strpos(rest, ' ') + 1) ELSE '' END AS txt
  FROM b
)
SELECT seq, src_file, doc_id,
  CASE WHEN tok IN ('u', 'upd', 'update') THEN 'update' WHEN tok IN ('d', 'del', 'delete') THEN 'delete' ELSE 'insert' END AS op,
  CASE WHEN tok IN ('d', 'del', 'delete') THEN NULL ELSE txt END AS text
FROM c
"""

AGGREGATE_WORD_HISTOGRAM_SQL = r"""
WITH w AS (
  SELECT unnest(CASE WHEN length(line) = 0 THEN [''] WHEN length(regexp_replace(line, '[ \t]+$', '')) = 0 THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[ \t]+$', ''), '[ \t]') END) AS word
  FROM index_changes
), f AS (SELECT word, count(*) AS n FROM w GROUP BY word),
r AS (SELECT n, row_number() OVER (ORDER BY n) - 1 AS i, count(*) OVER () AS c FROM f)
SELECT count(*)::BIGINT AS distinct_values, min(n)::BIGINT AS min_freq,
       max(CASE WHEN i = c // 2 THEN n END)::BIGINT AS median_freq, max(n)::BIGINT AS max_freq,
       avg(n)::DOUBLE AS mean_freq, stddev_pop(n)::DOUBLE AS std_freq
FROM r
"""


def read_marked_records(spark: SparkSession, root: str, begin: str = "<p>", end: str = "</p>",
                        cdata: bool = False) -> DataFrame:
    from storeline.sources.text import marked_records

    return marked_records(read_table(spark, root, "pages").select("page_id", "html"), begin, end, cdata)
