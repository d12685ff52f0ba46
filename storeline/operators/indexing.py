"""Text operators: tokenizing, word counts, pattern counts, document change
feeds and a postings-table index with inserts, updates and deletes.

The index is a table of (term, document) postings rather than index files;
applying a change feed is an anti-join on the documents reset by an update
or delete, followed by a union of the new versions' postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.hashing import utf8_hash32
from storeline.operators.aggregates import histogram_report
from storeline.session import cut_lineage

WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Index terms: maximal runs of Unicode letters, combining marks and decimal digits.
INDEX_TOKEN = r"[\p{L}\p{M}\p{Nd}]+"

#: Bytes of text whose postings one task groups.
TASK_BYTES = 16 << 20

OPS = {"i": "insert", "ins": "insert", "insert": "insert",
       "u": "update", "upd": "update", "update": "update",
       "d": "delete", "del": "delete", "delete": "delete"}


def whitespace_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each whitespace-separated token (case and punctuation kept)."""
    return lines.select(F.explode(whitespace_tokens(F.col(col))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


def single_separator_words(text: Column) -> Column:
    """Split at every single space or tab; trailing empty pieces dropped, an empty text gives one ''."""
    stripped = F.regexp_replace(text, r"[ \t]+\z", "")
    return (F.when(F.length(text) == 0, F.array(F.lit("")))
            .when(F.length(stripped) == 0, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, "[ \t]", -1)))


def word_histogram(lines: DataFrame, col: str = "line") -> DataFrame:
    """Statistics of word frequencies over all lines (see :func:`histogram_report`)."""
    freqs = lines.select(F.explode(single_separator_words(F.col(col))).alias("w")).groupBy("w").agg(
        F.count(F.lit(1)).alias("n"))
    return histogram_report(freqs, [], "n")


def grep_count(lines: DataFrame, pattern: str, group: int = 0, col: str = "line") -> DataFrame:
    """Count of each text emitted by the non-overlapping matches of ``pattern``, most frequent first."""
    m = lines.select(F.explode(F.regexp_extract_all(F.col(col), F.lit(pattern), group)).alias("match"))
    return m.groupBy("match").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc())


def parse_document_changes(changes: DataFrame, keep: Sequence[str] = ("seq", "src_file")) -> DataFrame:
    """'doc_id op text' lines to (doc_id, op, text) plus a ``valid`` flag (a line needs a space)."""
    line = F.col("line")
    p1 = F.instr(line, " ")
    rest = line.substr(p1 + 1, F.length(line) + 1)
    df = changes.select(*keep, "line", (p1 > 0).alias("valid"),
                        F.when(p1 > 0, line.substr(F.lit(1), p1 - 1)).alias("doc_id"), rest.alias("_rest"))
    p2 = F.instr("_rest", " ")
    tok = F.when(p2 > 0, F.col("_rest").substr(F.lit(1), p2 - 1)).otherwise(F.col("_rest"))
    text = F.when(p2 > 0, F.col("_rest").substr(p2 + 1, F.length("_rest") + 1)).otherwise(F.lit(""))
    op_map = F.create_map(*[x for k, v in OPS.items() for x in (F.lit(k), F.lit(v))])
    op = F.coalesce(F.element_at(op_map, tok), F.lit("insert"))
    out = df.withColumn("op", F.when(F.col("valid"), op)).withColumn(
        "text", F.when(F.col("valid") & (F.col("op") != "delete"), text))
    return out.select(*keep, "line", "valid", "doc_id", "op", "text")


def index_terms(text: Column) -> Column:
    """Lower-cased index tokens of a text, in order.

    Each letter has one lower-case letter wherever it stands, so the two that
    ``lower`` maps by context or to a pair are mapped first.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(INDEX_TOKEN), 0), lambda t: F.lower(F.translate(t, "Σİ", "σi")))


def build_inverted_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(term, doc) postings with term frequency and sorted zero-based positions.

    Whole texts are shuffled, by document, as they take less room than their
    postings; these are then grouped where they arise.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    docs = docs.repartition(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES), id_col)
    tok = docs.select(id_col, F.posexplode(index_terms(F.col(text_col))).alias("pos", "term"))
    return tok.groupBy("term", id_col).agg(
        F.count(F.lit(1)).alias("tf"), F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"))


def surviving_versions(changes: DataFrame) -> DataFrame:
    """Versions left after applying changes in seq order to an empty index.

    An update or delete removes every earlier version of its document; an
    update then adds its own.  So a version survives when it is an insert or
    update at or after its document's last update or delete.
    """
    resets = changes.filter(F.col("op").isin("update", "delete")).groupBy("doc_id").agg(
        F.max("seq").alias("_reset"))
    j = changes.filter(F.col("op").isin("insert", "update")).join(resets, "doc_id", "left")
    return j.filter(F.col("_reset").isNull() | (F.col("seq") >= F.col("_reset"))).drop("_reset")


def doc_shard(doc_id: Column, n: int) -> Column:
    """|h| mod n, h the wrapped 31h + byte hash (start 1) of the UTF-8 bytes of the document id."""
    return (F.abs(utf8_hash32(doc_id, start=1)) % n).cast("int")


def update_index(changes: DataFrame, n: int = 4) -> DataFrame:
    """Postings (shard, doc_id, seq, term, tf) of the versions surviving the change feed."""
    live = surviving_versions(changes)
    terms = live.select("doc_id", "seq", F.explode(index_terms(F.col("text"))).alias("term"))
    post = terms.groupBy("doc_id", "seq", "term").agg(F.count(F.lit(1)).alias("tf"))
    return post.select(doc_shard(F.col("doc_id"), n).alias("shard"), "doc_id", "seq", "term", "tf")


def search_terms(url: Column) -> Column:
    """Distinct sorted index terms of the text searched for at ``/search?q=``; empty for other addresses."""
    query = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/search\?([^#]*)", 1)
    text = F.regexp_extract(query, r"(?:^|&)q=([^&]*)", 1)
    whole = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")  # a broken escape stands for itself
    return F.array_sort(F.array_distinct(index_terms(F.url_decode(whole))))


def search_coverage(urls: DataFrame, versions: DataFrame) -> DataFrame:
    """Per distinct search in ``urls`` (url): how often it was made, and how many documents hold all its terms.

    ``versions`` (doc_id, seq, text) are those in the index.  A search meets
    only the versions that hold its rarest term, however common the others are.
    """
    searches = cut_lineage(urls.select(search_terms(F.col("url")).alias("terms")).where(F.size("terms") > 0).groupBy("terms").agg(F.count("*").alias("searches")))
    words = cut_lineage(versions.select("doc_id", "seq", F.array_distinct(index_terms(F.col("text"))).alias("words")))
    postings = words.select("doc_id", "seq", F.explode("words").alias("term"))
    wanted = searches.select("terms", F.explode("terms").alias("term"))
    held = postings.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    rarest = wanted.join(held, "term", "left").groupBy("terms").agg(F.min_by("term", F.struct(F.coalesce("n", F.lit(0)), "term")).alias("term"))
    met = postings.join(rarest, "term").join(words, ["doc_id", "seq"]).where(F.size(F.array_except("terms", "words")) == 0)
    found = met.groupBy("terms").agg(F.countDistinct("doc_id").alias("documents"))
    return searches.join(found, "terms", "left").select(F.array_join("terms", " ").alias("query"), "searches", F.coalesce("documents", F.lit(0)).alias("documents"))
