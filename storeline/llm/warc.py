"""Web pages as WARC archives, and archives back as records.

A record ends with two line breaks, and the next one starts with the line
``WARC/1.0``.  Spark's text writer and reader take such strings as line
separators, so archives are written and read in parallel on any file system.
Files are compressed with gzip, as archives of web pages usually are, and end
after a fixed number of records.

A page may itself hold text that looks like the start of a record.  So every
place that looks like one is only a candidate, which names its successor: its
own offset plus the length that its header declares.  Starting from the
beginning of each file, pointer jumping follows this chain in a number of
steps that grows with the logarithm of the records, and only candidates on
the chain are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import read
from storeline.session import cut_lineage, run_dir

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payloads of at least this many bytes are stored once.
SHARED_BYTES = 1000
#: Records after which a file ends; a compressed file is read by one task.
FILE_RECORDS = 20_000
RECORD_DATE = "2026-01-01T00:00:00Z"


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each of ``pages`` (page_id, url, html).

    Of equal payloads of at least 1,000 bytes, the one with the largest
    page_id is stored as a response; the others are revisits that name it.  A
    null html is an empty payload, and a null url an empty address.  Rows
    without a page_id cannot be named and are left out, and of rows that repeat
    one, all become records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null").withColumn("digest", F.sha1("html"))
    digests = pages.select("page_id", "digest", F.octet_length("html").alias("bytes")).where(F.col("bytes") >= SHARED_BYTES)
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("first")).where("first < stored")
    revisits = digests.join(stored.select("digest", "stored"), "digest").where("page_id < stored").select("page_id", "digest", "stored").distinct()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    length = F.octet_length("html").cast("string")
    is_revisit = F.col("stored").isNotNull()
    head = F.concat(
        F.lit(VERSION.strip()),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(RECORD_DATE)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", length),
        F.when(is_revisit, line("WARC-Refers-To", record_id(F.col("stored")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(is_revisit, "0").otherwise(length)),
        F.lit(END),
    )
    records = pages.join(revisits, ["page_id", "digest"], "left").select(F.concat(head, F.when(is_revisit, "").otherwise(F.col("html"))))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """All places in the archives that look like records: file, block, place, record.

    ``file`` is a hash of the file's path, as paths would fill the shuffles.
    ``record`` is what follows the first line, up to the next candidate.
    ``place`` orders the candidates of a block, the part of a file that one
    task reads.
    """
    parts = spark.read.option("lineSep", END + VERSION).text(path)
    at_start = (F.col("_metadata.file_block_start") == 0) & F.col("value").startswith(VERSION)
    return parts.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.when(at_start, F.expr(f"substring(value, {len(VERSION) + 1})")).otherwise(F.col("value")).alias("record"),
    )


def parsed(found: DataFrame) -> DataFrame:
    """Sizes, header fields and the digest of the payload; the digest is null where the payload runs past the next candidate."""
    found = found.withColumn("cut", F.instr("record", END))
    found = found.withColumn("head", F.expr("if(cut > 0, left(record, cut - 1), '')")).withColumn("size", F.octet_length("record"))
    field = lambda name: F.regexp_extract("head", rf"(?:^|\n){name}: ?([^\r\n]*)", 1)
    found = found.withColumn("skipped", F.octet_length("head") + len(END)).withColumn("length", field("Content-Length").try_cast("long"))
    return found.select(
        "file", "block", "place", "size", "skipped", F.when(F.col("cut") > 0, F.col("length")).alias("length"),
        F.regexp_extract(field("WARC-Record-ID"), "([0-9-]+)>$", 1).try_cast("long").alias("page_id"),
        F.regexp_extract(field("WARC-Refers-To"), "([0-9-]+)>$", 1).try_cast("long").alias("refers_to"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Payload-Length").try_cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 6, 40).alias("named_digest"),
        F.when(F.col("size") - F.col("skipped") >= F.col("length"), F.sha1(part("record", "skipped", "length"))).alias("digest"),
    )


def part(text: str, skipped: str, length: str) -> Column:
    """``length`` bytes of a text after the first ``skipped``."""
    return F.expr(f"substring(cast({text} as binary), cast({skipped} + 1 as int), cast({length} as int))")


def with_offsets(found: DataFrame) -> DataFrame:
    """Add ``offset``, where each candidate starts in its file.  Needs file, block, place and size."""
    step = F.col("size") + len(END) + len(VERSION)
    blocks = found.groupBy("file", "block").agg(F.sum(step).alias("length_of_block"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("length_of_block").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum(step).over(Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("so_far", so_far - step).join(blocks, ["file", "block"]).withColumn("offset", F.col("before") + F.col("so_far")).drop("so_far", "before")


def on_chain(jumps: DataFrame) -> DataFrame:
    """``jumps`` (file, offset, successor) -> (file, offset) of those that the chain from offset 0 reaches.

    In each step all that are reached so far reach as many again, and every
    jump then doubles its length, until none stays within its file.
    """
    reached = jumps.where("offset = 0").select("file", "offset")
    places = jumps.select("file", F.col("offset").alias("successor"))
    jumps = cut_lineage(jumps.join(places, ["file", "successor"], "left_semi").select("file", "offset", "successor"))
    while not jumps.isEmpty():
        reached = cut_lineage(reached.union(reached.join(jumps, ["file", "offset"]).select("file", F.col("successor").alias("offset"))))
        further = jumps.select("file", F.col("offset").alias("successor"), F.col("successor").alias("end"))
        jumps = cut_lineage(jumps.join(further, ["file", "successor"]).select("file", "offset", F.col("end").alias("successor")))
    return reached


def long_payload_digests(spark: SparkSession, path: str, all_candidates: DataFrame, records: DataFrame) -> DataFrame:
    """(file, offset, digest) of the records whose payload holds text that looks like records, put together again."""
    broken = records.where("digest is null").select("file", "offset", "skipped", "length")
    affected = broken.select("file").distinct()
    # Each candidate belongs to the last record that starts at or before it.
    starts = records.select("file", "offset", F.col("offset").alias("start"))
    owner = F.last("start", ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = all_candidates.select("file", "offset").join(affected, "file", "left_semi").join(starts, ["file", "offset"], "left").select("file", "offset", owner.alias("start"))
    owned = owned.join(broken.select("file", F.col("offset").alias("start"), "skipped", "length"), ["file", "start"])
    texts = with_offsets(candidates(spark, path).join(affected, "file", "left_semi").withColumn("size", F.octet_length("record"))).select("file", "offset", "record")
    whole = texts.join(owned, ["file", "offset"]).groupBy("file", "start", "skipped", "length").agg(F.array_sort(F.collect_list(F.struct("offset", "record"))).alias("parts"))
    whole = whole.withColumn("text", F.array_join("parts.record", END + VERSION))
    return whole.select("file", F.col("start").alias("offset"), F.sha1(part("text", "skipped", "length")).alias("long_digest"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digests of responses are computed from the payloads as read; revisits hold
    none and keep the digest that their header names.
    """
    found = cut_lineage(with_offsets(parsed(candidates(spark, path))))
    successor = F.col("offset") + len(VERSION) + F.col("skipped") + F.col("length") + len(END)
    chain = on_chain(found.where("length is not null").select("file", "offset", successor.alias("successor")))
    records = cut_lineage(found.join(chain, ["file", "offset"], "left_semi")).withColumn("long_digest", F.lit(None).cast("string"))
    if not records.where("digest is null").isEmpty():  # else no payload need be read again
        records = records.drop("long_digest").join(long_payload_digests(spark, path, found, records), ["file", "offset"], "left")
    is_revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id", F.when(is_revisit, F.col("payload_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(is_revisit, F.col("named_digest")).otherwise(F.coalesce("digest", "long_digest")).alias("payload_digest"), "record_type", "refers_to",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and read the records back."""
    path = run_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    return read_archives(spark, path)
