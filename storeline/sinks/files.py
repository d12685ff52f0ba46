"""File sinks: text, key-value text, routed folders, named outputs and stored tables.

Writers never delete anything they did not create: ``materialize`` either
refuses an existing path (the default) or replaces it only when the caller
asks for ``overwrite`` on a path it owns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.session import stored


#: How many folders' files a task may keep open at a time.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def materialize(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: Sequence[str] = (), folders: int = 0) -> None:
    """Store a table.  ``errorifexists`` refuses an existing output; ``overwrite`` replaces it.

    Where ``partition_by`` makes only a few ``folders``, their number spares
    tasks from sorting their rows by folder, which takes memory for all of them.
    """
    w, conf = df.write.mode(mode).format(fmt), df.sparkSession.conf
    if partition_by:
        w = w.partitionBy(*partition_by)
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(folders or before))
    try:
        w.save(path)
    finally:
        conf.set(OPEN_FILES, before)


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column, sep: str = "\t") -> DataFrame:
    """``key sep value`` per row; a null side drops the separator, two nulls drop the row."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    k, v = k.cast("string"), v.cast("string")
    line = (
        F.when(k.isNotNull() & v.isNotNull(), F.concat(k, F.lit(sep), v))
        .when(k.isNotNull(), k)
        .otherwise(v)
    )
    return df.select(line.alias("line")).filter(F.col("line").isNotNull())


def write_key_value(df: DataFrame, path: str, key, value, sep: str = "\t", codec: str | None = None,
                    mode: str = "errorifexists") -> None:
    """Write key-value rows as text lines, optionally compressed (e.g. codec='gzip')."""
    w = key_value_lines(df, key, value, sep).write.mode(mode)
    if codec and codec != "none":
        w = w.option("compression", codec)
    w.text(path)


#: Hadoop's type for each column type that binary key-value files may hold.
WRITABLES = {"string": "Text", "bigint": "LongWritable", "int": "IntWritable", "double": "DoubleWritable", "binary": "BytesWritable"}


def write_sequence(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write two columns as binary key-value files (Hadoop sequence files), one file per partition.

    Rows with a null key or value are left out, as the format has no nulls.
    Rows stay in the JVM, so that small numbers keep their 64-bit type.
    """
    jvm, pairs = df.sparkSession._jvm, df.select(F.col(key).alias("_1"), F.col(value).alias("_2")).dropna()
    encoders = {"string": "STRING", "bigint": "LONG", "int": "INT", "double": "DOUBLE", "binary": "BINARY"}
    kinds = [f.dataType.simpleString() for f in pairs.schema]
    typed = getattr(pairs._jdf, "as")(jvm.org.apache.spark.sql.Encoders.tuple(*[getattr(jvm.org.apache.spark.sql.Encoders, encoders[k])() for k in kinds]))
    writable, any_class = jvm.org.apache.spark.api.python.JavaToWritableConverter(), jvm.scala.reflect.ClassTag.Object()
    records = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(typed.rdd(), writable, writable)
    classes = [*(f"org.apache.hadoop.io.{WRITABLES[k]}" for k in kinds), "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"]
    jvm.org.apache.spark.api.java.JavaPairRDD(records, any_class, any_class).saveAsNewAPIHadoopFile(path, *map(jvm.java.lang.Class.forName, classes))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                    codec: str | None = None) -> None:
    """Write all columns as separator-joined text without quoting; nulls become ''."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    w = df.select(line.alias("value")).write.mode(mode)
    if codec:
        w = w.option("compression", codec)
    w.text(path)


def write_routed(df: DataFrame, path: str, route: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """One folder per value of ``route`` (``route=value``), the folder derived from each record."""
    df.write.mode(mode).format(fmt).partitionBy(route).save(path)


#: Partition column that holds a row's folder while a mirrored tree is written.
PLACE = "_place"


def _folder(source: Column, legs: int) -> Column:
    """The last ``legs`` parts of a path, each written so that file systems and Spark's readers take any text as a name."""
    parts = F.filter(F.split(source, "/"), lambda part: part != "")
    last = F.slice(parts, F.greatest(F.size(parts) - legs + 1, F.lit(1)), legs)
    name = lambda part: F.replace(F.replace(F.url_encode(part), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    shown = lambda part: F.regexp_replace(F.regexp_replace(name(part), r"^\.", "%2E"), "^_", "%5F")
    return F.array_join(F.transform(last, shown), "/")


def write_mirrored(df: DataFrame, path: str, source: str, legs: int) -> None:
    """Write each row to the folder below ``path`` that the last ``legs`` parts of its ``source`` path name.

    Spark brings the rows of a place together in tasks of bounded size, so a
    task sorts few rows and a place gets few files.  The folders then get their
    nested names, one rename each.  Rows whose source has no parts stay in a
    folder of their own.
    """
    df.withColumn(PLACE, _folder(F.col(source), legs)).hint("rebalance", PLACE).write.partitionBy(PLACE).parquet(path)
    jvm = df.sparkSession._jvm
    to_path = jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    written = [s.getPath().getName() for s in fs.listStatus(to_path(path)) if s.isDirectory()]
    places = {unquote(name.removeprefix(f"{PLACE}=")): name for name in written if not name.endswith("=__HIVE_DEFAULT_PARTITION__")}
    for place in sorted(places):  # a folder comes before those within it
        target = to_path(f"{path}/{place}")
        fs.mkdirs(target.getParent())
        if not fs.rename(to_path(f"{path}/{places[place]}"), target):
            raise OSError(f"{places[place]} could not be renamed to {place} in {path}")


def read_mirrored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a tree written by :func:`write_mirrored`, with ``path``: the parts that name their folder, joined by '/'."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getRawPath() + "/"
    file = F.col("_metadata.file_path")
    folder = F.regexp_replace(F.substring(file, F.instr(file, root) + len(root), F.length(file)), "/?[^/]*$", "")
    place = F.when(folder.startswith(f"{PLACE}="), "").otherwise(F.url_decode(F.url_decode(folder)))
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path).select("*", place.alias("path"))


@dataclass
class NamedOutput:
    """One named output: the rows it takes, its format and writer options."""
    name: str
    condition: Column
    fmt: str
    columns: list = field(default_factory=list)
    options: dict = field(default_factory=dict)


def write_named(df: DataFrame, path: str, outputs: Sequence[NamedOutput], mode: str = "errorifexists") -> dict[str, int]:
    """Write several named outputs, each in its own format, under ``path/<name>``.

    The rows are stored first, so that they are worked out once for all outputs.
    Row counts per output are gathered in one aggregation; an output that
    receives no rows is not written at all, so it leaves no file.
    Returns the counts of the outputs that were written.
    """
    df = stored(df, "named-outputs")
    counts = df.agg(*[F.count_if(o.condition).alias(o.name) for o in outputs]).first().asDict()
    written = {}
    for o in outputs:
        if counts[o.name] == 0:
            continue
        part = df.filter(o.condition)
        if o.columns:
            part = part.select(*o.columns)
        w = part.write.mode(mode).format(o.fmt)
        for k, v in o.options.items():
            w = w.option(k, v)
        w.save(f"{path}/{o.name}")
        written[o.name] = counts[o.name]
    return written


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
