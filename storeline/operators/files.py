"""File-system listing analytics: size distribution, copy planning and
multiset comparison of two listings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.udfs import reduce_groups


def file_size_distribution(files: DataFrame, step: int = 2097152, max_size: int = 134217728) -> DataFrame:
    """Files per ceil(size/step) bucket (oversize files in one last bucket), with bytes and replicated bytes."""
    over = math.ceil(max_size / step) + 1
    bucket = F.when(F.col("size") <= max_size, F.ceil(F.col("size") / F.lit(step))).otherwise(F.lit(over)).cast("bigint")
    g = files.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum(F.col("size") * F.col("replication")).cast("bigint").alias("replicated"),
    )
    return g.select("bucket", (F.col("bucket") * step).cast("bigint").alias("upper_bytes"), "files", "bytes", "replicated")


def manifest_diff(source: DataFrame, target: DataFrame, skip_checksum: bool = False) -> DataFrame:
    """copy / update / skip per source path and delete per target-only path."""
    s = source.select("path", F.col("size").alias("source_size"), F.col("checksum").alias("_sc"), F.lit(True).alias("_s"))
    t = target.select("path", F.col("size").alias("target_size"), F.col("checksum").alias("_tc"), F.lit(True).alias("_t"))
    j = s.join(t, "path", "full")
    same_sum = F.col("_sc").isNull() | F.col("_tc").isNull() | (F.col("_sc") == F.col("_tc"))
    same = (F.col("source_size") == F.col("target_size")) & (F.lit(True) if skip_checksum else same_sum)
    action = (
        F.when(F.col("_s").isNull(), F.lit("delete"))
        .when(F.col("_t").isNull(), F.lit("copy"))
        .when(same, F.lit("skip"))
        .otherwise(F.lit("update"))
    )
    return j.select("path", action.alias("action"), "source_size", "target_size")


def listing_record(path: str = "path", size: str = "size", checksum: str = "checksum") -> Column:
    """Record text 'path<TAB>size<TAB>checksum', a null checksum written as ''."""
    return F.concat_ws("\t", F.col(path), F.col(size).cast("string"), F.coalesce(F.col(checksum), F.lit("")))


def directory_usage(listing: DataFrame) -> DataFrame:
    """Files, directories, bytes and replicated space below every directory of each listing.

    Directories are the listed ones and all that lie above any path, up to the
    root.  Files are summed per directory first, so what travels to the
    directories above grows with the directories, not with the files.
    """
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    is_file, is_dir = F.coalesce(~F.col("is_dir"), F.lit(False)), F.coalesce("is_dir", F.lit(False))
    own = F.when(is_dir, F.col("parts")).otherwise(F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0))))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("files", "dirs", "bytes", "space")]
    direct = listing.withColumn("parts", parts).select(
        "listing", own.alias("parts"), is_file.cast("bigint").alias("files"), F.lit(0).alias("dirs"),
        F.when(is_file, F.col("size")).otherwise(0).alias("bytes"), F.when(is_file, F.col("size") * F.col("replication")).otherwise(0).alias("space"),
    ).groupBy("listing", "parts").agg(*sums)
    with_above = lambda df, *values: df.select("listing", "parts", F.explode(F.sequence(F.lit(0), F.size("parts"))).alias("depth"), *values).withColumn("parts", F.slice("parts", 1, F.col("depth")))
    usage = with_above(direct, "files", "dirs", "bytes", "space").groupBy("listing", "parts").agg(*sums)
    # Every directory is a row by now, and counts once for itself and each one above it.
    own_depth = F.col("depth") == F.col("deepest")
    counted = with_above(usage.withColumn("deepest", F.size("parts")), "deepest", "files", "bytes", "space").select(
        "listing", "parts", F.lit(1).alias("dirs"), *[F.when(own_depth, F.col(c)).otherwise(0).alias(c) for c in ("files", "bytes", "space")])
    return counted.groupBy("listing", "parts").agg(*sums).select("listing", F.concat(F.lit("/"), F.array_join("parts", "/")).alias("path"), "files", "dirs", "bytes", "space")


def compaction_plan(listing: DataFrame, size: int) -> DataFrame:
    """Parts into which to merge each directory's files: listing, directory, part, files, bytes, first_path, last_path.

    Files join a part in path order until it would grow beyond ``size``; a
    larger file has a part of its own.  Hidden files, whose names start with
    '_' or '.', stay out.  Where a part ends depends on all earlier ones, so a
    directory passes through one task, as a stream.
    """
    def parts(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
        found = []
        for f in frames:
            paths, total = f["path"].to_numpy(), np.concatenate([[0], f["size"].to_numpy().cumsum()])
            at = 0
            while at < len(paths):
                if found:  # as many more files as fit into the current part
                    part = found[-1]
                    end = int(np.searchsorted(total, total[at] + max(size - part["bytes"], -1), "right")) - 1
                    if part["bytes"] == 0:
                        end = max(end, int(np.searchsorted(total, total[at], "right")))
                    end = min(max(end, at), len(paths))
                if not found or end == at:
                    found.append({"part": len(found), "files": 0, "bytes": 0, "first_path": paths[at]})
                    continue
                part |= {"files": part["files"] + end - at, "bytes": part["bytes"] + int(total[end] - total[at]), "last_path": paths[end - 1]}
                at = end
        return pd.DataFrame(found).assign(listing=f["listing"].iloc[0], directory=f["directory"].iloc[0])[columns]

    columns = ["listing", "directory", "part", "files", "bytes", "first_path", "last_path"]
    name = F.substring_index("path", "/", -1)
    directory = F.when(F.instr("path", "/") > 0, F.substring("path", F.lit(1), F.length("path") - F.length(name) - 1)).otherwise("")
    shown = listing.where(~F.col("is_dir") & ~name.startswith("_") & ~name.startswith(".")).select("listing", directory.alias("directory"), "path", "size")
    return reduce_groups(shown, ["listing", "directory"], parts, ["path"],
                         "listing string, directory string, part long, files long, bytes long, first_path string, last_path string")
