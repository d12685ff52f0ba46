"""Reading the tables these operators work on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


#: Documents that pass to Python at a time.  Spark's usual 10,000 take much memory where texts are long.
DOCUMENTS_PER_BATCH = 1000


def pass_few_texts(spark: SparkSession) -> None:
    """From now on, the session hands documents to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``, one file or a folder of files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in pieces whose texts take about ``most`` bytes; a longer text has a piece of its own."""
    for batch in batches:
        ends, first = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch[column]), 0).cast(pa.int64())).to_numpy(), 0
        while first < batch.num_rows:
            last = max(first + 1, int(ends.searchsorted(most + (ends[first - 1] if first else 0), "right")))
            yield batch.slice(first, last - first)
            first = last
