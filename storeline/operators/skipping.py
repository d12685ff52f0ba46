"""User functions that some rows crash: all other rows keep their results.

A task runs the function in a process of its own, which reports each result
before it starts on the next row.  So when the function raises an error, ends
its process or hangs, the row at fault is known at once: it is set aside with
its error, and a new process goes on with the row after it.  A row that only
raises costs nothing extra; one that ends or blocks the process costs one new
process, however many rows a task has.
"""

from __future__ import annotations

import os
import select
import signal
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each result: whether it is one (0), null (1) or an error (2), and the bytes of text that follow.
HEAD = struct.Struct("<BI")
PIPE_BYTES = 1 << 16


def _report(lines: list[str], function: Callable[[str], str | None], to: int) -> None:
    """In the process of its own: write the outcome for each line."""
    for line in lines:
        try:
            result = function(line)
            kind, text = (1, b"") if result is None else (0, result.encode())
        except BaseException as e:
            kind, text = 2, f"{type(e).__name__}: {e}".encode("utf-8", "replace")
        message = memoryview(HEAD.pack(kind, len(text)) + text)
        while message:
            message = message[os.write(to, message) :]


def _outcomes(lines: list[str], function: Callable[[str], str | None], limit: float) -> Iterator[tuple[int, str]]:
    """The outcomes of one process, up to and including the first line that ends or blocks it."""
    from_child, to_parent = os.pipe()
    child = os.fork()
    if not child:
        try:
            os.close(from_child)
            _report(lines, function, to_parent)
        finally:
            os._exit(0)
    os.close(to_parent)
    done, data, status = 0, b"", None
    try:
        while done < len(lines):
            if not select.select([from_child], [], [], limit)[0]:
                status = f"no answer within {limit:g} seconds"
                break
            more = os.read(from_child, PIPE_BYTES)
            if not more:
                break
            data, at = data + more, 0
            while len(data) >= at + HEAD.size:
                kind, size = HEAD.unpack_from(data, at)
                if len(data) < at + HEAD.size + size:
                    break
                yield kind, data[at + HEAD.size : at + HEAD.size + size].decode()
                at, done = at + HEAD.size + size, done + 1
            data = data[at:]
    finally:
        os.close(from_child)
        os.kill(child, signal.SIGKILL)
        code = os.waitstatus_to_exitcode(os.waitpid(child, 0)[1])
    if done < len(lines):
        yield 2, status or f"the process ended with exit code {code}"


def apply_or_skip(rows: DataFrame, column: str, function: Callable[[str], str | None], limit: float) -> DataFrame:
    """``rows`` with ``function`` of a text column: adds skipped, result and error.

    ``skipped`` tells whether the function failed on the row: it raised an
    error, returned something other than text or None, ended its process, or
    took longer than ``limit`` seconds.  ``result`` is then null and ``error``
    says what happened.  A null text is passed on as an empty one.
    """
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "skipped boolean, result string, error string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, found = [line or "" for line in batch[column].to_pylist()], []
            while len(found) < len(lines):
                found += _outcomes(lines[len(found) :], function, limit)
            outcomes = [pa.array([k == 2 for k, _ in found]), pa.array([t if k == 0 else None for k, t in found], pa.string()), pa.array([t if k == 2 else None for k, t in found], pa.string())]
            yield pa.record_batch([*batch.columns, *outcomes], [*batch.schema.names, "skipped", "result", "error"])

    return rows.mapInArrow(run, schema)


def store_and_report(applied: DataFrame, out: str) -> DataFrame:
    """Write all rows to ``out/all``, skipped rows with their errors to ``out/skipped`` and their numbers to ``out/report``; return all rows.

    The function runs once for each row, as all three come from one written table.
    """
    spark = applied.sparkSession
    applied.write.parquet(f"{out}/all")
    stored = spark.read.parquet(f"{out}/all")
    stored.where("skipped").drop("skipped", "result").write.parquet(f"{out}/skipped")
    stored.agg(F.count("*").alias("rows"), F.count_if("skipped").alias("skipped")).write.json(f"{out}/report")
    return stored.drop("error")
