"""User functions over DataFrames: row expansion with per-task setup,
ordered group reduction, mergeable custom aggregates, step chains and
piping rows through an external command.

Python runs only in Arrow batches;
column expressions remain the first choice for anything Spark can express.
"""

from __future__ import annotations

import itertools
import shlex
import subprocess
import sys
import threading
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.fields import split_first

#: Bytes of a program's output that are taken at a time.
PIPE_BYTES = 1 << 20
#: Groups whose results are handed back to Spark at a time.
RESULTS = 100

# User functions wrapped here travel with the job by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
             setup: Callable[[], object] | None = None) -> DataFrame:
    """Zero or more output rows per input row: ``fn(batch, context)`` per Arrow batch.

    ``setup()`` runs once per task and its result is passed to every call.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else None
        for b in batches:
            out = fn(b, ctx)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Each batch's stretches of rows with equal keys, and those keys."""
    for b in batches:
        numbers = b.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1), len(b)]
        for first, end in zip(cuts, cuts[1:]):
            if first < end:
                yield tuple(None if pd.isna(v) else v for v in b[keys].iloc[first]), b.iloc[first:end]


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[Iterator[pd.DataFrame]], pd.DataFrame],
                  order: Sequence[str], schema: str) -> DataFrame:
    """``fn`` over each group's rows sorted by ``order``.

    ``fn`` gets the group as a stream of frames, so a group may be much larger
    than memory.  Frames that it leaves unread are skipped.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (fn(frame for _, frame in group) for _, group in itertools.groupby(_runs(batches, keys), key=lambda run: run[0]))
        while some := list(itertools.islice(results, RESULTS)):
            yield pd.concat(some, ignore_index=True)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def custom_aggregate(df: DataFrame, keys: Sequence[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                     merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str, schema: str) -> DataFrame:
    """A mergeable aggregate: per-batch partial states, then one merge per key.

    ``partial(batch)`` returns partial-state rows (keys plus state columns)
    for the keys of one Arrow batch; ``merge(states)`` combines all partial
    states of one key.  A key holds at most one state row per batch, so the
    merge step never sees the raw rows of a hot key.
    """
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield partial(b)

    states = df.mapInPandas(part, partial_schema)
    return states.groupBy(*keys).applyInPandas(merge, schema)


def chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply steps in order as one plan (Spark fuses the row steps into its stages)."""
    for s in steps:
        df = df.transform(s)
    return df


def _run(command: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed lines to one run of ``command`` while reading what it prints, both a batch at a time."""
    first = next((b for b in batches if b.num_rows), None)
    if first is None:  # nothing to do, so the program is not started
        return
    faults = []
    with subprocess.Popen(command, shell=True, stdin=subprocess.PIPE, stdout=subprocess.PIPE) as process:

        def feed() -> None:
            try:
                with process.stdin as to:
                    for batch in itertools.chain([first], batches):
                        if batch.num_rows:
                            to.write("\n".join(line or "" for line in batch.column(0).to_pylist()).encode() + b"\n")
            except BrokenPipeError:
                pass  # the program has read all it wants; its exit code says whether it succeeded
            except Exception as e:
                faults.append(e)

        feeder = threading.Thread(target=feed, daemon=True)
        feeder.start()
        while lines := process.stdout.readlines(PIPE_BYTES):
            yield pa.record_batch([pa.array([x.removesuffix(b"\n").decode("utf-8", "replace") for x in lines], pa.string())], ["value"])
        feeder.join()
    if faults:
        raise faults[0]
    if process.returncode:
        raise RuntimeError(f"{command!r} ended with exit code {process.returncode}")


def through_command(lines: DataFrame, command: list[str] | str) -> DataFrame:
    """What ``command`` prints (value) when it reads ``lines`` (one text column), run once for each task that has any."""
    text = command if isinstance(command, str) else shlex.join(command)
    return lines.mapInArrow(lambda batches: _run(text, batches), "value string")


def pipe(df: DataFrame, command: list[str] | str, columns: Sequence[str], out_columns: Sequence[str]) -> DataFrame:
    """Rows as tab-joined lines through ``command`` per partition; output lines split at tabs into ``out_columns``.

    A non-zero exit of the command fails the task.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    parts = F.split(F.col("value"), "\t", len(out_columns))
    return through_command(df.select(line.alias("line")), command).select(*[F.get(parts, i).alias(c) for i, c in enumerate(out_columns)])


def external_map_reduce(lines: DataFrame, map_command: list[str] | str, reduce_command: list[str] | str) -> DataFrame:
    """``lines`` (one text column) through two programs: key, value.

    What the first program prints is split at the first tab.  The second one
    reads ``key<TAB>value`` lines in ascending byte order of the keys, and all
    lines of a key reach the same run of it, as a stream that is never held in
    memory whole.  A program that ends with an exit code other than 0 fails
    the job.
    """
    key, value = split_first(F.col("value"), "\t")
    pairs = through_command(lines, map_command).select(key.alias("key"), value.alias("value"))
    grouped = pairs.repartition("key").sortWithinPartitions("key").select(F.concat_ws("\t", "key", "value"))
    return through_command(grouped, reduce_command).select(key.alias("key"), value.alias("value"))
