"""Text files that keep growing, as a stream of their new lines.

``spark.readStream.format("growing_lines").load(folder)`` yields path,
byte_offset and line.  The stream's offset holds the size of each file that a
run has seen, so a later run reads only what was added since.  A line belongs
to the run in which its newline arrives; until then it waits.  A file whose
first line has changed, or that has shrunk, is a new file under an old name
and is read from its start.

Files can be anywhere that ``pyarrow.fs`` opens.  Names that start with ``_``
or ``.`` are skipped.  The offset takes about a hundred bytes for each file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Added bytes that one task reads, of one large file or several small ones.
TASK_BYTES = 64 << 20
#: Opening a file counts as reading so many bytes.
OPEN_BYTES = 128 << 10
#: Bytes read at a time.
READ_BYTES = 1 << 20


def first_line_digest(file: pa.NativeFile) -> str:
    """A digest of the first line; empty while its newline is missing."""
    digest = hashlib.md5()
    while data := file.read(READ_BYTES):
        line, newline, _ = data.partition(b"\n")
        digest.update(line)
        if newline:
            return digest.hexdigest()
    return ""


def line_start(file: pa.NativeFile, at: int) -> int:
    """Where the line starts that the byte before ``at`` belongs to, or ``at`` itself after a newline."""
    while at:
        first = max(0, at - READ_BYTES)
        found = file.read_at(at - first, first).rfind(b"\n")
        if found >= 0:
            return first + found + 1
        at = first
    return 0


def lines_ending_in(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[list[int], list[str]]]:
    """Offsets and texts of the lines whose newline lies in the bytes from ``start`` up to ``end``."""
    at = line_start(file, start)
    rest, place = [], at
    while place < end and (data := file.read_at(min(READ_BYTES, end - place), place)):
        place += len(data)
        done, newline, unfinished = data.rpartition(b"\n")
        if newline:
            offsets, lines = [], b"".join([*rest, done]).split(b"\n")
            for line in lines:
                offsets.append(at)
                at += len(line) + 1
            yield offsets, [line.decode("utf-8", "replace") for line in lines]
            rest = []
        rest.append(unfinished)


def to_batch(paths: list[str], offsets: list[int], lines: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(paths, pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.string())], ["path", "byte_offset", "line"])


class AddedBytes(InputPartition):
    """Ranges of bytes (path, start, end) for one task."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.seen: dict[str, tuple[int, int, str]] = {}

    def files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder) if ":/" in self.folder else (fs.LocalFileSystem(), self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Each file's size and first line.  Only files that changed since the last call are opened."""
        store, folder = self.files()
        now = {}
        for f in store.get_file_info(fs.FileSelector(folder, recursive=True)):
            if f.is_file and not any(p[0] in "_." for p in f.path[len(folder) :].split("/") if p):
                known = self.seen.get(f.path)
                if not known or known[:2] != (f.size, f.mtime_ns):
                    with store.open_input_file(f.path) as file:
                        known = f.size, f.mtime_ns, first_line_digest(file)
                now[f.path] = known
        self.seen = now
        # The folder has an entry too, so a stream makes a first run even where there are no files yet.
        return {"": [0, ""]} | {path: [size, digest] for path, (size, _, digest) in sorted(now.items())}

    def partitions(self, start: dict, end: dict) -> list[AddedBytes]:
        tasks, room = [], 0
        for path, (size, digest) in end.items():
            read, known = start.get(path, (0, ""))
            at = read if digest == known and size >= read else 0
            while digest and at < size:
                if room <= OPEN_BYTES:
                    tasks.append([])
                    room = TASK_BYTES + OPEN_BYTES
                upto = min(size, at + room - OPEN_BYTES)
                tasks[-1].append((path, at, upto))
                room, at = room - OPEN_BYTES - (upto - at), upto
        return [AddedBytes(ranges) for ranges in tasks]

    def read(self, partition: AddedBytes) -> Iterator[pa.RecordBatch]:
        store, _ = self.files()
        paths, places, texts, size = [], [], [], 0
        for path, start, end in partition.ranges:
            with store.open_input_file(path) as file:
                for offsets, lines in lines_ending_in(file, start, end):
                    paths += [path] * len(lines)
                    places += offsets
                    texts += lines
                    size += sum(map(len, lines)) + len(lines)
                    if size >= READ_BYTES // 2:
                        yield to_batch(paths, places, texts)
                        paths, places, texts, size = [], [], [], 0
        if texts:
            yield to_batch(paths, places, texts)

    def commit(self, end: dict) -> None:
        pass


class GrowingLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "path string, byte_offset long, line string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(GrowingLines)
