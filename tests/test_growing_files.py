"""Following text files that grow, are cut off within a line, or are replaced."""

import random

import pytest
from pyarrow import fs

from storeline.sources import growing
from storeline.streaming import jobs


def read_new(folder, start):
    """One run from the offset ``start``, as a stream makes it after a restart."""
    reader = growing.GrowingLinesReader(str(folder))
    end = reader.latestOffset()
    rows = [r for p in reader.partitions(start, end) for b in reader.read(p) for r in zip(*(c.to_pylist() for c in b.columns))]
    return end, rows


@pytest.mark.parametrize("task_bytes,read_bytes", [(64 << 20, 1 << 20), (7, 3)])
def test_any_growth_gives_each_line_once(tmp_path, monkeypatch, task_bytes, read_bytes):
    monkeypatch.setattr(growing, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(growing, "READ_BYTES", read_bytes)
    rnd = random.Random(1)
    texts = ["\n".join(rnd.choice(["", "é" * 9, "ab", "line " * 5]) for _ in range(60)) + "\n" for _ in range(3)]
    offset, got = {}, []
    for step in range(21):
        for i, text in enumerate(texts):
            data = text.encode()
            (tmp_path / f"{i}.log").write_bytes(data[: len(data) * step // 20])
        offset, rows = read_new(tmp_path, offset)
        got += rows
    for i, text in enumerate(texts):
        own = sorted((at, line) for path, at, line in got if path.endswith(f"{i}.log"))
        assert [line for _, line in own] == text.split("\n")[:-1]
        assert all(text.encode()[at:].startswith(line.encode() + b"\n") for at, line in own)


def test_only_added_bytes_and_replaced_files_are_read(tmp_path):
    a, b = tmp_path / "a.log", tmp_path / "b.log"
    (tmp_path / "_hidden").write_text("no\n")
    a.write_text("one\ntwo\nthr"), b.write_text("first\n")
    offset, rows = read_new(tmp_path, {})
    assert [r[2] for r in rows] == ["one", "two", "first"]
    assert read_new(tmp_path, offset) == (offset, [])
    a.write_text("one\ntwo\nthree\n"), b.write_text("other start\nmore\n")
    offset, rows = read_new(tmp_path, offset)
    assert [r[1:] for r in rows] == [(8, "three"), (0, "other start"), (12, "more")]
    assert isinstance(growing.GrowingLinesReader(f"file://{tmp_path}").files()[0], fs.LocalFileSystem)


def test_many_small_files_are_read_by_several_tasks(tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "TASK_BYTES", 10 * growing.OPEN_BYTES)
    for i in range(100):
        (tmp_path / f"{i}.log").write_text(f"{i}\n")
    reader = growing.GrowingLinesReader(str(tmp_path))
    tasks = reader.partitions({}, reader.latestOffset())
    assert 8 < len(tasks) < 13 and sum(len(t.ranges) for t in tasks) == 100
    batches = [list(reader.read(t)) for t in tasks]
    assert all(len(b) == 1 for b in batches)
    assert sorted(int(line) for b in batches for line in b[0]["line"].to_pylist()) == list(range(100))


def test_level_counts_survive_restarts(spark, tmp_path):
    # Made up for the test.
    (tmp_path / "logs").mkdir()
    assert jobs.log_levels_stream(spark, str(tmp_path / "logs"), str(tmp_path / "out")).count() == 0
    log = tmp_path / "logs" / "host=web 1" / "daemon.log"
    log.parent.mkdir(parents=True)
    lines = [f"2026-01-02 0{i % 3}:10:00,123 {'WARN' if i % 4 == 0 else 'INFO'} node.Daemon: message {i}\n" for i in range(24)] + ["no log line\n"]
    text = "".join(lines)
    for upto in (0, 700, 701, len(text)):
        log.write_text(text[:upto])
        counts = jobs.log_levels_stream(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    got = {(r.hour.hour, r.host, r.level): r.n for r in counts.collect()}
    assert got == {(h, "web 1", level): sum(i % 3 == h and (i % 4 == 0) == (level == "WARN") for i in range(24)) for h in range(3) for level in ("WARN", "INFO")}
