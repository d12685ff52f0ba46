"""Functions that crash on some lines, and programs whose output names its own totals."""

import os
import statistics
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from storeline.operators import aggregates, skipping

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fragile(line: str):
    """Made up for the test: fails in every way that a function can."""
    if line == "raise":
        raise ValueError("bad line")
    if line == "exit":
        os._exit(3)
    if line == "quit":
        sys.exit()
    if line == "hang":
        time.sleep(60)
    if line == "number":
        return 5
    return None if line == "none" else line.upper()


@pytest.mark.parametrize("partitions", [1, 5])
def test_crashing_lines_are_set_aside_and_no_others(spark, tmp_path, partitions):
    lines = ["a\tb", "raise", "exit", "exit", "", "quit", "hang", "é" * 90_000, "number", "none", "last", None, "exit"]
    lines += [f"line {i}" if i % 50 else "exit" for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string").repartition(partitions)
    out = skipping.store_and_report(skipping.apply_or_skip(rows, "line", fragile, 2), str(tmp_path))
    got = {r.i: (r.skipped, r.result) for r in out.collect()}
    bad = {"raise", "exit", "quit", "hang", "number"}
    assert got == {i: (line in bad, None if line in bad or line == "none" else (line or "").upper()) for i, line in enumerate(lines)}
    errors = {r.line: r.error for r in spark.read.parquet(f"{tmp_path}/skipped").collect()}
    assert errors["raise"] == "ValueError: bad line" and errors["exit"].endswith("exit code 3") and errors["hang"].startswith("no answer")
    assert spark.read.json(f"{tmp_path}/report").first().asDict() == {"rows": len(lines), "skipped": sum(line in bad for line in lines)}


def test_records_name_their_own_totals(spark):
    values = ["7", "-3", "7", "9223372036854775807", "12", "7", "12"]
    printed = [f"{kind}:a:b\t{v}" for kind in ("longvaluesum", "LONGVALUEMAX", "LongValueMin", "StringValueMax", "StringValueMin", "UniqValueCount", "ValueHistogram") for v in values]
    printed += ["DoubleValueSum:\t1.5", "DoubleValueSum:\t-0.25", "StringValueMax:x\t", "ValueHistogram:one\t\t"]
    aside = ["", "no colon\t1", "Unknown:a\t1", "LongValueSum:a\tx", "LongValueSum:a\t1.5", "LongValueSum:a\t", "LongValueSum:a", "DoubleValueSum:a\tx", "a\tLongValueSum:b"]
    records = aggregates.printed_records(spark.createDataFrame([(p,) for p in printed + aside], "value string"))
    assert sorted(r.line for r in records.where("type is null").collect()) == sorted(aside)
    got = {(r.type, r.id): r.value for r in aggregates.totals_by_named_kind(records.where("type is not null")).collect()}
    numbers, frequencies = [int(v) for v in values], [1, 1, 2, 3]
    histogram = got.pop(("ValueHistogram", "a:b")).split("\t")
    assert histogram[:5] == ["4", "1", "2", "3", "1.75"] and float(histogram[5]) == pytest.approx(statistics.pstdev(frequencies))
    assert got == {
        ("LongValueSum", "a:b"): str(sum(numbers)), ("LongValueMax", "a:b"): str(max(numbers)), ("LongValueMin", "a:b"): "-3",
        ("StringValueMax", "a:b"): max(values), ("StringValueMin", "a:b"): min(values), ("UniqValueCount", "a:b"): "4",
        ("DoubleValueSum", ""): "1.25", ("StringValueMax", "x"): "", ("ValueHistogram", "one"): "1\t1\t1\t1\t1.0\t0.0",
    }
