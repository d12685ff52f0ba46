"""Stored tables join in the order they lie in."""

import re

from storeline.operators.stored_joins import store_for_joins, stored_tables


def test_three_stored_tables_join_without_shuffle_or_sort(spark, capsys):
    data = [{k: k * n for k in range(0, 200, n)} for n in (1, 2, 5)]
    names = [store_for_joins(spark.createDataFrame(list(d.items()), f"k long, v{i} long"), "k", 4) for i, d in enumerate(data)]
    a, b, c = stored_tables(spark, *names)
    joined = a.join(b, "k").join(c.groupBy("k").sum("v2"), "k")
    joined.explain()
    plan = capsys.readouterr().out
    assert len(re.findall("SortMergeJoin", plan)) == 2 and not re.findall(r"Exchange|\bSort \[", plan)
    assert sorted(map(tuple, joined.collect())) == [(k, *(d[k] for d in data)) for k in range(0, 200, 10)]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
