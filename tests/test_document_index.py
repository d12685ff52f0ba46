"""Loading changes in parts against applying them one by one in plain Python."""

import os
import random

import pytest

from storeline.operators import document_index


def plain_index(changes, batches, shards):
    versions, added_ever, report = {}, 0, []
    for batch in batches:
        added = removed = 0
        for seq in batch:
            doc, op, text = changes[seq]
            if op != "insert":
                gone = [v for v in versions if v[0] == doc]
                removed += len(gone)
                for v in gone:
                    del versions[v]
            if op != "delete":
                versions[doc, seq] = (added_ever % shards, text)
                added, added_ever = added + 1, added_ever + 1
        if batch:
            report.append((added, removed, len({d for d, _ in versions}), [sum(s == k for s, _ in versions.values()) for k in range(shards)]))
    found = {(shard, doc, seq, term, text.split().count(term)) for (doc, seq), (shard, text) in versions.items() for term in text.split()}
    return report, found


@pytest.mark.parametrize("cuts", [[60], [7, 7, 20, 41, 60]])
def test_parts_give_the_same_index_as_one_load(spark, tmp_path, cuts):
    rnd = random.Random(2)
    changes = [(rnd.choice("abcdef"), rnd.choice(["insert", "update", "delete"]), " ".join(rnd.choice(["x", "yy", "z"]) for _ in range(rnd.randrange(5)))) for _ in range(60)]
    batches = [list(range(a, b)) for a, b in zip([0, *cuts], cuts)]
    path = str(tmp_path / "index")
    for i, batch in enumerate([*batches, batches[0]]):  # the first one comes again at the end
        rows = spark.createDataFrame([(seq, *changes[seq]) for seq in batch], "seq long, doc_id string, op string, text string")
        document_index.load_batch(rows, path, i % len(batches), 3)
    report, found = plain_index(changes, batches, 3)
    assert [tuple(r) for r in document_index.loads(spark, path).orderBy("batch").select("added", "removed", "documents", "shard_versions").collect()] == report
    assert set(map(tuple, document_index.postings(spark, path).collect())) == found


def test_only_shards_with_new_versions_are_written(spark, tmp_path):
    path = str(tmp_path / "index")
    schema = "seq long, doc_id string, op string, text string"
    document_index.load_batch(spark.createDataFrame([(i, f"d{i}", "insert", "word") for i in range(4)], schema), path, 0, 4)
    document_index.load_batch(spark.createDataFrame([(4, "d2", "delete", None), (5, "new", "insert", "word")], schema), path, 1, 4)
    load = document_index.loads(spark, path).where("batch = 1").first().load
    assert [f for f in os.listdir(f"{path}/postings/load={load}") if f.startswith("shard")] == ["shard=0"]
    assert {r.doc_id for r in document_index.postings(spark, path).collect()} == {"d0", "d1", "d3", "new"}
