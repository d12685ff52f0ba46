"""Near duplicates and components against brute force, and winnowing against its definition."""

import random

import numpy as np
from pyspark.sql import functions as F

from storeline.llm import near_duplicates, winnowing
from storeline.llm.components import connected_components


def reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == reachable({n for x in links for n in x}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(spark):
    # Made up for the test: near copies of a few texts, each with some words changed, so that some pairs just pass and others just fail.
    rnd = random.Random(5)
    texts = {}
    for base in range(4):
        words = [f"w{rnd.randrange(500)}" for _ in range(120)]
        for copy in range(60):
            new = list(words)
            for _ in range(rnd.randrange(7)):
                new[rnd.randrange(len(new))] = f"n{rnd.randrange(40)}"
            texts[1000 * base + copy] = " ".join(new)
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    assert 4 < len(set(want.values())) < 200
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_groups_of_odd_documents(odd_documents):
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_documents).collect())
    assert got == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 4), (5, 2, 5), (6, 2, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)]
    assert near_duplicates.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_least_hash_of_each_window():
    text = "".join(random.Random(3).choice("abcd é") for _ in range(700)) + "a" * 200
    hashes, positions = winnowing.winnow(text)
    every = {}
    for i in range(len(text) - winnowing.RUN + 1):
        every[i] = int(winnowing.winnow(text[i : i + winnowing.RUN])[0][0])
    want = sorted({max(range(i, i + winnowing.WINDOW), key=lambda p: (-every[p], p)) for i in range(len(every) - winnowing.WINDOW + 1)})
    assert positions.tolist() == want
    assert hashes.tolist() == [every[p] for p in want]


def test_shared_passages_leave_a_common_hash():
    rnd = random.Random(4)
    other = lambda n: "".join(rnd.choice("efghij ") for _ in range(n))
    passage = other(winnowing.RUN + winnowing.WINDOW - 1)
    for _ in range(50):
        a, b = (winnowing.winnow(other(rnd.randrange(300)) + passage + other(rnd.randrange(300)))[0] for _ in range(2))
        assert np.intersect1d(a, b).size


def test_short_texts_are_near_their_edited_copies():
    rnd = random.Random(6)
    for n in range(24, 80):
        text, other = ("".join(rnd.choice("abcdefghijklmnop ") for _ in range(n)) for _ in range(2))
        prints = [winnowing.winnow(t)[0] for t in (text, text[: n - n // 4] + other[: n // 4], other)]
        assert 0 < winnowing.likeness(*prints[:2]) < 1 and winnowing.likeness(prints[0], prints[2]) == 0


def test_fingerprints_hold_all_hashes_in_little_room(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choices("abcdefgh ", k=n)) for n in (1, 9, 40, 3000)] + ["ab" * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("same", F.col("text"))
    for r in winnowing.compared_fingerprints(rows, "text", {"same": "same"}).collect():
        hashes, positions = winnowing.winnow(texts[r.i])
        assert sorted(zip(hashes.tolist(), positions.tolist())) == list(zip(winnowing.hashes_of(r.fingerprint).tolist(), r.positions))
        assert r.same_fingerprint == r.fingerprint and len(r.fingerprint) < 6 * len(hashes) + 4
    every = np.array([0, 0, 127, 128, 2**31, 2**32 - 1], np.uint32)
    assert winnowing.hashes_of(winnowing.fingerprint(every)).tolist() == every.tolist()


def test_fingerprints_of_odd_documents(odd_documents):
    texts = odd_documents.select("doc_id", "text", F.lit("one").alias("b"))
    got = {r.doc_id: r for r in winnowing.compared_fingerprints(texts, "text", {"b": "b"}).collect()}
    assert got[0].fingerprint == got[1].fingerprint == "" and got[0].near_b == 0 and got[3].near_b == 1
    assert got[5].fingerprint == got[6].fingerprint != got[4].fingerprint
