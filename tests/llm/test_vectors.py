"""Clustering, codes and near duplicates of embeddings against plain numpy on small rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import centroids, forest, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def odd_vectors(x, spark):
    """The rows of x as embeddings, beside made-up ones that are null, broken, or of another length."""
    nan, d = float("nan"), x.shape[1]
    broken = [None, [], [1.0] * (d - 1) + [None], [nan] * d, [float("inf")] + [0.0] * (d - 1)]
    rows = [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(x)] + [(9000 + i, v, 1, "clash") for i, v in enumerate(broken)] + [(None, x[0].tolist(), 0, "clash")]
    return spark.createDataFrame(rows, VECTORS)


def plain_clusters(x, order, k, rounds):
    v = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    c = v[order[:k]].copy()
    for r in range(rounds + 1):
        distance = ((v[:, None] - c) ** 2).sum(2)
        own = distance.argmin(1)
        if r < rounds:
            c = np.array([v[own == j].sum(0) // max(1, (own == j).sum()) if (own == j).any() else c[j] for j in range(len(c))])
    return own, distance.min(1), c


@pytest.mark.parametrize("n,repeat", [(400, 1), (60, 9), (3, 1)])
def test_clusters_equal_plain_rounds(spark, n, repeat, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 50)
    x = np.tile(np.random.default_rng(n).normal(size=(n, 8)).round(2), (repeat, 1))
    got = {r.vec_id: r for r in centroids.centroid_clusters(odd_vectors(x, spark), lambda i: i % 7, 5, 4, 8).collect()}
    own, distance, c = plain_clusters(x, sorted(range(len(x)), key=lambda i: (i % 7, i)), 5, 4)
    assert sorted(got) == list(range(len(x)))
    for i, r in got.items():
        assert (r.cluster, r.distance, r.inertia) == (own[i], distance[i], distance.sum())
        assert r.cluster_inertia == distance[own == own[i]].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, c[own[i]])).encode()).hexdigest()


def test_dictionaries_widen_where_subvectors_repeat():
    rnd = np.random.default_rng(1)
    copies = rnd.integers(-99, 99, (5, 8))[rnd.integers(0, 5, 300)]
    own = rnd.integers(-9, 9, (300, 8))
    parts = centroids.dictionaries(np.hstack([copies, own]))
    assert parts[0][1].shape == (5, 8) and len(parts) > 2
    assert (np.hstack([entries[codes] for _, entries, codes in parts]) == np.hstack([copies, own])).all()


def test_clusters_of_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "")], VECTORS)
    assert centroids.centroid_clusters(none, lambda i: i, 5, 4, 8).collect() == []


def plain_codes(x, entries, rounds):
    v = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    codes, error, books = [], 0, []
    for part in np.split(v, 4, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            own = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            book = np.array([part[own == e].sum(0) // (own == e).sum() if (own == e).any() else book[e] for e in range(len(book))])
        distance = ((part[:, None] - book) ** 2).sum(2)
        codes.append(distance.argmin(1))
        error = error + distance.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], error, np.array(books)


@pytest.mark.parametrize("n,repeat,scale", [(700, 1, 1), (90, 8, 1), (300, 1, 20_000), (5, 1, 1)])
def test_codes_equal_plain_rounds(spark, n, repeat, scale, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK", 200)
    x = np.tile(np.random.default_rng(n).normal(size=(n, 8)).round(2), (repeat, 1)) * scale
    got = {r.vec_id: r for r in vector_codes.vector_codes(odd_vectors(x, spark), 3).collect()}
    codes, error, books = plain_codes(x, 256, 3)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(got) == list(range(len(x)))
    for i, r in got.items():
        assert (r.code, r.error, r.label_error, r.codebooks_sha256) == (codes[i], error[i], error[np.arange(len(x)) % 3 == i % 3].sum(), digest)


def test_the_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    steps = np.abs(np.diff(cells[vector_codes.hilbert_order(cells, 3)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_codes_of_no_vectors(spark):
    assert vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, "")], VECTORS)).collect() == []


def plain_groups(x, cosine):
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = u @ u.T >= cosine
    group = np.arange(len(x))
    while (new := np.where(linked, group, len(x)).min(1)).tolist() != group.tolist():
        group = new
    return linked.sum(1) - 1, group


def close_vectors(rnd, groups, size, spread, d=16):
    """Made-up groups of vectors around common centres, some with copies."""
    centres = rnd.normal(size=(groups, d))
    x = (centres[:, None] + spread * rnd.normal(size=(groups, size, d))).reshape(-1, d)
    x[::7] = x[0]
    return x.astype(np.float32).astype(float)


@pytest.mark.parametrize("spread", [0.05, 0.33])
def test_groups_of_one_leaf_equal_brute_force(spark, spread):
    x = close_vectors(np.random.default_rng(3), 20, 30, spread)
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(odd_vectors(x, spark)).collect()}
    links, group = plain_groups(x, 0.9)
    assert len(set(group)) > 15 and links.max() > 20
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id) == (links[i], group[i])
    assert all((r.n_links, r.component_id) == (0, i) for i, r in got.items() if i >= 9000) and len(got) == len(x) + 5


def test_deep_trees_find_nearly_all_links(spark):
    x = close_vectors(np.random.default_rng(4), 700, 3, 0.25, 32)
    x = np.vstack([x, close_vectors(np.random.default_rng(5), 1, 400, 0.02, 32)])
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(odd_vectors(x, spark), leaf=8).collect()}
    links, group = plain_groups(x, 0.9)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found[:2100].sum() >= 0.98 * links[:2100].sum()
    assert (found[2100:] == links[2100:]).all() and (np.array([got[i].component_id for i in range(2100, 2500)]) == group[2100:]).all()


def test_near_duplicates_of_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "")], VECTORS)
    assert [tuple(r) for r in forest.near_duplicate_vectors(none).collect()] == [(1, 0, 1)]
    assert forest.near_duplicate_vectors(none.limit(0)).collect() == []


def test_leaves_are_small_and_overlap_little(spark):
    x = np.unique(np.vstack([close_vectors(np.random.default_rng(6), 1500, 1, 0), close_vectors(np.random.default_rng(7), 1, 500, 0.01)]), axis=0)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    found = forest.leaves(points, len(x), 20).toPandas()
    assert set(found.id) == set(range(len(x))) and found.groupby(["tree", "node"]).size().max() <= 40
    assert len(found) < 4 * found.tree.nunique() * len(x)
