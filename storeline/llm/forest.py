"""Near-duplicate embeddings, found with a forest of random-projection trees.

A tree cuts the vectors in two along a random direction, cuts each half again,
and so on until its leaves are small.  Vectors close to a cut go to both sides.
Two vectors that are near each other still part now and then, so there are as
many trees as it takes to keep the chance of missing a pair in all of them
small, whatever the depth.  Within a leaf all vectors are compared exactly.

Copies of a vector go through the trees as one.  From a leaf come only as many
links as connect its groups, and these are united over all trees.  The number
of links that each vector has is counted afterwards within its group, where
angles to the group's first vector settle nearly all pairs at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.lookup import look_up
from storeline.llm.nearest import usable
from storeline.llm.tables import read
from storeline.session import cut_lineage

#: Vectors in a leaf; a leaf of up to twice as many stays whole.
LEAF = 1024
#: Share of the spread along a direction within which vectors go to both sides of a cut, and the share of all vectors that may.
OVERLAP = 0.15
MOST_IN_BOTH = 0.12
#: Chance that two vectors with a cosine of 0.9 stay together at one cut, and that they may miss each other in all trees.
TOGETHER = 0.93
MISSED = 0.01
#: Cuts from one pass over the vectors, one below the other, and the vectors of a node that its cuts are chosen from.
LEVELS = 6
SAMPLE = 16_384
#: Vectors on each side when a group is compared in blocks.
BLOCK = 1024


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def projected(points: DataFrame, trees: int, levels: int) -> DataFrame:
    """``points`` (id, x) -> tree, node, id, p: the places of each vector along its tree's random directions, and its tree's root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = batch["id"].to_numpy(), np.diff(batch["x"].offsets.to_numpy())
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                x = unit(rows_of(batch["x"].take(pa.array(own))))
                for tree in range(trees):
                    p = x @ np.random.default_rng([tree, int(length)]).normal(size=(length, levels))
                    starts = np.arange(len(own) + 1, dtype=np.int32) * levels
                    yield pa.record_batch([np.full(len(own), tree), np.full(len(own), int(length)), ids[own], pa.ListArray.from_arrays(starts, p.ravel())], ["tree", "node", "id", "p"])

    return points.select("id", "x").mapInArrow(run, "tree long, node long, id long, p array<double>")


def cuts(sample: pa.Table, first: int, leaf: int) -> pa.Table:
    """Where a node's vectors are cut, from a sample of them: half of them on either side, again and again.

    Cut i has the cuts 2i and 2i + 1 below it.  Vectors up to ``high`` go left,
    those from ``low`` on go right.  Small nodes send all to the left.
    """
    p, n = rows_of(sample["p"]), sample["n"][0].as_py()
    low, high = np.full(1 << LEVELS, np.inf), np.full(1 << LEVELS, np.inf)
    members = {1: np.arange(len(p))}
    for i in range(1, 1 << LEVELS):
        own = members.pop(i, np.zeros(0, int))
        at = p[own, first + i.bit_length() - 1]
        if len(own) * n > leaf * len(p) and at.min() < at.max():
            (left, middle, right), margin = np.quantile(at, [0.5 - MOST_IN_BOTH / 2, 0.5, 0.5 + MOST_IN_BOTH / 2]), OVERLAP * at.std()
            low[i], high[i] = max(left, middle - margin), min(right, middle + margin)
            if low[i] == high[i]:  # many vectors in one place stay on one side
                low[i] = np.nextafter(high[i], np.inf)
            members |= {2 * i: own[at <= high[i]], 2 * i + 1: own[at >= low[i]]}
        else:
            members[2 * i] = own
    return pa.table({"tree": sample["tree"][:1], "node": sample["node"][:1], "low": pa.array([low]), "high": pa.array([high])})


def below(first: int) -> Column:
    """The places that a vector reaches after all cuts of one pass."""

    def sides(at: Column) -> Callable[[Column], Column]:
        left, right = lambda i: at <= F.get("high", i), lambda i: at >= F.get("low", i)
        return lambda i: F.when(left(i) & right(i), F.array(2 * i, 2 * i + 1)).when(right(i), F.array(2 * i + 1)).otherwise(F.array(2 * i))

    places = F.array(F.lit(1))
    for level in range(first, first + LEVELS):
        places = F.flatten(F.transform(places, sides(F.col("p")[level])))
    return places


def leaves(points: DataFrame, n: int, leaf: int) -> DataFrame:
    """``points`` (id, x) -> tree, node, id: the leaves of all trees that each of the ``n`` vectors lies in."""
    depth = max(0, math.ceil(math.log2(max(1, n) / leaf)))
    trees = math.ceil(math.log(MISSED) / math.log(1 - TOGETHER**depth)) if depth else 1
    passes = -(-depth // LEVELS) + 1 if depth else 0  # the overlap makes trees deeper than halving alone
    cut_from = lambda first: lambda sample: cuts(sample, first, leaf)
    rows, settled = projected(points, trees, passes * LEVELS), None
    for i in range(passes):
        rows = cut_lineage(rows)
        sizes = cut_lineage(rows.groupBy("tree", "node").agg(F.count("*").alias("n")))
        total, most = sizes.agg(F.sum("n"), F.max("n")).first()
        small = rows.join(sizes.where(F.col("n") <= 2 * leaf), ["tree", "node"], "left_semi").select("tree", "node", "id")
        settled = small if settled is None else settled.unionByName(small)
        if most is None or most <= 2 * leaf:
            return settled
        large = sizes.where(F.col("n") > 2 * leaf)
        chance = F.pmod(F.xxhash64("id", "tree", F.lit(i)), F.lit(1 << 30)) / (1 << 30)
        sample = look_up(rows, large, ["tree", "node"], "n", total).where(chance * F.col("n") < SAMPLE)
        found = sample.groupBy("tree", "node").applyInArrow(cut_from(i * LEVELS), "tree long, node long, low array<double>, high array<double>")
        divided = look_up(rows, cut_lineage(found.join(large, ["tree", "node"])), ["tree", "node"], "n", total)
        rows = divided.select("tree", "node", "id", "p", F.explode(below(i * LEVELS)).alias("place")).select("tree", F.xxhash64("node", "place").alias("node"), "id", "p")
    return rows.select("tree", "node", "id") if settled is None else settled.unionByName(rows.select("tree", "node", "id"))


def leaf_links(leaf: pa.Table, cosine: float) -> pa.Table:
    """Links (a, b) that connect what is linked within a leaf."""
    ids, x = leaf["id"].to_numpy(), unit(rows_of(leaf["x"]))
    group = np.arange(len(ids))
    pairs = [np.zeros((2, 0), int)]
    for at in range(0, len(ids), BLOCK):
        a, b = np.nonzero(x[at : at + BLOCK] @ x.T >= cosine)
        pairs.append(np.stack([a + at, b])[:, a + at < b])
    a, b = np.hstack(pairs)
    while len(a):  # each round takes the lower group of both ends
        least = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], least)
        np.minimum.at(group, group[b], least)
        while (group != group[group]).any():
            group = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    linked = group != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def cell_links(cell: pa.Table, cosine: float) -> pa.Table:
    """Links between a block of far members and a block of all members of a group: how many each far member has, and each near one."""
    far = cell["is_far_side"].to_numpy(zero_copy_only=False)
    if far.all() or not far.any():
        return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    ids, n, near, x = cell["id"].to_numpy(), cell["n"].to_numpy(), cell["near"].to_numpy(zero_copy_only=False), unit(rows_of(cell["x"]))
    linked = x[far] @ x[~far].T >= cosine
    linked |= ids[far][:, None] == ids[~far]
    back = (linked * n[far][:, None]).sum(0)
    return pa.table({"id": np.concatenate([ids[far], ids[~far][near[~far]]]), "links": np.concatenate([(linked * n[~far]).sum(1), back[near[~far]]])})


def link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """``members`` (component, id, n, x), n copies of each vector -> id, links: vectors within the cosine, each one's own copies included.

    Members within half the angle of their component's first vector are linked
    with each other, so only those farther away are compared with all others.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    first = members.where("id = component").select("component", F.col("x").alias("first")).join(sizes, "component")
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, a: s + a * a))
    product = F.aggregate(F.zip_with("x", "first", lambda a, b: a * b), F.lit(0.0), lambda s, a: s + a)
    near = product / length(F.col("x")) / length(F.col("first")) >= math.cos(math.acos(cosine) / 2) + 1e-9
    total = members.count()
    judged = cut_lineage(look_up(members, first, ["component"], "size", total).select("component", "id", "n", "x", "size", near.alias("near")))
    groups = judged.groupBy("component", "size").agg(F.sum(F.when(F.col("near"), F.col("n")).otherwise(0)).alias("near_copies"), F.count_if(~F.col("near")).alias("far"))
    sure = look_up(judged.where("near").drop("size"), groups, ["component"], "size", total).select("id", F.col("near_copies").alias("links"))

    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rest = look_up(judged.drop("size"), groups.where("far > 0"), ["component"], "size", total)
    columns = ["component", "id", "n", "x", "near"]
    cells = rest.select(*columns, F.lit(False).alias("is_far_side"), block("size").alias("other_block"), every("far").alias("far_block")).unionByName(
        rest.where("not near").select(*columns, F.lit(True).alias("is_far_side"), every("size").alias("other_block"), block("far").alias("far_block"))
    )
    compared = cells.groupBy("component", "far_block", "other_block").applyInArrow(lambda c: cell_links(c, cosine), "id long, links long")
    return sure.unionByName(compared).groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, leaf: int = LEAF) -> DataFrame:
    """``vectors`` (vec_id, embedding) -> vec_id, n_links, component_id.

    Vectors are linked if their cosine is at least ``cosine``, from 0.9 on.
    ``n_links`` counts the others that one is linked with, and ``component_id``
    is the smallest vec_id that links reach.  A pair of exactly that cosine
    that no others connect is missed with a chance of about 1%, closer ones
    far less often; no pair below it is linked.

    Vectors that are null, hold a null or a number that is not finite, or are
    all zeros are linked with nothing, and vectors only with those of their own
    length.  Repeated rows are linked with each other.  Rows without a vec_id
    are left out, other columns are ignored, and an empty table gives no rows.
    ``leaf`` is how many vectors are compared at once; fewer take more trees.
    """
    x = F.col("embedding").cast("array<double>")
    taking_part = usable(x)
    rows = vectors.where("vec_id is not null").select("vec_id", F.when(taking_part, F.xxhash64(x)).alias("hash"), F.when(taking_part, F.xxhash64(F.lit(1), x)).alias("hash_2"), F.when(taking_part, x).alias("x"))
    points = cut_lineage(rows.where("x is not null").groupBy("hash", "hash_2").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("x").alias("x")))
    n, total = points.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    found = leaves(points, n, leaf)
    links = found.join(points.select("id", "x"), "id").groupBy("tree", "node").applyInArrow(lambda t: leaf_links(t.select(["id", "x"]), cosine), "a long, b long")
    components = cut_lineage(connected_components(links))
    counts = link_counts(points.select("id", "n", "x").join(components.withColumnRenamed("node", "id"), "id"), cosine)

    named = points.select("hash", "hash_2", "id", "n").join(components.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
    named = named.select("hash", "hash_2", "n", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", "n") - 1).alias("n_links"))
    alone = rows.where("x is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return look_up(rows.where("x is not null").select("vec_id", "hash", "hash_2"), named, ["hash", "hash_2"], "n", total).select("vec_id", "n_links", "component_id").unionByName(alone)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the first of each is kept."""
    groups = near_duplicate_vectors(read(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
