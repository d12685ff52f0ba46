"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.lookup import look_up
from storeline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> (node, component): the smallest node that each linked node can reach, itself included.

    Every pass links each node's larger neighbours to the smallest node around
    it, then its smaller neighbours likewise, until all components are stars.
    The number of passes grows with the logarithm of the longest path.  Each
    pass only takes minima per node and looks them up again, so no task gathers
    the neighbours of a node, not even those of the centre of a large star.
    Links that hold a null or join a node to itself are left out, and so are
    nodes that have no other link.
    """
    links = links.toDF("a", "b")
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a != b").distinct())
    count, before = edges.count(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
        large = cut_lineage(look_up(both, least, ["a"], "n", 2 * count).where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        small = look_up(large, least, ["a"], "n", large.count()).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        count, before = now[0], now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
