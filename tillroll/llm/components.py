"""Connected components by alternating star contraction: every node ends linked to its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node `a`, the smallest of itself and its neighbours `b`."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    roots = _smallest(down)
    moved = down.join(roots, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(roots.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as columns `a` and `b`.

    Returns (node, component) for every node that has a link to another node; component is the
    smallest reachable node. Null ends and self links are ignored, repeated links count once.
    The number of passes grows with the logarithm of a component's size.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "stars")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
