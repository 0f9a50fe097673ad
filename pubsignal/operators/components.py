"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsignal.session import checkpointed


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Connect every node's smaller neighbours, and itself, to the smallest of them (edges have a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))).distinct()


def _spread(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest neighbour of all."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (its first two columns); the component is its smallest id.

    Two steps alternate until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest it knows.  The number of
    rounds grows with the logarithm of the graph's size, and edges never
    multiply.  Edges with a null end and loops are left out, so a node that has
    no others doesn't appear.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = checkpointed(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("_real"))
                         .where("_real").drop("_real").distinct())
    before = None
    while True:
        edges = checkpointed(_towards_smallest(_spread(edges)))
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
