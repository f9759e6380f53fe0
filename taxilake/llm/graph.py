"""Connected components of a large graph, as repeated joins on the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long): the smallest node reachable.

    Each round points the larger neighbours of a node, and then the node with its
    smaller ones, at the smallest of them; rounds grow with the logarithm of the
    longest path. Minima are combined before the shuffle, so a node with very
    many neighbours costs one row per task. Edges of a node to itself keep it
    in the result. An empty graph gives an empty table.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.select(larger, smaller).distinct(), "graph")
    before = None
    while (now := _state(edges)) != before:
        before = now
        near = edges.select(F.inline(both))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        star = near.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        down = star.join(least, "a").select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        edges = stored(down.distinct(), "graph")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
