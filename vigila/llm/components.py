"""Connected components of a distributed edge list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.session import checkpointed

EDGES_PER_PART = 250_000  # short edge lists stay in few parts, as each part of each shuffle costs files of its own


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with the smallest node it reaches.

    Returns ``id, component`` for nodes that have an edge to another node; self loops, repeated
    edges and nulls add nothing.  Alternates large-star and small-star steps: each replaces
    edges by edges to the smallest known neighbour, so the edge list never grows and paths
    shorten by half or more.  Nothing but two totals per pass reaches the driver.
    """
    tree = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                     F.least("a", "b").alias("low")).distinct())
    state = _totals(tree)
    while state[0]:
        parts = math.ceil(state[0] / EDGES_PER_PART)
        tree = tree.coalesce(parts)
        both = tree.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            tree.select(F.col("low").alias("node"), F.col("high").alias("other")))
        nearest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        large = (both.join(nearest, "node").where("other > node")
                     .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low")).coalesce(parts))
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high")
        tree = checkpointed(small.select("high", F.col("lowest").alias("low")).unionAll(
            small.where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))).distinct().coalesce(parts))
        before, state = state, _totals(tree)
        if state == before:
            break
    return tree.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(
        tree.select("low", "low").distinct())


def _totals(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
