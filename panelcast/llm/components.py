"""Connected components of a graph of ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, the node itself included."""
    return edges.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        both.join(_smallest(both), "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Nodes exceed others."""
    return (
        edges.join(_smallest(edges), "node")
        .select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest id) for every node of ``edges``, but for the smallest.

    ``edges`` has two id columns. Edges to itself and those with nulls are
    ignored. The number of rounds grows with the logarithm of the longest
    path. Each round is checkpointed.
    """
    a, b = edges.columns
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if not state[0] or state == seen:
            return stars.select("node", F.col("other").alias("component"))
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()
