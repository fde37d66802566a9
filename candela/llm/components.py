"""Connected components of a graph given as edges, by alternating star steps.

A large-star step links every larger neighbour of a node to the smallest one, a small-star
step does so for the smaller neighbours. Both are a minimum per node, combined before the
shuffle, and a join, so a hub with very many edges is split like any skewed join key. The
edges end as stars around each component's smallest node, after about log(diameter) rounds.
Edges that are such stars already need no round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ends(*edges: tuple[str, str]) -> Column:
    """One row for each of the edges (node, to) made from a row's columns."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("to")) for a, b in edges]))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either larger neighbours only, or a single smaller one."""
    around = edges.select(_ends(("node", "to"), ("to", "node"))).groupBy("node").agg(
        F.min("to").alias("least"), F.max("to").alias("most")
    )
    return around.filter("least < node and least != most").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b); component: its smallest node.

    Self-loops and repeated edges change nothing; without edges there are no rows.
    """
    stars = edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    ).distinct().checkpoint()
    while not _are_stars(stars):
        both = stars.select(_ends(("node", "to"), ("to", "node")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = stars.select(F.col("to").alias("node"), F.col("node").alias("to"))
        large = larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        lowest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lowest, "node").select(_ends(("node", "least"), ("to", "least")))
        stars = small.filter("node != to").distinct().checkpoint()
    roots = stars.select(F.col("to").alias("node")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
