"""Connected components of members linked through shared groups.

Members of one group are linked to each other. Instead of emitting every pair within a
group (quadratic in the group size), each group contributes a star: one edge from each
member to the group's smallest member. Components of that edge list are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a few grouped minimums and joins over
the edges, the edge count never grows, and the rounds needed grow with the logarithm of
the component size. The rounds end once every component is a star around its smallest
member. Each round's edges are checkpointed, so lineage stays one round deep and a lost
executor costs at most one round.

A group or a smallest member may be linked to a large share of all members. The minimums are staged before
they are joined: adaptive execution splits a skewed key only if no aggregate of the same plan feeds the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to the smallest node of its
    neighbourhood (itself included)."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    smallest = materialize(both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m")))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are re-linked to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = oriented.join(smallest, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )
    own = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return neighbours.unionByName(own).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each ``src`` has one edge and no node is both a ``src`` and a ``dst``."""
    sources = edges.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    centres = edges.select(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = sources.unionByName(centres).groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return nodes.where("roles > 1").count() == 0


def linked_components(edges: DataFrame) -> DataFrame:
    """Components of an edge list (``src``, ``dst``): each linked node, except the smallest
    of its component, as ``src`` with that smallest node as ``dst``."""
    falling = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    edges = materialize(falling.distinct())
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def connected_components(members: DataFrame, member: str, group: Sequence[str]) -> DataFrame:
    """Label each linked member with the smallest member id reachable through shared groups.

    ``members`` has one row per (member, group) link; ``group`` names the group key
    columns. Returns (member, component) for every member that shares a group with
    another one; a member left out is a component of its own.
    """
    links = materialize(members.select(member, *group).distinct())
    firsts = materialize(links.groupBy(*group).agg(F.min(member).alias("first")))
    edges = links.join(firsts, list(group)).select(F.col(member).alias("src"), F.col("first").alias("dst"))
    stars = linked_components(edges)
    return (
        stars.select(F.col("src").alias(member), F.col("dst").alias("component"))
        .unionByName(stars.select(F.col("dst").alias(member), F.col("dst").alias("component")))
        .distinct()
    )
