"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import saved


def _least_neighbours(pairs: DataFrame) -> DataFrame:
    """Of each ``u`` the smallest ``v`` or ``u`` itself, saved so that the next join can be split."""
    return saved(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(u, v)`` of long ids.

    The component is its smallest node. Each step links nodes to a smaller neighbour of
    a neighbour until every component is a star; no node's neighbours are gathered, only
    their minimum. Loops, repeated edges and both directions are fine; edges with a NULL
    end are ignored. No edges give no rows.
    """
    edges = saved(edges.where((F.col("u") != F.col("v"))).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbours(both), "u").where(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "edges")
        least = _least_neighbours(large)
        small = large.join(least, "u").where(F.col("v") != F.col("m")) \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        linked = saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        # a star has no node that is both a child and a parent, and one parent for each child
        several = linked.groupBy("u").count().where("count > 1")
        deep = linked.join(linked.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
        edges, done = linked, several.isEmpty() and deep.isEmpty()
        if done:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(edges.select("v", "v").distinct())
