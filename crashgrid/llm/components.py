"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two columns of node numbers.  Each round points every node's
    neighbours at the smallest node among them, first the larger and then the smaller
    ones, until every node points at its component's smallest.  A node's links are
    only reduced to their minimum and joined back, never held together, and each round
    ends in the shared checkpoint folder.  Unlinked nodes are absent.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while before != (now := _state(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(low, "u")
        smaller = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    linked = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return linked.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
