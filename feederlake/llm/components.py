"""Connected components of a link table, by repeated grouping of neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected ``links`` (a, b) with its component's smallest node.

    Returns (node, root) for each node that has a link.  Each pass ties all
    neighbours of a node to the smallest one among them, first for larger and
    then for smaller neighbours, until every component is a star around its
    smallest node.  A node with very many neighbours is only ever aggregated
    and joined, never gathered, so it can be split over tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")) \
        .unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")) \
        .where("smaller + larger > 1").isEmpty()
