"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.storage import stored


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and all its neighbours.

    ``links`` holds (a, b) with a > b. Minima come from a partially aggregated
    groupBy, so a node with very many links is never gathered in one place.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(
        F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_minimum(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node with a link; root is the smallest node it can reach.

    Alternates two star operations until every component is a star around its
    smallest node, in a number of passes that grows with the logarithm of the
    largest component. Each pass is stored, so no lineage builds up. Links of
    a node to itself and repeated links are ignored; an empty table gives an
    empty result.
    """
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")) \
        .where("a > b").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = stored(_smaller_to_minimum(_towards_minimum(edges)), "links")
