"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicforge.session import stored


def _least_peer(links: DataFrame) -> DataFrame:
    """Each (node, peer) with the smallest of the node and all its peers."""
    least = links.groupBy("node").agg(F.min("peer").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge: ``component`` is the smallest node reachable.

    Edges are rewired by alternating star steps: first every node hands its larger
    peers to its smallest peer, then its smaller ones, until only stars around the smallest
    node of each component remain. The number of edges never grows and long chains halve, so
    few rounds are needed; each one is two aggregations and two equi-joins, and its result is
    stored. Loops and repeated edges are harmless; rows with a null end are ignored.
    """
    given = edges.select(F.col(a).alias("node"), F.col(b).alias("peer")).where("node IS NOT NULL AND peer IS NOT NULL")
    nodes = stored(given.select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer"))
                   .distinct(), "links")
    links = nodes.where("node <> peer")
    while True:
        both = links.union(links.select("peer", "node"))
        larger = _least_peer(both).where("peer > node").select(F.col("peer").alias("node"), F.col("least").alias("peer"))
        down = _least_peer(larger.distinct())
        links = stored(down.select("node", F.col("least").alias("peer"))
                       .union(down.where("peer <> least").select("peer", "least")).distinct(), "links")
        roots = links.select(F.col("peer").alias("node")).distinct()
        if (links.join(roots, "node", "left_semi").isEmpty()
                and links.groupBy("node").count().where("count > 1").isEmpty()):
            break
    alone = nodes.where("node = peer").select("node", "peer").join(links.select("node"), "node", "left_anti")
    return (links.union(links.select("peer", F.col("peer").alias("root"))).union(alone).groupBy("node")
            .agg(F.min("peer").alias("component")))
