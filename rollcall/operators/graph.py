"""Connected components, computed with joins and aggregates.

Every round moves edges towards the smallest node in reach (alternating large-star and
small-star steps). Each node's distance to its component's smallest node shrinks by a
factor per round, so a chain of n links settles after about log n rounds. A node with a huge
number of edges is pre-reduced before the shuffle, and its joins can be split. Each
round's edges are written to the shared folder, which keeps every plan one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("least", "a"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Linked nodes ``pairs(a, b)`` to ``(node, component)``, component = smallest node connected.

    Every node that occurs in a pair gets a row, also one that is only linked to itself.
    """
    nodes = stage(pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    edges = stage(nodes.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(38, 0)))")).first()
        if state == before:
            break
        before = state
        edges = stage(_small_star(_large_star(edges)).where("a != b").distinct())
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        edges.select(F.col("a").alias("node")), "node", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        alone.withColumn("component", F.col("node")))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``edges(node, link)`` to ``(node, component)``: nodes that share a link value belong together."""
    e = edges.select(F.col(node).alias("n"), F.col(link).alias("k")).distinct()
    first = e.groupBy("k").agg(F.min("n").alias("first"))
    return components(e.join(first, "k"), "n", "first").withColumnRenamed("node", node)
