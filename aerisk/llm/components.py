"""Connected components of a graph given as edges, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace


def is_stars(links: DataFrame) -> bool:
    """Whether every node on the left has one link, to a node that has none itself."""
    size = links.agg(F.count("*").alias("links"), F.count_distinct("a").alias("nodes")).first()
    inner = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    return size["links"] == size["nodes"] and inner.isEmpty()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    A large-star step links a node's larger neighbours to the smallest node
    around it, a small-star step does so for the node and its smaller
    neighbours. Both keep the components, and the graph soon is one star for
    each. Minima are aggregated before the shuffle and joined back, so that a
    node with very many neighbours isn't gathered in one task. Every round is
    written to shared storage.
    """
    turn = 0
    links = work.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links0")
    while not is_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).where("a != b").distinct()
        links = work.save(small, f"links{turn + 1}")
        work.drop(f"links{turn}")
        turn += 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
