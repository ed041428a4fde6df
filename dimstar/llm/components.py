"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm.shared import checkpoint


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and it.

    ``larger``: those with larger ids than the node; otherwise the node and those with smaller ids.
    """
    ways = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        ways = ways.union(edges.select(F.col("a").alias("node"), F.col("b").alias("other")))
    least = ways.groupBy("node").agg(F.min("other").alias("_least"))
    least = least.select("node", F.least("node", "_least").alias("least"))
    linked = ways.join(least, "node")
    if larger:
        out = linked.where(F.col("other") > F.col("node")).select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        out = (linked.select(F.col("least").alias("a"), F.col("other").alias("b"))
               .union(least.select(F.col("least").alias("a"), F.col("node").alias("b"))))
    return out.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); the component is its smallest node.

    Alternating star contractions shorten all paths at once, so the rounds grow
    with the logarithm of the longest path. Nodes of many edges are never
    gathered in one task.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = edges.where("a < b").distinct()
    sums, before = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))), None
    while True:
        edges = checkpoint(_star(_star(edges, larger=True), larger=False))
        now = tuple(edges.agg(*sums).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
