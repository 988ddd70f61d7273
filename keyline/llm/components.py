"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators.layout import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: integers): (node, group), the smallest node it is connected to.

    Each round links every node and its neighbours to the smallest among them, until nothing changes;
    the number of rounds grows with the logarithm of the longest path. A node with many neighbours is
    grouped by partial minima, never gathered.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node <> to").distinct()
    links, before = checkpointed(links), None
    while True:
        # neighbours above a node move to its smallest neighbour, then those below do
        both = links.union(links.select("to", "node"))
        links = _to_smallest(both, above=True)
        links = checkpointed(_to_smallest(links, above=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("group")).unionByName(roots.withColumn("group", F.col("node")))


def _to_smallest(links: DataFrame, above: bool) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
    moved = links.join(smallest, "node")
    if above:
        moved = moved.filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    else:
        own = smallest.select("node", F.col("low").alias("to"))
        moved = moved.select(F.col("to").alias("node"), F.col("low").alias("to")).union(own)
    return moved.filter("node <> to").distinct()
