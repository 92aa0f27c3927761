"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each node that is linked to a smaller one, with its smallest neighbour."""
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node with a smaller one in reach.

    ``links`` has ``a`` and ``b``.  Each turn ties every node to its smallest neighbour and
    hands the node's other links on to that neighbour, which keeps what is connected
    connected and flattens it; at the end each node hangs on its component's smallest.
    Only counts and sums reach the driver, and each turn starts from a checkpoint.
    """
    ordered = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges, seen = ordered.distinct().checkpoint(), None
    while True:
        # every node's larger neighbours move to the smallest node next to it
        both = edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        least = least.withColumn("root", F.least("root", "node"))
        large = edges.join(least, F.col("low") == F.col("node")).select(F.col("root").alias("low"), "high").distinct()
        # every node's smaller neighbours, and the node, move to the smallest of them
        roots = _lowest(large)
        moved = large.join(roots, F.col("high") == F.col("node"))
        small = (
            moved.select(F.col("root").alias("low"), F.explode(F.array("low", "high")).alias("high"))
            .where("low <> high")
            .distinct()
            .checkpoint()
        )
        size = small.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        edges = small
        if size == seen:
            return _lowest(edges).withColumnRenamed("root", "component")
        seen = size
