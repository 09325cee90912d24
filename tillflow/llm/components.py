"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the undirected links ``a``, ``b``.

    Alternates the large-star and small-star steps of Kiveris et al. ("Connected Components
    in MapReduce and Beyond"), which need about log² n rounds and never more links than given.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        # Every larger neighbour of a node is linked with the node's smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        # Then a node and its smaller neighbours are linked with the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(low.select("a", F.col("root").alias("b")))
        edges = stored(small.where("a != b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
