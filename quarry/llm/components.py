"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``) but the roots themselves.

    The root is the component's smallest node.  Each step hangs the neighbours
    of every node on the smallest of them, first the larger neighbours and then
    the smaller ones, until all components are stars (alternating large-star
    and small-star steps).  No step gathers a node's neighbours in one place.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        nearest = both.groupBy("node").agg(F.min("next").alias("least"), F.count("*").alias("n"))
        # In a star, whoever has a smaller neighbour has no other.
        if nearest.where("least < node AND n > 1").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        large = (
            both.where(F.col("next") > F.col("node"))
            .join(nearest.select("node", F.least("node", "least").alias("least")), "node")
            .select(F.col("next").alias("high"), F.col("least").alias("low"))
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        edges = (
            large.join(smallest, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
            .distinct()
            .checkpoint()
        )
