"""Connected components of a large graph in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlwatch.spark import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: every node of ``links`` with the smallest node it reaches.

    Two steps alternate until nothing changes.  The first ties the larger
    neighbours of each node to the smallest of its neighbours and itself, the
    second ties the smaller ones.  Paths shrink by a factor each round, so a
    chain of thousands of nodes settles in a few rounds.  The smallest
    neighbour is a partial aggregation, and every round is checkpointed.

    Links with a null end or with equal ends join nothing and are left out.
    An empty input gives an empty result.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    edges, before = cut_lineage(edges), None
    while (now := _signature(edges)) != before:
        before = now
        ends = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        lower = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = cut_lineage(lower.union(least).distinct())
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("lo", "hi"))).first()
    return tuple(row)
