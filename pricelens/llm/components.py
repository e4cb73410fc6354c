"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import saved


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest of u and all its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest, "u").withColumn("low", F.least("u", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has the integer columns ``a`` and ``b``; loops and repeated edges
    are harmless.  Every round hangs the larger neighbours of a node, then the
    smaller ones, below the smallest (large star, small star) until nothing
    changes; rounds grow with the logarithm of the graph's size.  A node of many
    edges is no obstacle: minima are combined before the shuffle.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = saved(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u <> v").distinct()
        hung = _with_lowest(large)
        small = hung.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            hung.select("u", F.col("low").alias("v"))
        )
        edges = saved(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
