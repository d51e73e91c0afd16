"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node that has an edge.

    ``edges`` has two columns of one orderable type.  Alternates the large-star
    and small-star steps until no edge changes; the number of rounds grows with
    the logarithm of the graph's size.  Each round's edges are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    current = _ordered(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = _digest(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _digest(current)
        if after == state:
            roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        state = after


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return _ordered(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _ordered(moved.union(lowest.select("u", F.col("low").alias("v"))))
