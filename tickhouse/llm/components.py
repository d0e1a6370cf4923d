"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    pairs = edges.join(least, "high").select(F.explode(F.array(
        F.struct(F.col("high"), F.col("least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
    return pairs.select("e.high", "e.low").where("high > low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that a link touches.

    ``component`` is the smallest node that can be reached. Links may repeat,
    run in either direction or join a node to itself; nulls are ignored. Each
    round is checkpointed, and the number of rounds grows with the logarithm of
    the longest chain. No link leaves the executors.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low")))
             .distinct())
    edges = _small_star(edges).checkpoint()
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if mark == state:
            break
        state = mark
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
