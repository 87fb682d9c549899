"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.workspace import checkpoint_root


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of each node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of edges ``a``, ``b``.

    Each round links neighbours to the smallest node near them, so paths shrink by a constant
    factor; it ends when nothing changes.  A hub's edges are summed up before they are shuffled.
    Rounds are cut with reliable checkpoints, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = _contract(edges, larger=True).where("a <> b").distinct()
        edges = _contract(edges, larger=False).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
