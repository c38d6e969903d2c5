"""Groups of linked nodes, found without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest node it is linked to; written first, so that joins with it can split hot nodes."""
    return materialize(edges.groupBy("a").agg(F.min("b").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node that is not a root.

    ``links`` has two id columns ``a`` and ``b``.  This is union-find in whole
    passes: a pass points every neighbour of a node to the smallest node around
    (union), then every node's parents to the smallest of them (path
    compression), until nothing changes.
    """
    tree = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b").distinct())
    state = None
    while True:
        both = tree.union(tree.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        up = materialize(both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .distinct())
        low = _lowest(up)
        joined = up.join(low, "a")
        tree = materialize(joined.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .union(low.select("a", "low")).distinct())
        new = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
