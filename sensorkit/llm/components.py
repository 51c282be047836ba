"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is the smallest node reachable.

    Each pass gives a node the smallest root among its own, its neighbours'
    and its root's root, so chains shorten by half or more per pass.  Only
    minima are gathered by node, never lists, so a node may have any number of
    links.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        after = settle(roots.join(near, "node").select("node", F.least("root", "near").alias("near"), (F.col("near") < F.col("root")).alias("moved")))
        if after.where("moved").isEmpty():
            return roots
        up = after.select(F.col("node").alias("near"), F.col("near").alias("root"))
        roots = settle(after.select("node", "near").join(up, "near").select("node", "root"))
