"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint


def lowest_places(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the lowest one that the pairs ``i, j`` connect it with."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if (low == before).all():
            return low


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a long, b long``) with the smallest node it can reach: ``node, component``.

    Each round points every neighbour of a node at the smallest one: first the larger neighbours, then the smaller
    ones.  Rounds repeat until every node hangs directly from its component's smallest node, which takes about the
    logarithm of the longest path.  Smallest neighbours are found by an aggregation that combines before its shuffle,
    so a node with very many links costs no more than its rows.  Each round is written to the session's checkpoint
    folder, and nothing but the count of rows that still moved reaches the driver.

    Self-links label a node with itself.  Rows with a null end are ignored.  Nodes without edges are not returned.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    links = reliable_checkpoint(
        edges.filter("a is not null and b is not null").select(b.alias("node"), a.alias("to")).distinct()
    )
    while True:
        # Large star: of each node, all larger neighbours move to its smallest neighbour or itself.
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = (
            links.select(F.col("to").alias("node"), F.col("node").alias("other"))
            .union(links.select("node", F.col("node").alias("other")))
            .join(least, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("to"))
            .distinct()
        )
        # Small star: of each node, all smaller neighbours and the node itself move to the smallest.
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        moved = reliable_checkpoint(
            large.join(least, "node")
            .select(F.explode(F.array(F.col("node"), F.col("to"))).alias("node"), F.col("low").alias("to"))
            .distinct()
        )
        roots = moved.filter("node = to").select(F.col("to"))
        open_ends = moved.join(roots, "to", "left_anti").limit(1).count()
        repeated = moved.groupBy("node").count().filter("count > 1").limit(1).count()
        links = moved
        if not open_ends and not repeated:
            return links.select("node", F.col("to").alias("component"))
