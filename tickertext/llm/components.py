"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.session import written


def _hooked(edges: DataFrame, upward_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``edges`` has node > other. With ``upward_only`` the larger neighbours move, otherwise the node
    itself and its smaller neighbours do. Alternating the two ends in one star per component.
    """
    if upward_only:
        edges = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    around = edges.join(least, "node")
    if upward_only:
        moved = around.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = (around.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(least.select("node", F.col("least").alias("other"))))
    return moved.where("node <> other").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one neighbour, which has no smaller one itself: one star per component."""
    ends = (edges.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("other", F.lit(0), F.lit(1))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of ids; direction, repeats, nulls and self-links do not matter. Each
    pass is two grouped minimums over the links, written to the shared folder, and the number of
    passes grows with the logarithm of the longest chain; links that form stars already need none.
    Nodes without a link are not returned.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "component-links")
    while not _settled(edges):
        edges = written(_hooked(_hooked(edges, True), False), "component-links")
    return edges.select("node", F.col("other").alias("component"))
