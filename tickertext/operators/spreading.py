"""Values that spread along weighted links until they settle: influence from replies, mood from neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.session import written

# Passes over the links between two looks at whether values have settled.
PASSES = 4


def settled_values(nodes: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """``node`` and ``value``, solving value(t) = base(t) + sum of weight * value(s) over links from s to t.

    ``nodes`` has ``node``, ``base`` and a first guess ``value``, all 0 or more; ``links`` has ``source``,
    ``target`` and ``weight`` from 0 to 1, and both ends are nodes. Each pass is a join on the source and a sum by
    target, which is combined before it is shuffled. Passes end when the last one changed no value by more
    than ``tolerance`` of itself. With links that hand on at most a share d of every value, or take at most a
    share d from the sources of each node, values are then off by at most tolerance * d / (1 - d).
    """
    nodes, links = written(nodes.select("node", "base", "value"), "spreading-nodes"), written(links, "spreading-links")
    values = nodes.select("node", "value")
    fixed = nodes.select("node", F.col("base").alias("value"))
    while True:
        for _ in range(PASSES):
            before = values
            handed = links.join(values, links["source"] == values["node"]).select(
                F.col("target").alias("node"), (F.col("weight") * F.col("value")).alias("value"))
            values = fixed.union(handed).groupBy("node").agg(F.sum("value").alias("value"))
        both = written(values.join(before.withColumnRenamed("value", "before"), "node"), "spread-values")
        values = both.select("node", "value")
        if both.where(F.abs(F.col("value") - F.col("before")) > tolerance * F.col("value")).isEmpty():
            return values
