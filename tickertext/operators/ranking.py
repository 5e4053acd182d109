"""Row positions in a sorted order, computed without moving all rows into one task.

``F.row_number().over(Window.orderBy(...))`` with no partition key sends every row to a single
task. Here the rows are range-partitioned and sorted by Spark, each sorted partition numbers its own
rows, and the number of rows in earlier partitions (one small row per partition and group) is
added. The sorted rows are checkpointed so that both passes see the same partitioning, also after a
lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertext.operators.lookup import bounded_broadcast
from tickertext.session import checkpoint_root


def _order_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_rows(df: DataFrame, order: Sequence, name: str = "rank",
              group: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based position by ``order`` (within each ``group`` value, if given).

    ``order`` must make positions unique (end it with a key column).
    """
    group = list(group)
    checkpoint_root(df.sparkSession)
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + [_order_col(o) for o in order]
    numbered = (df.orderBy(*sort_keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = numbered.withColumn("_local", local)
    # One row per (partition, group): where the group starts inside the partition and its size.
    blocks = numbered.groupBy("_pid", *group).agg(F.min("_local").alias("_first"),
                                                   F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    blocks = blocks.select("_pid", *group, "_first", "_offset")
    if not group:
        # One row per partition: its size is bounded by the partition count.
        blocks = F.broadcast(blocks)
    else:
        # At most (partitions + groups) rows: broadcast when the count allows, else shuffle-join.
        blocks = bounded_broadcast(blocks)
    b = blocks.select(*[F.col(c).alias(f"_b{c}") for c in blocks.columns])
    cond = [numbered["_pid"] == b["_b_pid"]] + [numbered[g].eqNullSafe(b[f"_b{g}"]) for g in group]
    joined = numbered.join(b, on=cond, how="inner").drop(*[f"_b{g}" for g in group], "_b_pid")
    joined = joined.withColumnsRenamed({"_b_first": "_first", "_b_offset": "_offset"})
    pos = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_local", "_first", "_offset")


def top_k(df: DataFrame, order: Sequence, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position (a distributed top-k)."""
    head = df.orderBy(*[_order_col(o) for o in order]).limit(int(k))
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*[_order_col(o) for o in order])))
