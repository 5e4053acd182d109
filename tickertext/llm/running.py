"""Places and running sums within groups of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from tickertext.session import written


def _numbered(group: str, amount: str):
    """Number the sorted rows of one partition; ``spans`` marks those of its first group."""
    def number(batches):
        last, place, total, first = None, 0, 0, True
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(group).to_numpy(zero_copy_only=False)
            sums = np.cumsum(batch.column(amount).to_numpy(zero_copy_only=False))
            new = np.concatenate([[last is None or keys[0] != last], keys[1:] != keys[:-1]])
            # The group that goes on from the batch before begins at a negative place.
            begins = np.concatenate([[-place], np.flatnonzero(new)])
            earlier = np.concatenate([[-total], np.where(begins[1:] > 0, sums[begins[1:] - 1], 0)])
            owner = np.cumsum(new)
            places, totals = np.arange(len(keys)) - begins[owner], sums - earlier[owner]
            spans = first & (owner <= (last is None))
            first = bool(spans[-1])
            last, place, total = keys[-1], int(places[-1]) + 1, int(totals[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places), pa.array(totals), pa.array(spans)],
                                             [*batch.schema.names, "place", "total", "spans"])
    return number


def running(rows: DataFrame, group: str, order: list[Column], amount: str) -> DataFrame:
    """Rows with their ``place`` in their group (from 0) and the ``total`` of ``amount`` up to and with them.

    Rows are sorted by ranges, so a large group lies in several partitions; its parts are then moved on by
    what lies before them. ``group`` and ``amount`` are whole numbers and never null. The result is written
    before it is numbered across partitions, so that ties have one order.
    """
    ordered = rows.orderBy(F.col(group), *order).withColumn("part", F.spark_partition_id())
    schema = StructType(list(ordered.schema.fields)).add("place", LongType()).add("total", LongType()).add("spans", BooleanType())
    schema["part"].dataType = IntegerType()
    found = written(ordered.mapInArrow(_numbered(group, amount), schema), "running")
    # One group per partition at most begins before it.
    pieces = found.join(F.broadcast(found.where("spans").select(group).distinct()), group, "left_semi")
    pieces = pieces.groupBy(group, "part").agg(F.count("*").alias("rows"), F.sum(amount).alias("sum"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(group, "part", F.sum("rows").over(before).alias("rows_before"), F.sum("sum").over(before).alias("sum_before"))
    moved = found.join(F.broadcast(pieces.where("rows_before > 0")), [group, "part"], "left")
    within = lambda name, before: (F.col(name) + F.when(F.col("spans"), F.coalesce(before, F.lit(0))).otherwise(0)).alias(name)
    return moved.select(*rows.columns, within("place", "rows_before"), within("total", "sum_before"))
