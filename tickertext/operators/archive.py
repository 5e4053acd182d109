"""Keyed tables kept current by upserting batches: one row per id, newest fetch wins.

A table is a folder of batch sub-folders (``batch=<name>/attempt=<uuid>``). Upserting a batch
writes, into a new attempt folder (nothing is ever deleted or overwritten), only the merged
*state* of the ids in that batch: the preferred row (as a struct whose leading fields are
the preference order, so ``min`` picks it) and the least fetch time, once for each value that is counted
(a feed or a fetch time). Reading merges the states of all batches with the same aggregation. The
merge is associative, commutative and idempotent, so batches may arrive in any order, be
re-written after a failure, or be upserted twice without changing the result. Writes are
O(batch); reads are one grouped aggregation with map-side combining. ``merge_tiers`` keeps a
table that takes many batches in few parts: whenever several parts are about equally large, it
writes their merged states as one part and notes which ones that replaces. Each row is thus
rewritten about once per tier. Replaced parts are passed over from then on; they are never
deleted here, which is left to whoever looks after the storage.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TWEET_FIELDS = ["feed", "username", "ts", "retweets", "favorites", "text", "fetched_at"]
POST_FIELDS = ["title", "author", "text", "created", "likes", "ups", "downs", "score", "url", "thumbnail",
               "fullname", "gilded", "num_comments", "num_reports", "over_18", "sub", "domain", "fetched_at"]
COMMENT_FIELDS = ["post_id", "parent_id", "author", "text", "created", "likes", "ups", "downs", "score", "sub",
                  "fetched_at"]


def _age():
    return (-F.unix_micros(F.col("fetched_at"))).alias("_age")


def _versions(rows: DataFrame, version: str, fields, *apart: str) -> DataFrame:
    """Of raw rows, the preferred one and the least fetch time per id, ``version`` value and columns ``apart``."""
    best = F.min(F.struct(_age(), *[F.col(c) for c in fields])).alias("best")
    return (rows.repartition("id").withColumn("version", F.col(version)).groupBy("id", "version", *apart)
            .agg(best, F.min("fetched_at").alias("first_fetched_at")))


def _merged(states: DataFrame) -> DataFrame:
    """One state per id and version; the rows of an id are brought together once, for later steps too."""
    return (states.repartition("id").groupBy("id", "version")
            .agg(F.min("best").alias("best"), F.min("first_fetched_at").alias("first_fetched_at")))


def _current(states: DataFrame, fields, count: str, first_fetched: bool = True) -> DataFrame:
    """The preferred row per id, with the number of its versions as ``count``."""
    ids = states.groupBy("id").agg(F.min("best").alias("best"), F.count("version").cast("int").alias(count),
                                   F.min("first_fetched_at").alias("first_fetched_at"))
    return ids.select("id", *[F.col(f"best.{c}").alias(c) for c in fields], count, *["first_fetched_at"] * first_fetched)


def merge_tweet_rows(rows: DataFrame) -> DataFrame:
    """One current row per tweet id from raw feed rows (order and repeats do not matter)."""
    return _current(_versions(rows, "feed", TWEET_FIELDS), TWEET_FIELDS, "feeds")


def merge_versioned_rows(rows: DataFrame, fields, first_fetched: bool = True) -> DataFrame:
    """One current row per id (greatest fetched_at) with versions and, optionally, first fetch time."""
    return _current(_versions(rows, "fetched_at", fields), fields, "versions", first_fetched)


# -- the keyed table on storage

# Per kind: the column whose values are counted, the fields kept, the name of the count, and whether
# the first fetch time is part of the table.
KINDS = {
    "tweets": ("feed", TWEET_FIELDS, "feeds", True),
    "posts": ("fetched_at", POST_FIELDS, "versions", True),
    "comments": ("fetched_at", COMMENT_FIELDS, "versions", False),
}


def upsert_batch(table_path: str, batch: DataFrame, batch_name: str, kind: str) -> None:
    """Upsert ``batch`` rows into the keyed table at ``table_path``.

    Each call writes a new attempt folder; re-running a batch adds an identical state, which the
    idempotent merge absorbs, so the current table does not change.
    """
    version, fields, _, _ = KINDS[kind]
    _versions(batch, version, fields).write.parquet(f"{table_path.rstrip('/')}/batch={batch_name}/attempt={uuid.uuid4().hex}")


def upsert_by_fetch(table_path: str, rows: DataFrame, kind: str) -> None:
    """Upsert rows as one batch per month of ``fetched_at``, all written in one pass.

    The rows of a month are brought together, in as many files as their size needs.
    """
    version, fields, _, _ = KINDS[kind]
    month = F.date_format("fetched_at", "yyyy-MM")
    state = _versions(rows.withColumn("batch", month), version, fields, "batch")
    (state.withColumn("attempt", F.lit(uuid.uuid4().hex)).hint("rebalance", "batch")
     .write.mode("append").partitionBy("batch", "attempt").parquet(table_path))


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def live_parts(spark: SparkSession, table_path: str) -> list[str]:
    """Folders that make up the table: every attempt but those replaced by a merged one."""
    table = table_path.rstrip("/")
    parts, notes = _listed(spark, f"{table}/batch=*/attempt=*"), _listed(spark, f"{table}/_replaced/*")
    replaced = {row[0] for row in spark.read.text(notes).collect()} if notes else set()
    return [part for part in parts if part.split("/batch=")[1] not in replaced]


def _states(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(*live_parts(spark, table_path))


def merge_tiers(spark: SparkSession, table_path: str, fan_in: int = 8, smallest: int = 1 << 20) -> None:
    """Merge parts of about equal size until fewer than ``fan_in`` are left of each.

    Parts of up to ``smallest`` bytes count as equal; above, each tier is ``fan_in`` times as large as the one below.
    The note on what a merged part replaces is written after the part. A failure in between leaves both, which
    changes nothing, as states may be merged twice.
    """
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    while True:
        tiers = defaultdict(list)
        for part in live_parts(spark, table_path):
            path = fs.Path(part)
            size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
            tiers[math.ceil(math.log(max(size / smallest, 1), fan_in))].append(part)
        full = [parts for _, parts in sorted(tiers.items()) if len(parts) >= fan_in]
        if not full:
            return
        name = uuid.uuid4().hex
        _merged(spark.read.parquet(*full[0])).write.parquet(f"{table_path.rstrip('/')}/batch=merged/attempt={name}")
        replaced = spark.createDataFrame([(part.split("/batch=")[1],) for part in full[0]], "attempt string")
        replaced.coalesce(1).write.text(f"{table_path.rstrip('/')}/_replaced/{name}")


def read_current(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """The current table: one row per id, merged over all upserted batches."""
    _, fields, count, first_fetched = KINDS[kind]
    return _current(_merged(_states(spark, table_path)), fields, count, first_fetched)


def compact(spark: SparkSession, table_path: str, out_path: str) -> None:
    """Write the merged state of every id of ``table_path`` as a single batch of a new table.

    Reading the new table gives the same current rows; later batches can be upserted into it.
    """
    _merged(_states(spark, table_path)).write.parquet(f"{out_path.rstrip('/')}/batch=compacted/attempt={uuid.uuid4().hex}")
