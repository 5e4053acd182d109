"""Incremental jobs over arriving crawl and feed files.

Sources are folders that receive Parquet files in arrival order; each trigger reads a bounded
number of new files. State (running counts, ids already seen) lives in Spark's checkpointed state
store, partitioned by key. Every micro-batch's output goes through ``foreachBatch`` into a new
sub-folder ``batch=<id>/attempt=<uuid>`` of the sink; nothing is overwritten or deleted. A batch
replayed after a failure produces the same rows again (same input files, same restored state), and
readers take one value per key and batch, so the replay changes nothing. Restarting a job with the
same checkpoint and sink continues from the first unprocessed file.

Running totals are emitted in update mode (only keys changed by the batch); the current value of
a key is the one written by its latest batch.

The number of state partitions of a stateful stream is fixed when it first starts (it is kept in
the checkpoint) and is not coalesced at run time, so jobs take it as ``state_partitions``; by
default the session's ``spark.sql.shuffle.partitions`` applies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, utc_day
from tickertext.functions.text import extract_hashtags
from tickertext.operators import archive
from tickertext.operators import forum as FO
from tickertext.sources.tables import FORUM_COMMENTS, FORUM_POSTS, TWEETS


def file_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing`` (oldest first)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def batch_folder_writer(sink: str):
    """foreachBatch function writing each micro-batch to a new ``<sink>/batch=<id>/attempt=<uuid>``."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{sink.rstrip('/')}/batch={batch_id:010d}/attempt={uuid.uuid4().hex}")
    return write


def run_available(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                  writer=None, state_partitions: int | None = None) -> None:
    """Process every file available now, batch by batch, then stop."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        # Read by the stream when it starts (a restart keeps the value from its checkpoint).
        spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        q = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(writer or batch_folder_writer(sink)).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.option("basePath", sink).parquet(f"{sink.rstrip('/')}/batch=*/attempt=*").drop("attempt")


def current_values(spark: SparkSession, sink: str, keys, values) -> DataFrame:
    """Per key, the values written by the latest batch that changed it."""
    rows = read_batches(spark, sink)
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def hashtag_counts_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Running hashtag occurrence counts; returns the current (term, n) table."""
    s = file_stream(spark, landing, TWEETS, files_per_batch)
    counts = s.select(F.explode(extract_hashtags("text")).alias("term")).groupBy("term").count()
    run_available(counts.withColumnRenamed("count", "n"), sink, checkpoint, state_partitions=state_partitions)
    return current_values(spark, sink, ["term"], ["n"])


def daily_volume_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Running daily volume (retweets + 1 per row); late rows update their own day."""
    s = file_stream(spark, landing, TWEETS, files_per_batch)
    vol = s.select(utc_day("ts").alias("day"), (F.coalesce("retweets", F.lit(0)) + 1).alias("v"))
    totals = vol.groupBy("day").agg(F.sum("v").cast("long").alias("volume"))
    run_available(totals, sink, checkpoint, state_partitions=state_partitions)
    return current_values(spark, sink, ["day"], ["volume"])


def first_rows(rows: DataFrame) -> DataFrame:
    """Per id, its earliest row, and the times of the first and the latest batch that brought the id.

    Spark keeps this in its state store. All rows of a batch share one ``current_timestamp``, which is logged
    with the batch, so that a replay sees the same.
    """
    now = rows.withColumn("now", F.current_timestamp())
    return now.groupBy("id").agg(F.min(F.struct("fetched_at", "sub", "created")).alias("first"),
                                 F.min("now").alias("since"), F.max("now").alias("seen"))


def new_ids_writer(sink: str):
    """foreachBatch function writing the first row of each id that no earlier batch brought."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_folder_writer(sink)(batch_df.where("since = seen").select("id", "first"), batch_id)
    return write


def _firsts(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink)
    g = rows.groupBy("id").agg(F.min("first").alias("first"))
    return g.select("id", "first.sub", "first.created")


def post_window_counts_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                              files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Distinct posts per forum and crawl window, each id counted once with its first row."""
    s = file_stream(spark, landing, FORUM_POSTS, files_per_batch)
    run_available(first_rows(s), sink, checkpoint, "update", new_ids_writer(sink), state_partitions)
    f = _firsts(spark, sink)
    n = FO.window_count()
    f = f.filter(FO.in_crawl_windows(F.col("created"), n))
    return f.groupBy("sub", FO.window_no(F.col("created")).alias("window_no")).agg(F.count(F.lit(1)).alias("posts"))


def comment_activity_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Distinct comments per forum and UTC day of creation, each id counted once."""
    s = file_stream(spark, landing, FORUM_COMMENTS, files_per_batch)
    run_available(first_rows(s), sink, checkpoint, "update", new_ids_writer(sink), state_partitions)
    f = _firsts(spark, sink).withColumn("day", utc_day(epoch_to_timestamp(F.col("created"))))
    return f.groupBy("sub", "day").agg(F.count(F.lit(1)).alias("comments"))


def tweet_archive_stream(spark: SparkSession, landing: str, archive_path: str, checkpoint: str,
                         files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Upsert every arriving batch of feed rows into the tweet archive; returns the archive."""
    s = file_stream(spark, landing, TWEETS, files_per_batch)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        archive.upsert_batch(archive_path, batch_df, f"{batch_id:010d}", "tweets")
        archive.merge_tiers(spark, archive_path)

    run_available(s, archive_path, checkpoint, output_mode="append", writer=upsert,
                  state_partitions=state_partitions)
    return archive.read_current(spark, archive_path, "tweets")
