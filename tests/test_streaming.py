"""Streaming jobs: the final tables equal the batch results, also after a stop and restart."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickertext.operators.archive import merge_tweet_rows
from tickertext.operators.counting import hashtag_counts
from tickertext.session import scratch_path
from tickertext.sources.tables import read_table
from tickertext.streaming import jobs as SJ


def land(df, landing, slices):
    for part in slices:
        part.coalesce(1).write.mode("append").parquet(landing)


def arrival_slices(df, n):
    lo, hi = df.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
    s = df.withColumn("_s", F.floor((F.unix_micros("fetched_at") - lo) * n / (hi - lo + 1)))
    return [s.filter(F.col("_s") == i).drop("_s") for i in range(n)]


def test_hashtag_counts_survive_restart(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    parts = arrival_slices(tweets, 5)
    landing, sink, ck = (scratch_path(spark, x) for x in ("land", "sink", "ck"))
    land(tweets, landing, parts[:2])
    SJ.hashtag_counts_stream(spark, landing, sink, ck)  # stops after the files present
    land(tweets, landing, parts[2:])
    got = SJ.hashtag_counts_stream(spark, landing, sink, ck)  # restarts from its checkpoint
    assert_same_rows(got, hashtag_counts(tweets).collect())
    again = SJ.hashtag_counts_stream(spark, landing, sink, ck)  # nothing new: unchanged
    assert_same_rows(again, hashtag_counts(tweets).collect())


def test_archive_survives_restart(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    parts = arrival_slices(tweets, 3)
    landing, table, ck = (scratch_path(spark, x) for x in ("land", "archive", "ck"))
    land(tweets, landing, parts[:1])
    SJ.tweet_archive_stream(spark, landing, table, ck)
    land(tweets, landing, parts[1:])
    got = SJ.tweet_archive_stream(spark, landing, table, ck)
    assert_same_rows(got, merge_tweet_rows(tweets).collect())


def test_daily_volume_counts_late_rows(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    landing, sink, ck = (scratch_path(spark, x) for x in ("land", "sink", "ck"))
    land(tweets, landing, arrival_slices(tweets, 4))
    got = SJ.daily_volume_stream(spark, landing, sink, ck, files_per_batch=2)
    want = tweets.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum(F.coalesce("retweets", F.lit(0)) + 1).cast("long").alias("volume"))
    assert_same_rows(got, want.collect())


def test_post_window_counts_survive_restart(spark, odd_dir):
    import collections

    import pyarrow.parquet as pq

    from tickertext.operators import forum as FO
    posts = read_table(spark, odd_dir, "forum_posts")
    parts = arrival_slices(posts, 3)
    landing, sink, ck = (scratch_path(spark, x) for x in ("land", "sink", "ck"))
    land(posts, landing, parts[:1])
    SJ.post_window_counts_stream(spark, landing, sink, ck)
    land(posts, landing, parts[1:])
    got = SJ.post_window_counts_stream(spark, landing, sink, ck)

    first = {}
    for r in pq.read_table(f"{odd_dir}/forum_posts.parquet").to_pylist():
        if r["id"] not in first or r["fetched_at"] < first[r["id"]]["fetched_at"]:
            first[r["id"]] = r
    want = collections.Counter()
    for r in first.values():
        c = r["created"]
        w = int((c - FO.WINDOW_ORIGIN) // FO.WINDOW_STRIDE)
        if c >= FO.WINDOW_ORIGIN and w < FO.window_count() and c <= FO.WINDOW_ORIGIN + FO.WINDOW_STRIDE * w + FO.WINDOW_SPAN:
            want[(r["sub"], w)] += 1
    assert_same_rows(got, [(s, w, n) for (s, w), n in want.items()])


def test_state_partitions_leave_session_setting_alone(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    landing, sink, ck = (scratch_path(spark, x) for x in ("land", "sink", "ck"))
    land(tweets, landing, arrival_slices(tweets, 2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = SJ.hashtag_counts_stream(spark, landing, sink, ck, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same_rows(got, hashtag_counts(tweets).collect())


def test_a_comment_id_is_written_once_even_after_a_restart(spark, odd_dir):
    comments = read_table(spark, odd_dir, "forum_comments")
    parts = arrival_slices(comments, 3)
    landing, sink, ck = (scratch_path(spark, x) for x in ("land", "sink", "ck"))
    land(comments, landing, parts[:2])
    SJ.comment_activity_stream(spark, landing, sink, ck)
    land(comments, landing, parts[2:])
    land(comments, landing, parts[:1])  # the first files arrive again
    got = SJ.comment_activity_stream(spark, landing, sink, ck)
    ids = [r["id"] for r in SJ.read_batches(spark, sink).select("id").collect()]
    assert len(ids) == len(set(ids)) == comments.select("id").distinct().count()
    assert got.agg({"comments": "sum"}).first()[0] == len(ids)
