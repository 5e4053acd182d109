"""Keyed upsert tables: batch order, repeated batches and repeats inside a batch do not matter."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickertext.operators import archive
from tickertext.operators.archive import (POST_FIELDS, compact, merge_tweet_rows, merge_versioned_rows, read_current,
                                         upsert_batch)
from tickertext.session import scratch_path
from tickertext.sources.tables import read_table


def _slices(df, n):
    lo_hi = df.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
    span = lo_hi[1] - lo_hi[0] + 1
    s = df.withColumn("_s", F.floor((F.unix_micros("fetched_at") - lo_hi[0]) * n / span))
    return [s.filter(F.col("_s") == i).drop("_s") for i in range(n)]


def test_tweet_archive_any_batch_order_and_rerun(spark, odd_dir):
    rows = read_table(spark, odd_dir, "tweets")
    want = merge_tweet_rows(rows).collect()
    table = scratch_path(spark, "archive-test")
    parts = _slices(rows, 4)
    for i in [3, 1, 0, 2, 1]:  # out of order, batch 1 twice
        upsert_batch(table, parts[i], f"b{i}", "tweets")
    assert_same_rows(read_current(spark, table, "tweets"), want)
    compacted = scratch_path(spark, "archive-compacted")
    compact(spark, table, compacted)
    upsert_batch(compacted, parts[0], "b0", "tweets")  # a late replay after compaction
    assert_same_rows(read_current(spark, compacted, "tweets"), want)


def test_post_table_rerun_changes_nothing(spark, odd_dir):
    rows = read_table(spark, odd_dir, "forum_posts")
    table = scratch_path(spark, "post-table-test")
    for i, part in enumerate(_slices(rows, 3)):
        upsert_batch(table, part, f"w{i}", "posts")
    first = read_current(spark, table, "posts").collect()
    upsert_batch(table, _slices(rows, 3)[2], "w2", "posts")
    upsert_batch(table, rows.unionByName(rows), "again", "posts")
    assert_same_rows(read_current(spark, table, "posts"), first)
    assert_same_rows(merge_versioned_rows(rows, POST_FIELDS), first)


def test_many_small_batches_stay_in_few_parts(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    table = scratch_path(spark, "tiers")
    batches = [tweets.where(F.pmod(F.hash("id", "feed"), F.lit(30)) == i) for i in range(30)]
    for i, batch in enumerate(batches):
        archive.upsert_batch(table, batch.coalesce(1), f"{i:03d}", "tweets")
        archive.merge_tiers(spark, table, fan_in=3, smallest=20_000)
        assert len(archive.live_parts(spark, table)) <= 8
    want = archive.merge_tweet_rows(tweets).collect()
    assert_same_rows(archive.read_current(spark, table, "tweets"), want)
    archive.upsert_batch(table, batches[4], "004", "tweets")  # a batch that arrives again after it was merged
    assert_same_rows(archive.read_current(spark, table, "tweets"), want)


def test_each_month_of_fetches_is_a_batch(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    table = scratch_path(spark, "months")
    archive.upsert_by_fetch(table, tweets, "tweets")
    got = {part.split("batch=")[1][:7] for part in archive.live_parts(spark, table)}
    assert got == {r[0] for r in tweets.select(F.date_format("fetched_at", "yyyy-MM")).distinct().collect()}
    archive.upsert_by_fetch(table, tweets.where("fetched_at < '2016-01-01'"), "tweets")
    assert_same_rows(archive.read_current(spark, table, "tweets"), archive.merge_tweet_rows(tweets).collect())
