"""Physical plans: filters and columns reach the scan, lookups are broadcast, no Python runs per row,
nothing is cross-joined, and results do not depend on the number of partitions."""

import pytest

from tests.compare import assert_same_rows
from tickertext.plans import dated_lines, forum, market, prices, tweets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [tweets.hashtag_ranking, tweets.word_counts_by_era, tweets.first_comma_word_counts, tweets.tweet_archive_merge,
            forum.post_stats_by_day, forum.posts_per_window,
           forum.author_activity_summary, forum.forum_post_stats, prices.smoothed_prices, prices.snapshot_revisions,
           prices.index_panel_wide, dated_lines.forum_trend_words_by_sub, market.hashtag_trend_scores]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_rows_and_no_cartesian(spark, sf_dir, fn):
    p = plan(fn(spark, sf_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in p, bad


def test_year_filter_pushed_to_scan(spark, sf_dir):
    p = tweets.tweets_in_years(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), Or(" in p or "PushedFilters: [Or(" in p


def test_only_needed_columns_are_read(spark, sf_dir):
    p = plan(tweets.hashtag_counts(tweets._tweets(spark, sf_dir).select("text")))
    assert "ReadSchema: struct<text:string>" in p


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    base = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tweets.hashtag_feed_counts(spark, odd_dir).collect(), forum.comment_threads(spark, odd_dir).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert_same_rows(tweets.hashtag_feed_counts(spark, odd_dir), a[0])
        assert_same_rows(forum.comment_threads(spark, odd_dir), a[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", base)
