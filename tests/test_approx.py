"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, utc_day
from tickertext.operators.counting import hashtag_counts, hashtag_terms
from tickertext.plans import forum, tweets
from tickertext.sources.tables import read_table


def test_distinct_authors_within_five_percent(spark, sf_dir):
    est = {r["day"]: r["est"] for r in forum.approx_distinct_authors_by_day(spark, sf_dir).collect()}
    a = (read_table(spark, sf_dir, "forum_posts").select("author", "created")
         .unionByName(read_table(spark, sf_dir, "forum_comments").select("author", "created"))
         .filter(F.col("author").isNotNull()).withColumn("day", utc_day(epoch_to_timestamp(F.col("created")))))
    exact = {r["day"]: r["n"] for r in a.groupBy("day").agg(F.count_distinct("author").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_hashtags_within_five_percent(spark, sf_dir):
    est = {r["feed"]: r["est"] for r in tweets.approx_distinct_hashtags_by_feed(spark, sf_dir).collect()}
    t = hashtag_terms(read_table(spark, sf_dir, "tweets"), keep=["feed"])
    exact = {r["feed"]: r["n"] for r in t.groupBy("feed").agg(F.count_distinct("term").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_few_distinct_hashtags_are_kept_and_counted_exactly(spark, tmp_path):
    rows = spark.range(8000).selectExpr("cast(id % 8 as string) as feed", "concat('#t', id, ' #T', id) as text")
    rows.write.parquet(str(tmp_path / "tweets.parquet"))
    got = {r["feed"]: r["est"] for r in tweets.approx_distinct_hashtags_by_feed(spark, str(tmp_path)).collect()}
    assert got == {str(feed): 1000 for feed in range(8)}


def test_heavy_hitters(spark, sf_dir):
    counts = {r["term"]: r["n"] for r in hashtag_counts(read_table(spark, sf_dir, "tweets")).collect()}
    total = sum(counts.values())
    got = {r["term"]: r["est_n"] for r in tweets.approx_top_hashtags(spark, sf_dir).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.009 * total and abs(got[t] - counts[t]) <= 0.001 * total for t in got)


def test_score_quantiles_within_rank_error(spark, sf_dir):
    got = forum.approx_post_score_quantiles(spark, sf_dir).collect()
    latest = forum.latest_posts(spark, sf_dir, ["sub", "score"]).collect()
    by_sub = {}
    for r in latest:
        by_sub.setdefault(r["sub"], []).append(r["score"])
    assert len(got) == 3 * len(by_sub)
    for r in got:
        s = by_sub[r["sub"]]
        m = len(s)
        below = sum(v < r["value"] for v in s)
        at_most = sum(v <= r["value"] for v in s)
        assert below <= (r["q"] + 0.01) * m and at_most >= (r["q"] - 0.01) * m
