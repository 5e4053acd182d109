"""Hot keys: one feed, one hashtag and one author holding a third of all rows (rows made up for
the test) give the same answers as a plain Python computation."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from tickertext.operators.archive import merge_tweet_rows
from tickertext.operators.counting import hashtag_counts, rank_counts


def hot_tweets(spark, n=6000):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        feed = "hotfeed" if hot else f"feed{rng.randint(0, 40)}"
        tags = " ".join(["#coin"] + [f"#t{rng.randint(0, 300)}" for _ in range(rng.randint(0, 3))])
        fetched = dt.datetime(2017, 1, 1) + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((i // 2, feed, fetched, f"text {tags}"))
    return rows, spark.createDataFrame(rows, "id bigint, feed string, fetched_at timestamp, text string")


def test_hot_feed_and_tag_counts(spark):
    rows, df = hot_tweets(spark)
    want = collections.Counter()
    for _, feed, _, text in rows:
        for tok in text.split(" "):
            if tok.startswith("#"):
                want[(feed, tok)] += 1
    got = {(r["feed"], r["term"]): r["n"] for r in hashtag_counts(df.repartition(9), by=["feed"]).collect()}
    assert got == dict(want)
    ranked = rank_counts(hashtag_counts(df, by=["feed"]), by=["feed"]).filter(F.col("feed") == "hotfeed")
    order = sorted([(t, n) for (f, t), n in want.items() if f == "hotfeed"], key=lambda x: (-x[1], x[0]))
    assert [(r["term"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [(t, i + 1) for i, (t, _) in enumerate(order)]


def test_hot_id_latest_row(spark):
    rows, df = hot_tweets(spark)
    rows = rows + [(0, f"f{k}", dt.datetime(2016, 1, 1) + dt.timedelta(hours=k), "x") for k in range(2000)]
    df = spark.createDataFrame(rows, df.schema)
    best = {}
    for i, feed, fetched, text in rows:
        key = (-fetched.timestamp(), feed)
        if i not in best or key < best[i][0]:
            best[i] = (key, feed, fetched)
    full = df.withColumn("username", F.lit("u")).withColumn("ts", F.col("fetched_at")).withColumn(
        "retweets", F.lit(0).cast("long")).withColumn("favorites", F.lit(0).cast("long"))
    got = {r["id"]: (r["feed"], r["fetched_at"]) for r in merge_tweet_rows(full).collect()}
    assert got == {i: (b[1], b[2]) for i, b in best.items()}
