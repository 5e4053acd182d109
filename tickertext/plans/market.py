"""Tweets against the coin price: trend-weighted hashtags and words, sentiment and volume by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertext.functions.dates import utc_day
from tickertext.functions.text import extract_hashtags
from tickertext.plans.dated_lines import with_trend_weight
from tickertext.plans.prices import (COIN, LATEST_PRICE_POINTS_SQL, METAL, PRICE_TREND_DATES_SQL, coin_metal_comparison,
                                     index_panel, price_trend_dates)
from tickertext.plans.sentiment import LATEST_TWEET_SENTIMENT_SQL, latest_tweet_sentiment
from tickertext.plans.tweets import HASHTAG_PATTERN_SQL, STOP_WORDS_SQL, daily_volume, word_tokens
from tickertext.sources import prices as P
from tickertext.sources.tables import read_table


def _weighted_tweets(spark, base):
    t = read_table(spark, base, "tweets").select(utc_day("ts").alias("day"), "text")
    return with_trend_weight(t, price_trend_dates(spark, base), date="day")


def joint_losses(indices: DataFrame, coin: DataFrame) -> DataFrame:
    """Per index series: days with a change, losing days of the index, the coin and both, and their correlation.

    Both inputs have ``date`` and ``value``, ``indices`` also ``series``. Changes run between successive dates on
    which both have a value; a change from 0 is left out.
    """
    both = (indices.where("value is not null").select("series", "date", "value")
            .join(coin.where("value is not null").select("date", F.col("value").alias("coin")), "date"))
    before = Window.partitionBy("series").orderBy("date")
    c = (both.withColumn("value_before", F.lag("value").over(before)).withColumn("coin_before", F.lag("coin").over(before))
         .where("value_before <> 0 and coin_before <> 0")
         .select("series", (F.col("value") / F.col("value_before") - 1).alias("x"),
                 (F.col("coin") / F.col("coin_before") - 1).alias("y")))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return c.groupBy("series").agg(
        F.count("*").alias("days"), F.count_if(F.col("x") < 0).alias("index_losses"),
        F.count_if(F.col("y") < 0).alias("coin_losses"),
        F.count_if((F.col("x") < 0) & (F.col("y") < 0)).alias("joint_losses"),
        F.when(varies, F.corr("x", "y")).alias("correlation"))


def market_coin_losses(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stock index loses on the same days as the coin."""
    return joint_losses(index_panel(spark, base), P.latest_price_points(read_table(spark, base, "price_docs"), COIN))


def last_known_values(markets: DataFrame, coin: DataFrame) -> DataFrame:
    """chart, series, date, coin_value, value, value_date: each market's latest value on every date of the coin.

    ``markets`` has ``chart``, ``series``, ``date`` and ``value``, ``coin`` has ``date`` and ``value``; dates are unique within
    a series. A value holds from its date to the day before the next one, the last to the end of the coin's dates.
    """
    coin = coin.where("value is not null").select("date", F.col("value").alias("coin_value"))
    following = F.lead("date").over(Window.partitionBy("chart", "series").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), coin.select(F.max("date")).scalar())
    held = markets.where("value is not null").withColumn("until", until).where("date <= until")
    days = held.select("chart", "series", F.explode(F.sequence("date", "until")).alias("day"), "value", F.col("date").alias("value_date"))
    return (days.withColumnRenamed("day", "date").join(coin, "date")
            .select("chart", "series", "date", "coin_value", "value", "value_date"))


def coin_market_asof(spark: SparkSession, base: str) -> DataFrame:
    """The last known value of the metal and of every stock index next to each day's coin price."""
    pair = coin_metal_comparison(spark, base)
    metal = pair.select(F.lit("prices").alias("chart"), F.lit(METAL).alias("series"), "date", F.col("metal_value").alias("value"))
    indices = index_panel(spark, base).select(F.lit("indices"), "series", "date", "value")
    return last_known_values(metal.union(indices), pair.select("date", F.col("coin_value").alias("value")))


def hashtag_trend_scores(spark: SparkSession, base: str) -> DataFrame:
    """term, score, n, rising, falling: hashtag occurrences weighted by the day's coin trend."""
    t = _weighted_tweets(spark, base).select("weight", F.explode(extract_hashtags("text")).alias("term"))
    return t.groupBy("term").agg(
        F.sum("weight").cast("long").alias("score"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("weight") == 1, 1)).alias("rising"),
        F.count(F.when(F.col("weight") == -1, 1)).alias("falling"))


def tweet_word_trend_scores(spark: SparkSession, base: str) -> DataFrame:
    """word, score, n: stop-word-filtered tweet words weighted by the day's coin trend."""
    w = word_tokens(spark, base, _weighted_tweets(spark, base), keep=["weight"])
    return w.groupBy("word").agg(F.sum("weight").cast("long").alias("score"), F.count(F.lit(1)).alias("n"))


def sentiment_vs_trend(spark: SparkSession, base: str) -> DataFrame:
    """date, direction, tweets, sentiment for each labelled coin day (latest row per tweet id)."""
    s = latest_tweet_sentiment(spark, base).groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("sentiment").cast("long").alias("sentiment"))
    days = price_trend_dates(spark, base).select("date", "direction")
    j = days.join(s.withColumnRenamed("day", "date"), "date", "left")
    return j.select("date", "direction", F.coalesce("tweets", F.lit(0)).cast("long").alias("tweets"),
                    F.coalesce("sentiment", F.lit(0)).cast("long").alias("sentiment"))


def tweet_volume_vs_price(spark: SparkSession, base: str) -> DataFrame:
    """date, coin_value, volume on one date axis (full outer)."""
    vol = daily_volume(read_table(spark, base, "tweets")).withColumnRenamed("day", "date")
    coin = P.latest_price_points(read_table(spark, base, "price_docs"), COIN).select(
        "date", F.col("value").alias("coin_value"))
    return coin.join(vol, "date", "full").select("date", "coin_value", "volume")


# --- DuckDB statements of the same results. ---


_WEIGHTED_TWEETS = f"""SELECT tw.text, coalesce(t.weight, 0) AS weight FROM tweets tw
  LEFT JOIN ({PRICE_TREND_DATES_SQL}) t ON CAST(tw.ts AT TIME ZONE 'UTC' AS DATE) = t.date"""

HASHTAG_TREND_SCORES_SQL = f"""
WITH x AS (SELECT weight, lower(unnest(regexp_extract_all(coalesce(text, ''), '{HASHTAG_PATTERN_SQL}', 1))) AS term FROM ({_WEIGHTED_TWEETS}))
SELECT term, CAST(sum(weight) AS BIGINT) AS score, count(*) AS n, count(*) FILTER (WHERE weight = 1) AS rising,
       count(*) FILTER (WHERE weight = -1) AS falling FROM x GROUP BY term
"""

TWEET_WORD_TREND_SCORES_SQL = f"""
WITH x AS (SELECT weight, unnest(list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> '')) AS token FROM ({_WEIGHTED_TWEETS}))
SELECT lower(token) AS word, CAST(sum(weight) AS BIGINT) AS score, count(*) AS n FROM x
WHERE token NOT IN (SELECT word FROM ({STOP_WORDS_SQL})) GROUP BY 1
"""

SENTIMENT_VS_TREND_SQL = f"""
WITH s AS (SELECT day, count(*) AS tweets, sum(sentiment) AS sentiment FROM ({LATEST_TWEET_SENTIMENT_SQL}) GROUP BY day)
SELECT t.date, t.direction, CAST(coalesce(s.tweets, 0) AS BIGINT) AS tweets, CAST(coalesce(s.sentiment, 0) AS BIGINT) AS sentiment
FROM ({PRICE_TREND_DATES_SQL}) t LEFT JOIN s ON t.date = s.day
"""

TWEET_VOLUME_VS_PRICE_SQL = f"""
WITH v AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, CAST(sum(coalesce(retweets, 0) + 1) AS BIGINT) AS volume FROM tweets GROUP BY 1),
c AS (SELECT date, value AS coin_value FROM ({LATEST_PRICE_POINTS_SQL}) WHERE series = 'coin_close')
SELECT coalesce(c.date, v.date) AS date, c.coin_value, v.volume FROM c FULL OUTER JOIN v ON c.date = v.date
"""
