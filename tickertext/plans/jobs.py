"""End-to-end jobs: read the input tables, compute, write the outputs, return the result table.

Each ``run_*`` function takes an input folder (the raw tables) and an output folder. It writes the
job's own output format and also a Parquet copy of its result table under ``<output>/result``,
which it returns, so reading the result does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertext.plans import dated_lines, forum, prices, sentiment, tweets
from tickertext.session import scratch_path
from tickertext.sources import text_files as TF
from tickertext.sources.prices import latest_docs
from tickertext.sources.tables import read_table


def _out(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def _keep(spark: SparkSession, df: DataFrame, output: str) -> DataFrame:
    path = _out(output, "result")
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_hashtag_ranking(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Ranked hashtags: writes 'term<TAB>n' lines in rank order to ``<output>/ranked``."""
    result = _keep(spark, tweets.hashtag_ranking(spark, input_dir), output)
    TF.write_counts(result, _out(output, "ranked"))
    return result


def run_tweet_word_ranking(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Ranked tweet words: writes 'word<TAB>n' lines in rank order to ``<output>/ranked``."""
    result = _keep(spark, tweets.tweet_word_ranking(spark, input_dir), output)
    TF.write_counts(result, _out(output, "ranked"), term="word")
    return result


def run_hashtag_sentiment(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Hashtag sentiment: writes 'tag<TAB>[score,0]' lines by tag to ``<output>/scores``."""
    result = _keep(spark, sentiment.hashtag_sentiment_scores(spark, input_dir), output)
    TF.write_sentiment(result, _out(output, "scores"))
    return result


def run_price_trend_dates(spark: SparkSession, input_dir: str, output: str, series: str = prices.COIN) -> DataFrame:
    """Trend days of ``series``: writes the rising and falling dates as two ascending lists."""
    result = _keep(spark, prices.price_trend_dates(spark, input_dir, series), output)
    TF.write_date_lists(result, _out(output, "dates"))
    return result


def run_forum_trend_words(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Trend-weighted forum words: writes 'word<TAB>score' lines to ``<output>/scores``."""
    result = _keep(spark, dated_lines.forum_trend_word_scores(spark, input_dir), output)
    TF.write_counts(result, _out(output, "scores"), term="word", value="score", order=[F.col("word")])
    return result


def run_forum_token_count(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Forum token counts: writes 'word<TAB>n' lines in rank order to ``<output>/ranked``."""
    result = _keep(spark, dated_lines.forum_token_counts(spark, input_dir), output)
    TF.write_counts(result, _out(output, "ranked"), term="word")
    return result


def run_tweet_daily_volume(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Daily volume per era: the result table, partitioned by era, is the output."""
    result = _keep(spark, tweets.tweet_daily_volume(spark, input_dir), output)
    result.write.partitionBy("era").parquet(_out(output, "by_era"))
    return result


def run_index_panel(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Long index panel (series, date, value), written as Parquet partitioned by series."""
    df = prices.index_panel(spark, input_dir)
    result = _keep(spark, df, output)
    # One writer per series (a daily series is bounded by its days), so each series folder gets
    # one file instead of one per task.
    result.repartition("series").write.partitionBy("series").parquet(_out(output, "panel"))
    return result


def run_coin_metal_comparison(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Coin and metal prices on one date axis, also written as a CSV with a header."""
    result = _keep(spark, prices.coin_metal_comparison(spark, input_dir), output)
    result.orderBy("date").write.option("header", True).csv(_out(output, "comparison"))
    return result


def run_forum_post_stats(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Post statistics per day, author and domain: one CSV section per dimension, with headers."""
    result = _keep(spark, forum.forum_post_stats(spark, input_dir), output)
    # Sections are spread over tasks by key (an author section can be large); each file has a header.
    (result.repartition("dimension", "key").sortWithinPartitions("dimension", "key")
     .write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).partitionBy("dimension")
     .csv(_out(output, "sections")))
    return result


def run_price_snapshot_export(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """One JSON document per series from its latest snapshot, in the snapshot's own layout.

    ``map`` snapshots become ``{"bpi": {date: price}}``; ``rows`` snapshots become
    ``{"dataset": {"column_names": [...], "data": [[...], ...]}}``.
    """
    docs = latest_docs(read_table(spark, input_dir, "price_docs"))
    doc = F.when(F.col("layout") == "map", F.to_json(F.struct(F.col("bpi").alias("bpi")))).otherwise(
        F.to_json(F.struct(F.struct("column_names", "data").alias("dataset"))))
    docs.select("series", doc.alias("value")).write.partitionBy("series").text(
        _out(output, "documents"))
    return _keep(spark, prices.price_snapshot_summary(spark, input_dir), output)


def run_chart_series(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Every charted series (prices, stock indices, tweet volume) in date order, one folder per chart."""
    pair = prices.coin_metal_comparison(spark, input_dir).withColumnsRenamed({"coin_value": "coin_close", "metal_value": "metal_fix"})
    points = (pair.unpivot("date", ["coin_close", "metal_fix"], "series", "value").where("value is not null")
              .select(F.lit("prices").alias("chart"), "series", "date", "value")
              .union(prices.index_panel(spark, input_dir).select(F.lit("indices"), "series", "date", "value"))
              .union(tweets.tweet_daily_volume(spark, input_dir).select(F.lit("tweets"), "era", "day", F.col("volume").cast("double"))))
    # A series has one point per calendar date, so a window over it stays small.
    position = F.row_number().over(Window.partitionBy("chart", "series").orderBy("date"))
    result = _keep(spark, points.select("chart", "series", position.alias("position"), "date", "value"), output)
    (result.repartition("chart", "series").sortWithinPartitions("chart", "series", "position")
     .write.partitionBy("chart").parquet(_out(output, "charts")))
    return result


# Registered queries: each job writes to a fresh folder under the checkpoint root.

def hashtag_ranking_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_hashtag_ranking(spark, input_dir, scratch_path(spark, "hashtag-ranking"))


def tweet_word_ranking_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_tweet_word_ranking(spark, input_dir, scratch_path(spark, "tweet-word-ranking"))


def hashtag_sentiment_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_hashtag_sentiment(spark, input_dir, scratch_path(spark, "hashtag-sentiment"))


def price_trend_dates_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_price_trend_dates(spark, input_dir, scratch_path(spark, "price-trend-dates"))


def forum_trend_word_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_forum_trend_words(spark, input_dir, scratch_path(spark, "forum-trend-words"))


def forum_token_count_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_forum_token_count(spark, input_dir, scratch_path(spark, "forum-token-count"))


def tweet_daily_volume_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_tweet_daily_volume(spark, input_dir, scratch_path(spark, "tweet-daily-volume"))


def index_panel_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_index_panel(spark, input_dir, scratch_path(spark, "index-panel"))


def coin_metal_comparison_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_coin_metal_comparison(spark, input_dir, scratch_path(spark, "coin-metal"))


def forum_post_stats_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_forum_post_stats(spark, input_dir, scratch_path(spark, "forum-post-stats"))


def price_snapshot_export_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_price_snapshot_export(spark, input_dir, scratch_path(spark, "price-snapshots"))


def chart_series_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_chart_series(spark, input_dir, scratch_path(spark, "chart-series"))


def forum_crawl_export_job(spark: SparkSession, input_dir: str) -> DataFrame:
    from tickertext.plans.export import run_forum_crawl_export
    return run_forum_crawl_export(spark, input_dir, scratch_path(spark, "forum-crawl-export"))


def price_snapshot_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Save each series' latest snapshot as a JSON document, read the documents back and return
    their points (series, date, value); they equal the latest price points."""
    from tickertext.sources.prices import read_snapshot_documents, snapshot_points
    out = scratch_path(spark, "snapshot-reload")
    run_price_snapshot_export(spark, input_dir, out)
    docs = read_snapshot_documents(spark, _out(out, "documents"))
    return snapshot_points(docs).filter(F.col("value").isNotNull()).select("series", "date", "value")


def trend_dates_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the coin's rising and falling dates as two lists, read them back as date and weight."""
    from tickertext.sources.csv_files import read_trend_dates
    out = scratch_path(spark, "trend-reload")
    run_price_trend_dates(spark, input_dir, out)
    return read_trend_dates(spark, _out(out, "dates"))


def tweet_feed_csv_import(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the distinct tweet rows as feed CSV files and read them back with the feed schema."""
    from tickertext.sources.csv_files import read_tweet_feeds, write_tweet_feeds
    out = scratch_path(spark, "feed-csv")
    write_tweet_feeds(read_table(spark, input_dir, "tweets").distinct(), out)
    return read_tweet_feeds(spark, out)


def index_csv_import(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the index rows as CSV files, read them back by position (0 and 7) and return the
    index points (series, date, value); they equal the index panel."""
    from tickertext.sources.csv_files import read_index_files, write_index_files
    from tickertext.sources.prices import index_points
    out = scratch_path(spark, "index-csv")
    write_index_files(read_table(spark, input_dir, "index_quotes"), out)
    back = read_index_files(spark, out).withColumnRenamed("series", "file_name")
    return index_points(back)


def ranked_counts_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the hashtag ranking as 'term<TAB>n' lines and read it back (term, n, rank)."""
    out = scratch_path(spark, "ranked-reload")
    run_hashtag_ranking(spark, input_dir, out)
    return TF.read_counts(spark, _out(out, "ranked"))


# --- DuckDB statements of the same results. ---

PRICE_SNAPSHOT_RELOAD_SQL = prices.LATEST_PRICE_POINTS_SQL

INDEX_CSV_IMPORT_SQL = prices.INDEX_PANEL_SQL

TREND_DATES_RELOAD_SQL = f"SELECT date, weight FROM ({prices.PRICE_TREND_DATES_SQL})"

TWEET_FEED_CSV_IMPORT_SQL = """
SELECT id, feed, nullif(username, 'N/A') AS username, ts, retweets, favorites, nullif(text, 'N/A') AS text,
       nullif(geo, 'N/A') AS geo, nullif(mentions, 'N/A') AS mentions, nullif(hashtags, 'N/A') AS hashtags,
       nullif(permalink, 'N/A') AS permalink
FROM (SELECT DISTINCT * FROM tweets)
"""
