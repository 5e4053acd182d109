"""Declared schemas of the raw tables and a reader that applies them.

Every table is read with its schema declared, never inferred: tweet ids keep all 18 digits as
``bigint`` and timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("mentions", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WORD_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FORUM_POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created", T.DoubleType()),
    T.StructField("likes", T.StringType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("num_reports", T.LongType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("sub", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FORUM_COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created", T.DoubleType()),
    T.StructField("likes", T.StringType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("sub", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FORUM_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRICE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("bpi", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])

INDEX_QUOTES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("last", T.DoubleType()),
])

SCHEMAS = {
    "tweets": TWEETS,
    "word_lists": WORD_LISTS,
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "forum_lines": FORUM_LINES,
    "price_docs": PRICE_DOCS,
    "index_quotes": INDEX_QUOTES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
