"""Dated forum text lines: split into date and text, weight by the coin trend, count tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, parse_iso_date, utc_day
from tickertext.functions.text import tokenize
from tickertext.operators.counting import count_terms, rank_counts
from tickertext.plans.forum import latest_comments, latest_posts
from tickertext.plans.prices import PRICE_TREND_DATES_SQL, price_trend_dates
from tickertext.sources.tables import read_table


def split_dated_line(line) -> tuple:
    """(date, text): the first ten characters as a strict ISO date, and the rest unchanged."""
    line = F.col(line) if isinstance(line, str) else line
    return parse_iso_date(F.substring(line, 1, 10)), F.substring(line, 11, 1 << 30)


def dated_line_parts(spark: SparkSession, base: str) -> DataFrame:
    """file_name, line_no, date (null when invalid), text (from the 11th character on)."""
    d, t = split_dated_line("line")
    return read_table(spark, base, "forum_lines").select("file_name", "line_no", d.alias("date"), t.alias("text"))


def with_trend_weight(df: DataFrame, trend: DataFrame, date: str = "date") -> DataFrame:
    """Add ``weight`` = the trend weight of ``date`` (0 when the day is unlabelled or null).

    ``trend`` holds the labelled days of one series: at most one row per calendar date, so its
    size is bounded by the days of the price history (a few thousand rows per decade) and it is
    broadcast without a separate size check; the large side is never shuffled for this join.
    """
    t = F.broadcast(trend.select(F.col("date").alias("_tdate"), F.col("weight").alias("_w")))
    j = df.join(t, df[date] == t["_tdate"], "left")
    return j.withColumn("weight", F.coalesce("_w", F.lit(0)).cast("int")).drop("_tdate", "_w")


def trend_weighted_lines(spark: SparkSession, base: str) -> DataFrame:
    """file_name, line_no, date, weight of every dated line."""
    parts = dated_line_parts(spark, base).select("file_name", "line_no", "date")
    return with_trend_weight(parts, price_trend_dates(spark, base))


def forum_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """word, n, rank: case-sensitive tokens of every dated line's text (dates ignored)."""
    _, t = split_dated_line("line")
    lines = read_table(spark, base, "forum_lines").select(t.alias("text"))
    toks = lines.select(F.explode(tokenize("text")).alias("word"))
    return rank_counts(count_terms(toks, "word"), term="word")


def forum_trend_word_scores(spark: SparkSession, base: str, invert: bool = False) -> DataFrame:
    """word, score, n: tokens of dated lines weighted +1/-1 by the trend of the line's date."""
    d, t = split_dated_line("line")
    lines = read_table(spark, base, "forum_lines").select(d.alias("date"), t.alias("text"))
    weighted = with_trend_weight(lines, price_trend_dates(spark, base, invert=invert))
    toks = weighted.select("weight", F.explode(tokenize("text")).alias("word"))
    return toks.groupBy("word").agg(F.sum("weight").cast("long").alias("score"), F.count(F.lit(1)).alias("n"))


def forum_trend_word_inverted(spark: SparkSession, base: str) -> DataFrame:
    """As ``forum_trend_word_scores`` with falling days counting +1 and rising days -1."""
    return forum_trend_word_scores(spark, base, invert=True)


def forum_trend_words_by_sub(spark: SparkSession, base: str) -> DataFrame:
    """sub, word, score, n over post titles, post texts and comment texts by the day's trend."""
    p = latest_posts(spark, base, ["sub", "created", "title", "text"])
    c = latest_comments(spark, base, ["sub", "created", "text"])
    texts = (p.select("sub", "created", F.explode(F.array("title", "text")).alias("body"))
             .unionByName(c.select("sub", "created", F.col("text").alias("body"))))
    texts = texts.withColumn("day", utc_day(epoch_to_timestamp(F.col("created"))))
    weighted = with_trend_weight(texts, price_trend_dates(spark, base), date="day")
    toks = weighted.select("sub", "weight", F.explode(tokenize("body")).alias("word"))
    return toks.groupBy("sub", "word").agg(F.sum("weight").cast("long").alias("score"), F.count(F.lit(1)).alias("n"))


# --- DuckDB statements of the same results. ---

_PARTS = """SELECT file_name, line_no, CASE WHEN regexp_matches(substr(line, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(substr(line, 1, 10), '%Y-%m-%d') AS DATE) END AS date, substr(line, 11) AS text FROM forum_lines"""

DATED_LINE_PARTS_SQL = _PARTS

TREND_WEIGHTED_LINES_SQL = f"""
SELECT p.file_name, p.line_no, p.date, CAST(coalesce(t.weight, 0) AS INTEGER) AS weight
FROM ({_PARTS}) p LEFT JOIN ({PRICE_TREND_DATES_SQL}) t ON p.date = t.date
"""

FORUM_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM ({_PARTS})),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
"""

FORUM_TREND_WORD_SCORES_SQL = f"""
WITH w AS (SELECT p.text, coalesce(t.weight, 0) AS weight FROM ({_PARTS}) p LEFT JOIN ({PRICE_TREND_DATES_SQL}) t ON p.date = t.date),
t AS (SELECT weight, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM w)
SELECT word, CAST(sum(weight) AS BIGINT) AS score, count(*) AS n FROM t GROUP BY word
"""

FORUM_TREND_WORD_INVERTED_SQL = f"SELECT word, -score AS score, n FROM ({FORUM_TREND_WORD_SCORES_SQL})"

FORUM_TREND_WORDS_BY_SUB_SQL = f"""
WITH lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k FROM forum_posts) WHERE k = 1),
lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k FROM forum_comments) WHERE k = 1),
b AS (SELECT sub, created, title AS body FROM lp UNION ALL SELECT sub, created, text FROM lp UNION ALL SELECT sub, created, text FROM lc),
w AS (SELECT b.sub, b.body, coalesce(t.weight, 0) AS weight FROM b
      LEFT JOIN ({PRICE_TREND_DATES_SQL}) t ON CAST(to_timestamp(b.created) AT TIME ZONE 'UTC' AS DATE) = t.date),
x AS (SELECT sub, weight, unnest(list_filter(string_split(coalesce(body, ''), ' '), lambda x: x <> '')) AS word FROM w)
SELECT sub, word, CAST(sum(weight) AS BIGINT) AS score, count(*) AS n FROM x GROUP BY 1, 2
"""
