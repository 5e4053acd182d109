"""Tweet feed queries: typed rows, hashtags, tokens, word counts, volume and the archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertext.functions.csv_record import FEED_HEADER, tweet_csv_record
from tickertext.functions.dates import utc_day, year_range_filter
from tickertext.functions.text import (ascii_lower, extract_hashtags, hashtag_words, normalize_word,
                                       split_list_field, tokenize)
from tickertext.operators.archive import read_current, upsert_by_fetch
from tickertext.operators.bursts import usage_bursts
from tickertext.operators.counting import (count_terms, drop_stop_words, hashtag_counts, rank_counts,
                                           top_counts)
from tickertext.operators.counting import hashtag_terms
from tickertext.operators.dedup import latest_per_key
from tickertext.operators.phrases import common_phrases
from tickertext.session import checkpoint_root, scratch_path, written
from tickertext.sources.tables import read_table
from tickertext.sources.word_lists import stop_words

TWEET_KEY = ["feed", "id", "fetched_at"]
ERAS = {"2011-2014": (2011, 2014), "2015-2017": (2015, 2017)}


def _tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def tweet_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed tweet rows, one per (feed, id, fetched_at); 'N/A' markers become null, lists are split.

    Rows sharing (feed, id, fetched_at) are exact copies, so a plain ``distinct`` (a hash
    aggregation on the row, combined map-side) keeps one of each.
    """
    t = _tweets(spark, base).distinct()
    geo = F.when(F.col("geo") == "N/A", F.lit(None)).otherwise(F.col("geo"))
    return t.select("id", "feed", "username", "ts", utc_day("ts").alias("day"), "retweets", "favorites",
                    "text", geo.alias("geo"), split_list_field("mentions").alias("mention_list"),
                    split_list_field("hashtags").alias("hashtag_list"), "permalink", "fetched_at")


def _positions(spark, base, items, name):
    # Copies of a row yield identical (key, position, item) rows: de-duplicating those small rows
    # after exploding gives the per-distinct-row result without moving any text.
    o = _tweets(spark, base).select(*TWEET_KEY, F.posexplode(items).alias("_p", name))
    return o.select(*TWEET_KEY, (F.col("_p") + 1).cast("int").alias("pos"), name).distinct()


def tweet_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Every hashtag occurrence in each distinct tweet row's text, with its 1-based position."""
    return _positions(spark, base, extract_hashtags("text"), "hashtag")


def tweet_hashtag_words(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag occurrences as bare words (every '#' removed), for lexicon lookups."""
    return _positions(spark, base, hashtag_words("text"), "word")


def tweet_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Space-separated tokens of each distinct tweet row, empty tokens dropped, with positions."""
    # A text has many tokens: keeping one row per key first moves each text once, not each token with its key.
    t = _tweets(spark, base).select(*TWEET_KEY, "text").distinct()
    tokens = t.select(*TWEET_KEY, F.posexplode(tokenize("text")).alias("_p", "token"))
    return tokens.select(*TWEET_KEY, (F.col("_p") + 1).cast("int").alias("pos"), "token")


def hashtag_ranking(spark: SparkSession, base: str) -> DataFrame:
    """term, n, rank: every hashtag of every row's text by occurrences (ties by term)."""
    return rank_counts(hashtag_counts(_tweets(spark, base).select("text")))


def top_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags with their rank."""
    return top_counts(hashtag_counts(_tweets(spark, base).select("text")), k)


def hashtag_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """day, term, n: hashtag occurrences per UTC day."""
    t = _tweets(spark, base).select(utc_day("ts").alias("day"), "text")
    return hashtag_counts(t, by=["day"]).select("day", "term", "n")


def hashtag_feed_counts(spark: SparkSession, base: str) -> DataFrame:
    """feed, term, n, rank: hashtag occurrences per feed, ranked within the feed."""
    c = hashtag_counts(_tweets(spark, base).select("feed", "text"), by=["feed"])
    return rank_counts(c, by=["feed"]).select("feed", "term", "n", "rank")


def hashtag_column_counts(spark: SparkSession, base: str) -> DataFrame:
    """term, n over the source-reported hashtags field (split at spaces, ASCII lower-cased)."""
    t = _tweets(spark, base).select(F.explode(split_list_field("hashtags")).alias("piece"))
    return count_terms(t.select(ascii_lower("piece").alias("term")))


def line_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """term, n with hashtags sought in each row's whole CSV feed record, not just its text."""
    t = _tweets(spark, base).select(tweet_csv_record().alias("record"))
    return hashtag_counts(t, text="record")


def _stop(spark: SparkSession, base: str, lower: bool = False) -> DataFrame:
    return stop_words(read_table(spark, base, "word_lists"), lower=lower)


def word_tokens(spark: SparkSession, base: str, tweets: DataFrame, keep=()) -> DataFrame:
    """Kept words of tweet texts: split at spaces, exact stop words dropped, then lower-cased."""
    toks = tweets.select(*keep, F.explode(tokenize("text")).alias("token"))
    toks = drop_stop_words(toks, _stop(spark, base))
    return toks.select(*keep, normalize_word("token").alias("word"))


def tweet_word_ranking(spark: SparkSession, base: str) -> DataFrame:
    """word, n, rank over every row's text, stop words removed (case-sensitive, before lower-casing)."""
    w = word_tokens(spark, base, _tweets(spark, base).select("text"))
    return rank_counts(count_terms(w, "word"), term="word")


def first_comma_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """word, n over raw CSV feed lines whose text field is cut at its first comma.

    Each row is rendered as its CSV record, records are split into lines at LF and each feed
    adds its header line; the fifth comma-separated piece of every line is tokenized.
    """
    t = _tweets(spark, base)
    lines = t.select(F.explode(F.split(tweet_csv_record(), "\n")).alias("line"))
    headers = t.select("feed").distinct().select(F.lit(FEED_HEADER).alias("line"))
    pieces = lines.unionByName(headers).select(F.split("line", ",").alias("p"))
    field = pieces.filter(F.size("p") >= 5).select(F.get("p", 4).alias("text"))
    return count_terms(word_tokens(spark, base, field), "word")


def normalized_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """word, n with case folded, , . ! ? ; \" stripped and stop words removed regardless of case."""
    toks = _tweets(spark, base).select(F.explode(tokenize("text")).alias("t"))
    toks = toks.select(normalize_word("t", strip_punctuation=True).alias("token")).filter(F.col("token") != "")
    toks = drop_stop_words(toks, _stop(spark, base, lower=True))
    return count_terms(toks.withColumnRenamed("token", "word"), "word")


def era_of(ts, eras=ERAS):
    """The era name of a timestamp's (or date's) UTC year, null outside every era."""
    y = F.year(ts)
    out = F.lit(None).cast("string")
    for name, (lo, hi) in reversed(list(eras.items())):
        out = F.when((y >= lo) & (y <= hi), F.lit(name)).otherwise(out)
    return out


def word_counts_by_era(spark: SparkSession, base: str) -> DataFrame:
    """era, word, n, rank: stop-word-filtered word counts for 2011-2014 and 2015-2017."""
    years = [y for lo, hi in ERAS.values() for y in range(lo, hi + 1)]
    t = _tweets(spark, base).filter(year_range_filter("ts", years)).select(era_of(utc_day("ts")).alias("era"), "text")
    c = count_terms(word_tokens(spark, base, t, keep=["era"]), "word", by=["era"])
    return rank_counts(c, term="word", by=["era"]).select("era", "word", "n", "rank")


def tweets_in_years(spark: SparkSession, base: str, years=(2015, 2016, 2017)) -> DataFrame:
    """Tweet rows (repeats kept) whose UTC year is one of ``years``."""
    t = _tweets(spark, base)
    return t.filter(year_range_filter("ts", years)).select(
        "id", "feed", "username", "ts", "retweets", "favorites", "text", "geo", "mentions", "hashtags",
        "permalink", "fetched_at")


def _volume(retweets="retweets"):
    return F.coalesce(F.col(retweets), F.lit(0)) + F.lit(1)


def daily_volume_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """feed, day, volume = sum of retweets + 1 over every row."""
    t = _tweets(spark, base).select("feed", utc_day("ts").alias("day"), _volume().alias("v"))
    return t.groupBy("feed", "day").agg(F.sum("v").cast("long").alias("volume"))


def tags_used_together(tagged: DataFrame) -> DataFrame:
    """tag_a, tag_b, tweets, overlap: pairs of the distinct ``tags`` of each row, and the share of rows with either that have both."""
    tags = tagged.select(F.array_sort("tags").alias("tags"), F.explode("tags").alias("tag_a"))
    uses = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    both = (tags.select("tag_a", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count("*").alias("tweets")))
    return (both.join(uses.toDF("tag_a", "n_a"), "tag_a").join(uses.toDF("tag_b", "n_b"), "tag_b")
            .select("tag_a", "tag_b", "tweets", (F.col("tweets") / (F.col("n_a") + F.col("n_b") - F.col("tweets"))).alias("overlap")))


def hashtag_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags used together in tweets, each tweet counted once by its latest row."""
    rows = _tweets(spark, base).select("id", "feed", "fetched_at", F.array_distinct(extract_hashtags("text")).alias("tags"))
    latest = latest_per_key(rows, ["id"], tie_smallest="feed").select("tags").where(F.size("tags") > 0)
    return tags_used_together(written(latest, "tweet-tags"))


def tweet_phrases(spark: SparkSession, base: str, least: int = 10, one_in: int = 1000) -> DataFrame:
    """phrase, words, tweets: phrases in at least ``least`` tweets and one in ``one_in``, stop words left out."""
    rows = latest_per_key(_tweets(spark, base).select("id", "feed", "fetched_at", "text"), ["id"], tie_smallest="feed")
    rows = written(rows.select("id", "text"), "latest-tweets")
    tokens = drop_stop_words(rows.select("id", F.posexplode(tokenize("text")).alias("at", "token")), _stop(spark, base))
    place = F.row_number().over(Window.partitionBy("id").orderBy("at"))
    words = tokens.select("id", place.alias("pos"), normalize_word("token").alias("word"))
    found = common_phrases(written(words, "tweet-words"), max(least, -(-rows.count() // one_in)))
    return found.withColumnRenamed("texts", "tweets")


def hashtag_bursts(spark: SparkSession, base: str, price: float = 3.0) -> DataFrame:
    """Periods in which a hashtag was used far more than usual."""
    return usage_bursts(hashtag_daily_counts(spark, base), price)


def daily_volume(tweets: DataFrame) -> DataFrame:
    """day, volume over all rows of ``tweets``."""
    t = tweets.select(utc_day("ts").alias("day"), _volume().alias("v"))
    return t.groupBy("day").agg(F.sum("v").cast("long").alias("volume"))


def tweet_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """era, day, volume: era 'all' for every day plus the two year groups."""
    d = daily_volume(_tweets(spark, base))
    eras = F.array(F.lit("all"), era_of(F.col("day")))
    d = d.select(F.explode(F.filter(eras, lambda e: e.isNotNull())).alias("era"), "day", "volume")
    return d


def tweet_archive_merge(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert all feeds, fetch month by fetch month, into an archive keyed by tweet id; return its current rows."""
    table_path = table_path or scratch_path(spark, "tweet-archive")
    upsert_by_fetch(table_path, _tweets(spark, base), "tweets")
    return read_current(spark, table_path, "tweets")


def approx_distinct_hashtags_by_feed(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """feed, est: HyperLogLog estimate of the distinct hashtags each feed uses.

    Most feeds use few hashtags. A sketch holds these themselves and takes its full size only for a feed with many.
    """
    t = hashtag_terms(_tweets(spark, base).select("feed", "text"), keep=["feed"])
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return t.groupBy("feed").agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", size)).cast("double").alias("est"))


def approx_top_hashtags(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """term, est_n for hashtags making up at least ``share`` of all hashtag occurrences.

    Counts come from one grouped aggregation (combined map-side, so each task sends at most one
    row per distinct tag) and are checkpointed, so the texts are scanned once; the total is a
    scalar subquery over the checkpointed counts, so no row is pulled to the driver and nothing
    is cross-joined.
    """
    checkpoint_root(spark)
    counts = hashtag_counts(_tweets(spark, base).select("text")).checkpoint(eager=True)
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select("term", F.col("n").alias("est_n"))


# --- DuckDB statements of the same results, over views named after the tables. ---

HASHTAG_PATTERN_SQL = r"(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)"

HASHTAG_COUNTS_SQL = f"""
WITH tags AS (
  SELECT lower(unnest(regexp_extract_all(coalesce(text, ''), '{HASHTAG_PATTERN_SQL}', 1))) AS term FROM tweets
)
SELECT term, count(*) AS n FROM tags GROUP BY term
"""

HASHTAG_RANKING_SQL = f"""
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank
FROM ({HASHTAG_COUNTS_SQL})
"""

TOP_HASHTAGS_SQL = f"SELECT * FROM ({HASHTAG_RANKING_SQL}) WHERE rank <= 10"

TWEET_HASHTAGS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (feed, id, fetched_at) feed, id, fetched_at, text FROM tweets),
x AS (SELECT feed, id, fetched_at, regexp_extract_all(coalesce(text, ''), '{HASHTAG_PATTERN_SQL}', 1) AS tags FROM d)
SELECT feed, id, fetched_at, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, lower(unnest(tags)) AS hashtag FROM x
"""

TWEET_HASHTAG_WORDS_SQL = f"""
SELECT feed, id, fetched_at, pos, replace(hashtag, '#', '') AS word FROM ({TWEET_HASHTAGS_SQL})
"""

TWEET_TOKENS_SQL = """
WITH d AS (SELECT DISTINCT ON (feed, id, fetched_at) feed, id, fetched_at, text FROM tweets),
x AS (SELECT feed, id, fetched_at, list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> '') AS toks FROM d)
SELECT feed, id, fetched_at, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM x
"""

HASHTAG_DAILY_COUNTS_SQL = f"""
WITH tags AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         lower(unnest(regexp_extract_all(coalesce(text, ''), '{HASHTAG_PATTERN_SQL}', 1))) AS term FROM tweets
)
SELECT day, term, count(*) AS n FROM tags GROUP BY day, term
"""

HASHTAG_FEED_COUNTS_SQL = f"""
WITH tags AS (
  SELECT feed, lower(unnest(regexp_extract_all(coalesce(text, ''), '{HASHTAG_PATTERN_SQL}', 1))) AS term FROM tweets
), c AS (SELECT feed, term, count(*) AS n FROM tags GROUP BY feed, term)
SELECT feed, term, n, CAST(row_number() OVER (PARTITION BY feed ORDER BY n DESC, term) AS INTEGER) AS rank FROM c
"""

HASHTAG_COLUMN_COUNTS_SQL = """
WITH p AS (
  SELECT unnest(list_filter(string_split(hashtags, ' '), lambda x: x <> '')) AS piece
  FROM tweets WHERE hashtags IS NOT NULL AND hashtags <> 'N/A'
)
SELECT translate(piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS n
FROM p GROUP BY 1
"""

_CSV_FIELD = """CASE WHEN {f} IS NULL THEN 'N/A'
  WHEN regexp_matches({f}, '[,"\\r\\n]') THEN '"' || replace({f}, '"', '""') || '"' ELSE {f} END"""


def _csv_record_sql() -> str:
    fields = ["username", "strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')", "CAST(retweets AS VARCHAR)",
              "CAST(favorites AS VARCHAR)", "text", "geo", "mentions", "hashtags", "CAST(id AS VARCHAR)", "permalink"]
    return " || ',' || ".join("(" + _CSV_FIELD.format(f=f) + ")" for f in fields)


LINE_HASHTAG_COUNTS_SQL = f"""
WITH r AS (SELECT {_csv_record_sql()} AS record FROM tweets),
tags AS (SELECT lower(unnest(regexp_extract_all(record, '{HASHTAG_PATTERN_SQL}', 1))) AS term FROM r)
SELECT term, count(*) AS n FROM tags GROUP BY term
"""

STOP_WORDS_SQL = """
SELECT DISTINCT regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS word
FROM word_lists WHERE list_name = 'stop'
  AND regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') <> ''
"""

TWEET_WORD_COUNTS_SQL = f"""
WITH toks AS (SELECT unnest(list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> '')) AS token FROM tweets)
SELECT lower(token) AS word, count(*) AS n FROM toks WHERE token NOT IN (SELECT word FROM ({STOP_WORDS_SQL}))
GROUP BY 1
"""

TWEET_WORD_RANKING_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM ({TWEET_WORD_COUNTS_SQL})
"""

FIRST_COMMA_WORD_COUNTS_SQL = f"""
WITH rec AS (SELECT {_csv_record_sql()} AS record FROM tweets),
lines AS (SELECT unnest(string_split(record, chr(10))) AS line FROM rec
          UNION ALL SELECT '{FEED_HEADER}' AS line FROM (SELECT DISTINCT feed FROM tweets)),
f AS (SELECT string_split(line, ',') AS p FROM lines),
x AS (SELECT p[5] AS text FROM f WHERE len(p) >= 5),
toks AS (SELECT unnest(list_filter(string_split(text, ' '), lambda t: t <> '')) AS token FROM x)
SELECT lower(token) AS word, count(*) AS n FROM toks WHERE token NOT IN (SELECT word FROM ({STOP_WORDS_SQL}))
GROUP BY 1
"""

NORMALIZED_WORD_COUNTS_SQL = f"""
WITH toks AS (SELECT translate(lower(unnest(list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> ''))),
                               ',.!?;"', '') AS word FROM tweets)
SELECT word, count(*) AS n FROM toks
WHERE word <> '' AND word NOT IN (SELECT lower(word) FROM ({STOP_WORDS_SQL}))
GROUP BY 1
"""

WORD_COUNTS_BY_ERA_SQL = f"""
WITH t AS (
  SELECT CASE WHEN year(ts AT TIME ZONE 'UTC') BETWEEN 2011 AND 2014 THEN '2011-2014'
              WHEN year(ts AT TIME ZONE 'UTC') BETWEEN 2015 AND 2017 THEN '2015-2017' END AS era, text FROM tweets
), toks AS (SELECT era, unnest(list_filter(string_split(coalesce(text, ''), ' '), lambda x: x <> '')) AS token FROM t WHERE era IS NOT NULL),
c AS (SELECT era, lower(token) AS word, count(*) AS n FROM toks
      WHERE token NOT IN (SELECT word FROM ({STOP_WORDS_SQL})) GROUP BY 1, 2)
SELECT era, word, n, CAST(row_number() OVER (PARTITION BY era ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
"""

TWEETS_IN_YEARS_SQL = """
SELECT id, feed, username, ts, retweets, favorites, text, geo, mentions, hashtags, permalink, fetched_at
FROM tweets WHERE year(ts AT TIME ZONE 'UTC') IN (2015, 2016, 2017)
"""

DAILY_VOLUME_BY_FEED_SQL = """
SELECT feed, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(coalesce(retweets, 0) + 1) AS BIGINT) AS volume
FROM tweets GROUP BY 1, 2
"""

TWEET_DAILY_VOLUME_SQL = """
WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(coalesce(retweets, 0) + 1) AS BIGINT) AS volume
           FROM tweets GROUP BY 1)
SELECT 'all' AS era, day, volume FROM d
UNION ALL SELECT '2011-2014', day, volume FROM d WHERE year(day) BETWEEN 2011 AND 2014
UNION ALL SELECT '2015-2017', day, volume FROM d WHERE year(day) BETWEEN 2015 AND 2017
"""

TWEET_ARCHIVE_MERGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed) AS k FROM tweets),
a AS (SELECT id, CAST(count(DISTINCT feed) AS INTEGER) AS feeds, min(fetched_at) AS first_fetched_at FROM tweets GROUP BY id)
SELECT r.id, feed, username, ts, retweets, favorites, text, fetched_at, feeds, first_fetched_at
FROM r JOIN a USING (id) WHERE k = 1
"""
