"""Who and what is connected: influence among forum authors, mood among hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.operators.spreading import settled_values
from tickertext.plans.forum import latest_comments, latest_posts
from tickertext.plans.sentiment import lexicon_entries
from tickertext.plans.tweets import hashtag_pairs
from tickertext.session import written

# Share of influence, or of mood, that is handed on along links.
HANDED_ON = 0.85


def reply_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """source, target, replies: how often an author replied to another.

    ``posts`` has ``id`` and ``author``, ``comments`` also ``parent_id``; ids are unique. Replies to oneself,
    to missing parents and by or to removed authors are no links.
    """
    named = lambda rows, kind: rows.select(F.concat(F.lit(kind), "id").alias("parent_id"), F.col("author").alias("target"))
    known = lambda name: F.col(name).isNotNull() & (F.col(name) != "[deleted]")
    parents = named(posts, "t3_").union(named(comments, "t1_")).where(known("target"))
    replies = comments.where(known("author")).select("parent_id", F.col("author").alias("source"))
    return (replies.join(parents, "parent_id").where("source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("replies")))


def influence(links: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """author, replies, influence: a random reader's share of time with each author.

    The reader follows a random reply from its author to whom it answers, and now and then, or where an author
    never replies, goes on with anyone. What authors without replies hand to all is the same for everyone, so
    it is left out while values settle and comes back when they are brought to a sum of 1.
    """
    links = written(links, "reply-links")
    made = links.groupBy("source").agg(F.sum("replies").alias("made"))
    received = links.groupBy(F.col("target").alias("author")).agg(F.sum("replies").alias("replies"))
    authors = links.select("source").union(links.select("target")).distinct()
    shares = links.join(made, "source").select("source", "target", (F.lit(HANDED_ON) * F.col("replies") / F.col("made")).alias("weight"))
    one = F.lit(1.0)
    values = settled_values(authors.select(F.col("source").alias("node"), one.alias("base"), one.alias("value")), shares, tolerance)
    return values.join(received, values["node"] == received["author"], "left").select(
        F.col("node").alias("author"), F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
        (F.col("value") / values.select(F.sum("value")).scalar()).alias("influence"))


def forum_reply_rank(spark: SparkSession, base: str) -> DataFrame:
    """Influence of forum authors: replies from authors who are much replied to themselves count more."""
    posts = latest_posts(spark, base, ["author"]).select("id", "author")
    return influence(reply_links(posts, latest_comments(spark, base, ["author", "parent_id"])))


def spread_mood(pairs: DataFrame, lexicon: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """term, known, partners, mood of every hashtag in a pair (``tag_a``, ``tag_b``, ``tweets``).

    Words of the ``lexicon`` (``word``, ``polarity``) keep their mood of 0 or 1; the others take a weighted mean
    of their partners, drawn a little towards the middle.
    """
    ends = lambda a, b: F.struct(F.col(a).alias("source"), F.col(b).alias("target"), "tweets")
    links = pairs.select(F.explode(F.array(ends("tag_a", "tag_b"), ends("tag_b", "tag_a"))).alias("link")).select("link.*")
    links = written(links, "hashtag-links")
    tags = links.groupBy("target").agg(F.count("*").alias("partners"), F.sum("tweets").alias("uses"))
    words = lexicon.select("word", (F.col("polarity") > 0).cast("double").alias("own"))
    tags = written(tags.withColumn("word", F.replace("target", F.lit("#"), F.lit(""))).join(words, "word", "left"), "hashtag-partners")
    rest = 1 - HANDED_ON
    nodes = tags.select(F.col("target").alias("node"), F.coalesce("own", F.lit(rest / 2)).alias("base"), F.coalesce("own", F.lit(0.5)).alias("value"))
    weights = links.join(tags.where("own is null"), "target").select(
        "source", "target", (F.lit(HANDED_ON) * F.col("tweets") / F.col("uses")).alias("weight"))
    moods = settled_values(nodes, weights, tolerance)
    return tags.join(moods, tags["target"] == moods["node"]).select(
        F.col("target").alias("term"), F.col("own").isNotNull().alias("known"), "partners", F.col("value").alias("mood"))


def hashtag_mood(spark: SparkSession, base: str) -> DataFrame:
    """How positive every hashtag is, judged by the hashtags it is used with."""
    return spread_mood(hashtag_pairs(spark, base), lexicon_entries(spark, base))
