"""Forum crawl helpers: crawl windows, per-dimension post statistics and quarantine flags."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, utc_day

# Crawl windows: window w covers epoch seconds ORIGIN + STRIDE*w through that plus SPAN, both
# ends included (so consecutive windows start STRIDE = SPAN + 1 seconds apart). Only windows that
# end before CRAWL_END were crawled. The defaults are 2015-01-01 00:00:00 UTC, 14 days, and
# 2017-04-18 17:46:21 UTC.
WINDOW_ORIGIN = 1420070400
WINDOW_SPAN = 1209600
WINDOW_STRIDE = WINDOW_SPAN + 1
CRAWL_END = 1492537581
FORUMS = ["coinforum", "econ_lounge", "ledger_circle", "token_bazaar"]

STAT_MEASURES = ["posts", "ups", "downs", "score", "comments"]


def window_count(origin: int = WINDOW_ORIGIN, end: int = CRAWL_END, span: int = WINDOW_SPAN,
                 stride: int = WINDOW_STRIDE) -> int:
    """Number of whole windows that end before ``end``."""
    return max(0, math.ceil((end - origin - span) / stride))


def window_no(created: Column, origin: int = WINDOW_ORIGIN, stride: int = WINDOW_STRIDE) -> Column:
    """The crawl window number of epoch seconds ``created`` (may be negative or too large)."""
    return F.floor((created - F.lit(origin)) / F.lit(stride)).cast("int")


def window_start(w: Column, origin: int = WINDOW_ORIGIN, stride: int = WINDOW_STRIDE) -> Column:
    return F.timestamp_seconds(F.lit(origin) + w.cast("long") * F.lit(stride))


def in_crawl_windows(created: Column, n_windows: int, origin: int = WINDOW_ORIGIN,
                     stride: int = WINDOW_STRIDE, span: int = WINDOW_SPAN) -> Column:
    """True when ``created`` lies inside one of the first ``n_windows`` windows."""
    w = window_no(created, origin, stride)
    inside = created <= F.lit(origin) + w.cast("long") * F.lit(stride) + F.lit(span)
    return (created >= F.lit(origin)) & (w < F.lit(n_windows)) & inside


def stat_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("posts"), F.sum("ups").cast("long").alias("ups"),
            F.sum("downs").cast("long").alias("downs"), F.sum("score").cast("long").alias("score"),
            F.sum("num_comments").cast("long").alias("comments")]


def post_stats(posts: DataFrame, by: Column | str) -> DataFrame:
    """The five measures per value of ``by`` (nulls form one group)."""
    return posts.groupBy(by).agg(*stat_aggs())


def post_stats_stacked(posts: DataFrame) -> DataFrame:
    """dimension ('day', 'author', 'domain'), key and the five measures, from one scan.

    Grouping sets share one scan and one shuffle; ``grouping_id`` tells the sets apart so that a
    null author or domain stays a group of its own.
    """
    p = posts.select(F.date_format(utc_day(epoch_to_timestamp(F.col("created"))), "yyyy/MM/dd").alias("day_key"),
                     "author", "domain", "ups", "downs", "score", "num_comments")
    g = p.groupingSets([["day_key"], ["author"], ["domain"]], "day_key", "author", "domain").agg(
        *stat_aggs(), F.grouping_id("day_key", "author", "domain").alias("_gid"))
    # grouping_id bits: day_key 4, author 2, domain 1; a set groups by one column, so two bits are set.
    dim = F.when(F.col("_gid") == 3, "day").when(F.col("_gid") == 5, "author").otherwise("domain")
    key = F.when(F.col("_gid") == 3, F.col("day_key")).when(F.col("_gid") == 5, F.col("author")).otherwise(F.col("domain"))
    return g.select(dim.alias("dimension"), key.alias("key"), *STAT_MEASURES)


def quarantine_flags(posts: DataFrame) -> DataFrame:
    """Adds ``bad`` and ``reason`` ('author', 'domain', 'author,domain') for rows the stats need."""
    reasons = F.array(F.when(F.col("author").isNull(), F.lit("author")),
                      F.when(F.col("domain").isNull(), F.lit("domain")))
    reason = F.concat_ws(",", F.filter(reasons, lambda r: r.isNotNull()))
    bad = F.col("author").isNull() | F.col("domain").isNull()
    return posts.withColumn("bad", bad).withColumn("reason", F.when(bad, reason))

