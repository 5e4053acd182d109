"""How many authors are active in any range of dates, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, utc_day
from tickertext.session import scratch_path
from tickertext.sources.tables import read_table

# Sketches with 2^16 buckets are off by 0.4% as a rule; small ones take little space.
SKETCH_SIZE = 16


def daily_author_sketches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """day, authors: a sketch of the distinct authors of each UTC day. Sketches can be merged over any days."""
    rows = posts.select("author", "created").union(comments.select("author", "created")).where("author is not null")
    day = utc_day(epoch_to_timestamp(F.col("created")))
    return rows.groupBy(day.alias("day")).agg(F.hll_sketch_agg("author", F.lit(SKETCH_SIZE)).alias("authors"))


def authors_between(days: DataFrame, first: Column | str, last: Column | str) -> DataFrame:
    """est: the estimated number of distinct authors from day ``first`` to day ``last``, both included."""
    return days.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).cast("double").alias("est"))


def authors_by_months(days: DataFrame) -> DataFrame:
    """first_month, last_month, est for every range of months, each going on from the sketch of the shorter range."""
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("authors").alias("authors"))
    starts = F.explode(F.sequence(months.select(F.min("month")).scalar(), F.col("month"), F.expr("interval 1 month")))
    ranges = months.select(starts.alias("first_month"), F.col("month").alias("last_month"), "authors")
    ranges = ranges.join(months.select(F.col("month").alias("first_month")), "first_month", "left_semi")
    longer = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    est = F.hll_sketch_estimate(F.hll_union_agg("authors").over(longer))
    return ranges.select("first_month", "last_month", est.cast("double").alias("est"))


def run_active_authors(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Store the daily summaries under ``output`` and answer all ranges of months from them."""
    daily_author_sketches(*(read_table(spark, input_dir, name) for name in ("forum_posts", "forum_comments"))).write.parquet(f"{output}/days")
    return authors_by_months(spark.read.parquet(f"{output}/days"))


def active_authors(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_active_authors(spark, input_dir, scratch_path(spark, "active-authors"))
