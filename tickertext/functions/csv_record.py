"""Render tweet rows as the CSV records of the feed files they were exported to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertext.functions.dates import utc_iso_timestamp

# Column order of a tweet feed file, with the header line it starts with.
FEED_COLUMNS = ["username", "date", "retweets", "favorites", "text", "geo", "mentions", "hashtags",
                "id", "permalink"]
FEED_HEADER = ",".join(FEED_COLUMNS)


def csv_field(c: Column) -> Column:
    """A CSV field: 'N/A' for null; quoted, with inner quotes doubled, when it holds , \" CR or LF."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = s.contains(",") | s.contains('"') | s.contains("\r") | s.contains("\n")
    return F.when(s.isNull(), F.lit("N/A")).when(needs_quotes, quoted).otherwise(s)


def tweet_csv_record(ts_col: str = "ts") -> Column:
    """One feed-file record for a ``tweets`` row (its text may span several lines)."""
    fields = [
        F.col("username"),
        utc_iso_timestamp(F.col(ts_col)),
        F.col("retweets"), F.col("favorites"), F.col("text"), F.col("geo"), F.col("mentions"),
        F.col("hashtags"), F.col("id"), F.col("permalink"),
    ]
    return F.concat_ws(",", *[csv_field(f) for f in fields])
