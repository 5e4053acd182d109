"""Term occurrence counts: hashtags and words.

Counting is an explode followed by a grouped count, so Spark aggregates map-side before the
shuffle: a hot term costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.functions.text import extract_hashtags, tokenize
from tickertext.operators.lookup import bounded_broadcast
from tickertext.operators.ranking import rank_rows, top_k



def hashtag_terms(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns and ``term``."""
    return df.select(*keep, F.explode(extract_hashtags(text)).alias("term"))


def tokens(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """One row per space-separated token: ``keep`` columns and ``token``."""
    return df.select(*keep, F.explode(tokenize(text)).alias("token"))


def count_terms(terms: DataFrame, term: str = "term", by=()) -> DataFrame:
    """``by`` columns, ``term`` and ``n`` = occurrences."""
    return terms.groupBy(*by, term).agg(F.count(F.lit(1)).alias("n"))


def drop_stop_words(toks: DataFrame, stops: DataFrame, token: str = "token", case_sensitive: bool = True) -> DataFrame:
    """Remove tokens equal to a stop word: exactly, or ignoring case when ``case_sensitive`` is False.

    The stop list is broadcast after a size check, so the tokens are never shuffled for this.
    """
    if case_sensitive:
        return toks.join(bounded_broadcast(stops.withColumnRenamed("word", token)), token, "left_anti")
    s = bounded_broadcast(stops.select(F.lower("word").alias("_stop")).distinct())
    return toks.join(s, F.lower(toks[token]) == s["_stop"], "left_anti")


def hashtag_counts(tweets: DataFrame, text: str = "text", by=()) -> DataFrame:
    """term, n over every row of ``tweets`` (grouped by ``by`` if given)."""
    return count_terms(hashtag_terms(tweets, text, keep=by), "term", by)


def rank_counts(counts: DataFrame, term: str = "term", by=(), name: str = "rank") -> DataFrame:
    """Add the 1-based position by n descending, then term ascending (within ``by``)."""
    order = [F.col("n").desc(), F.col(term).asc()]
    return rank_rows(counts, order, name, group=list(by))


def top_counts(counts: DataFrame, k: int, term: str = "term") -> DataFrame:
    """The ``k`` most frequent terms with their rank."""
    return top_k(counts, [F.col("n").desc(), F.col(term).asc()], k)
