"""Opinion lexicon and stop words from the stored word lists.

``word_lists`` holds the lines of each list as stored on disk: ``list_name`` ('positive',
'negative', 'stop'), ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.functions.text import strip_ws


def _entries(word_lists: DataFrame, names) -> DataFrame:
    w = word_lists.filter(F.col("list_name").isin(list(names)))
    return w.select("list_name", strip_ws("line").alias("entry")).filter(F.col("entry") != "")


def lexicon(word_lists: DataFrame) -> DataFrame:
    """word, polarity (+1 positive, -1 negative); comment lines (';') and blanks skipped.

    Entries are trimmed and lower-cased; a word found in both lists is positive.
    """
    e = _entries(word_lists, ["positive", "negative"]).filter(~F.col("entry").startswith(";"))
    pol = F.when(F.col("list_name") == "positive", 1).otherwise(-1)
    return (e.select(F.lower("entry").alias("word"), pol.alias("polarity"))
            .groupBy("word").agg(F.max("polarity").cast("int").alias("polarity")))


def stop_words(word_lists: DataFrame, lower: bool = False) -> DataFrame:
    """One ``word`` per distinct stop-list entry (trimmed, blanks skipped; lower-cased if asked)."""
    e = _entries(word_lists, ["stop"])
    word = F.lower("entry") if lower else F.col("entry")
    return e.select(word.alias("word")).distinct()
