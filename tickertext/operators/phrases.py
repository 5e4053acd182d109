"""Phrases that many texts share, found word by word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.session import written


def _common(places: DataFrame, least: int) -> DataFrame:
    counts = places.select("id", "phrase").distinct().groupBy("phrase").agg(F.count("*").alias("texts"))
    return written(counts.where(F.col("texts") >= least), "common-phrases")


def common_phrases(words: DataFrame, least: int) -> DataFrame:
    """phrase, words, texts: runs of two or more words that stand in at least ``least`` texts.

    ``words`` has ``id``, ``pos`` and ``word``; places count from any number without gaps. A phrase can only be common if its
    first words and its last words are, so each pass joins common phrases that overlap in all but one word, and
    places that lead no further are dropped. Passes end with the longest common phrase.
    """
    places = words.select("id", "pos", F.col("word").alias("phrase"), F.col("word").alias("last"))
    places = written(places.join(_common(places, least).select("phrase"), "phrase", "left_semi"), "phrase-places")
    following, length, found = Window.partitionBy("id").orderBy("pos"), 1, None
    while True:
        length += 1
        longer = (places.select("id", "pos", "phrase", F.lead("pos").over(following).alias("next"), F.lead("last").over(following).alias("last"))
                  .where("next = pos + 1").select("id", "pos", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last"))
        common = _common(longer, least)
        level = common.select("phrase", F.lit(length).alias("words"), "texts")
        found = level if found is None else found.union(level)
        if common.isEmpty():
            return found
        places = written(longer.join(common, "phrase", "left_semi").select("id", "pos", "phrase", "last"), "phrase-places")
