"""Sentiment on small hand-built tweets (the tweets and word lists are made up for the test)."""

import datetime as dt
from tickertext.sources.word_lists import lexicon

T0 = dt.datetime(2016, 5, 1, 12, 0)


def tweets(spark, texts):
    rows = [("f", i, T0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed string, id bigint, fetched_at timestamp, text string")


def lex(spark):
    lines = [("positive", 1, ";;; comment"), ("positive", 2, ""), ("positive", 3, " Gold\t"), ("positive", 4, "fun"),
             ("negative", 1, ";"), ("negative", 2, "scam "), ("negative", 3, "FUN"), ("negative", 4, "f**k")]
    return lexicon(spark.createDataFrame(lines, "list_name string, line_no int, line string"))


def test_lexicon_trims_skips_and_positive_wins(spark):
    got = {r["word"]: r["polarity"] for r in lex(spark).collect()}
    assert got == {"gold": 1, "fun": 1, "scam": -1, "f**k": -1}
