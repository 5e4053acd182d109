"""Column helpers on hand-built rows, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from tickertext.functions.csv_record import csv_field
from tickertext.functions.dates import parse_iso_date
from tickertext.functions.text import (extract_hashtags, hashtag_words, nth_field, normalize_word, split_list_field,
                                       tokenize)


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_hashtags_follow_whitespace_only(spark):
    text = "#A ##MtGox x#no #b-c_d:e #f#g (#h) #café ,#i"
    assert one(spark, extract_hashtags, text) == ["#a", "##mtgox", "#b-c_d", "#f", "#caf"]
    assert one(spark, hashtag_words, text) == ["a", "mtgox", "b-c_d", "f", "caf"]


def test_hashtags_after_any_ascii_whitespace(spark):
    assert one(spark, extract_hashtags, "a\t#t\n#n\x0b#v\x0c#f\r#r") == ["#t", "#n", "#v", "#f", "#r"]
    assert one(spark, extract_hashtags, None) == []
    assert one(spark, extract_hashtags, "") == []


def test_tokenize_drops_empty_tokens_and_keeps_tabs(spark):
    assert one(spark, tokenize, " a  b  ") == ["a", "b"]
    assert one(spark, tokenize, "a\tb c\nd") == ["a\tb", "c\nd"]
    assert one(spark, lambda c: tokenize(c, keep_empty=True), " a  b  ") == ["", "a", "", "b"]
    assert one(spark, lambda c: tokenize(c, keep_empty=True), "   ") == []


def test_first_comma_field_ignores_quotes(spark):
    assert one(spark, lambda c: nth_field(c, 4), 'u,d,0,0,"one, two",N/A') == '"one'
    assert one(spark, lambda c: nth_field(c, 4), "a,b") is None


def test_normalize_word(spark):
    assert one(spark, normalize_word, "Coin!") == "coin!"
    assert one(spark, lambda c: normalize_word(c, strip_punctuation=True), 'Co,i.n!?;"') == "coin"


def test_strict_iso_dates(spark):
    assert one(spark, parse_iso_date, "2016-02-29") == dt.date(2016, 2, 29)
    for bad in ["2016-02-30", "16-03-2016", "2016-2-3", "2016-02-3x", "", None]:
        assert one(spark, parse_iso_date, bad) is None


def test_list_fields_and_csv_quoting(spark):
    assert one(spark, split_list_field, "N/A") is None
    assert one(spark, split_list_field, "#A  #b") == ["#A", "#b"]
    assert one(spark, csv_field, 'say "hi", ok') == '"say ""hi"", ok"'
    assert one(spark, csv_field, None) == "N/A"
    assert one(spark, csv_field, "plain") == "plain"


def test_day_of_formatted_timestamps(spark):
    from tickertext.functions.dates import day_of
    assert one(spark, lambda c: day_of(c, "yyyy/M/d H:m:s"), "2016/3/5 7:8:9") == dt.date(2016, 3, 5)
    assert one(spark, lambda c: day_of(c, "yyyy/M/d H:m:s"), "2016/12/31 23:59:59") == dt.date(2016, 12, 31)
    assert one(spark, lambda c: day_of(c, "yyyy/M/d H:m:s"), "not a time") is None
