"""Activity, hashtags and words next to price changes, on values worked out by hand."""

from datetime import date, timedelta
from math import log

import pytest
from tickertext.plans.tweets import tags_used_together


def day(n):
    return date(2015, 1, 1) + timedelta(n)


def test_tags_used_together(spark):
    tagged = spark.createDataFrame([(["#coin", "#gold"],), (["#gold", "#coin"],), (["#gold"],)], "tags array<string>")
    assert [tuple(r) for r in tags_used_together(tagged).collect()] == [("#coin", "#gold", 2, pytest.approx(2 / 3))]
