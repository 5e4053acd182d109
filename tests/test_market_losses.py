"""Losses of an index next to those of the coin, on values worked out by hand."""

from tickertext.plans.market import joint_losses


def test_changes_run_between_common_dates(spark):
    index = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 10.0), ("a", 5, 8.0), ("b", 1, 1.0)],
        "series string, date int, value double")
    coin = spark.createDataFrame([(1, 4.0), (2, 2.0), (3, 9.0), (4, 4.0), (5, 6.0)], "date int, value double")
    row, = joint_losses(index, coin).collect()
    assert row[:5] == ("a", 3, 2, 1, 1)
    assert 0 < row.correlation < 1
