"""Written outputs read back unchanged."""

import datetime as dt

from tests.compare import assert_same_rows
from tickertext.session import scratch_path
from tickertext.sources import text_files as TF
from tickertext.sources.tables import read_table


def test_ranked_lines_round_trip_with_awkward_terms(spark):
    terms = ['plain', 'with "quote"', 'comma,inside', 'café', 'â€“', 'x' * 300, 'two\nlines', 'a\\nb', 'tab\tinside', 'end\r', '\\\\', 'c\\\n'] + [f"t{i}" for i in range(500)]
    rows = [(t, 1000 - i, i + 1) for i, t in enumerate(terms)]
    df = spark.createDataFrame(rows, "term string, n bigint, rank int").repartition(5)
    path = scratch_path(spark, "ranked")
    TF.write_counts(df, path)
    assert_same_rows(TF.read_counts(spark, path), rows)


def test_snapshot_documents_round_trip(spark, odd_dir):
    from tickertext.plans.jobs import price_snapshot_reload
    from tickertext.plans.prices import latest_price_points
    assert_same_rows(price_snapshot_reload(spark, odd_dir), latest_price_points(spark, odd_dir).collect())


def test_trend_dates_round_trip(spark, odd_dir):
    from tickertext.plans.jobs import trend_dates_reload
    from tickertext.plans.prices import price_trend_dates
    assert_same_rows(trend_dates_reload(spark, odd_dir), price_trend_dates(spark, odd_dir).select("date", "weight").collect())


def test_case_insensitive_stop_words(spark):
    from tickertext.operators.counting import drop_stop_words
    toks = spark.createDataFrame([("The",), ("the",), ("coin",), ("THE",)], "token string")
    stops = spark.createDataFrame([("the",)], "word string")
    assert sorted(r[0] for r in drop_stop_words(toks, stops).collect()) == ["THE", "The", "coin"]
    assert [r[0] for r in drop_stop_words(toks, stops, case_sensitive=False).collect()] == ["coin"]


def test_read_lines_recurses_and_keeps_every_line(spark, tmp_path):
    # Two made-up files in nested folders, header lines included.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b").mkdir()
    (tmp_path / "a" / "one.csv").write_text("username,date\nu1,2017-01-01\n", encoding="utf-8")
    (tmp_path / "a" / "b" / "two.csv").write_text("username,date\nu2,2017-01-02\nu2,2017-01-02\n", encoding="utf-8")
    got = sorted(r["line"] for r in TF.read_lines(spark, str(tmp_path)).collect())
    assert got == sorted(["username,date", "u1,2017-01-01", "username,date", "u2,2017-01-02", "u2,2017-01-02"])
