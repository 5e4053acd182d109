"""Crawl windows and post statistics on hand-built posts (made up for the test)."""

from tickertext.operators import forum as FO

START = FO.WINDOW_ORIGIN


def test_window_bounds_include_both_ends(spark):
    df = spark.createDataFrame([(1, float(START)), (2, float(START + 1209600)), (3, float(START + 1209601)),
                                (4, float(START - 1))], "id int, created double")
    from pyspark.sql import functions as F
    got = {r["id"]: (r["w"], r["inside"]) for r in df.select(
        "id", FO.window_no(F.col("created")).alias("w"),
        FO.in_crawl_windows(F.col("created"), 59).alias("inside")).collect()}
    assert got == {1: (0, True), 2: (0, True), 3: (1, True), 4: (-1, False)}
    assert FO.window_count() == 59


def test_stacked_stats_have_equal_totals(spark, odd_dir):
    from tickertext.plans.forum import forum_post_stats
    rows = forum_post_stats(spark, odd_dir).collect()
    totals = {}
    for r in rows:
        t = totals.setdefault(r["dimension"], [0, 0, 0, 0, 0])
        for i, m in enumerate(FO.STAT_MEASURES):
            t[i] += r[m] or 0
    assert set(totals) == {"day", "author", "domain"}
    assert totals["day"] == totals["author"] == totals["domain"]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([("a", "x.example"), (None, "x.example"), ("b", None), (None, None)],
                               "author string, domain string")
    flagged = FO.quarantine_flags(df)
    good, bad = flagged.where(~flagged.bad), flagged.where(flagged.bad)
    assert good.count() == 1
    assert sorted(r["reason"] for r in bad.collect()) == ["author", "author,domain", "domain"]
