"""Queries without a SQL statement, checked against plain Python over the same tables."""

import math

import numpy as np
import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tickertext.plans import prices, tweets


def test_tweet_feed_rows_brute_force(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/tweets.parquet").to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["feed"], r["id"], r["fetched_at"]), r)

    def split(v):
        return None if v is None or v == "N/A" else [x for x in v.split(" ") if x != ""]

    want = []
    for r in seen.values():
        ts = r["ts"]
        want.append((r["id"], r["feed"], r["username"], ts, ts.date() if ts else None, r["retweets"], r["favorites"],
                     r["text"], None if r["geo"] == "N/A" else r["geo"], split(r["mentions"]), split(r["hashtags"]),
                     r["permalink"], r["fetched_at"]))
    assert_same_rows(tweets.tweet_feed_rows(spark, odd_dir), want)


def test_price_derivative_brute_force(spark, odd_dir):
    pts = duck_for(odd_dir).execute(f"SELECT series, date, value FROM ({prices.LATEST_PRICE_POINTS_SQL}) ORDER BY 1, 2").fetchall()
    by_series = {}
    for s, d, v in pts:
        by_series.setdefault(s, []).append((d, v))
    h = 25
    b = np.array([[k ** i for i in range(4)] for k in range(-h, h + 1)], dtype=float)
    c = np.linalg.pinv(b)[1] * math.factorial(1)
    want = []
    for s, rows in by_series.items():
        y = [v for _, v in rows]
        n = len(y)
        if n <= h:
            want += [(s, d, None) for d, _ in rows]
            continue
        padded = [y[0] - abs(y[j] - y[0]) for j in range(h, 0, -1)] + y + [y[-1] + abs(y[n - 1 - j] - y[-1]) for j in range(1, h + 1)]
        p = np.array(padded)
        want += [(s, d, float(np.dot(c, p[i:i + 2 * h + 1]))) for i, (d, _) in enumerate(rows)]
    got = prices.price_derivative(spark, odd_dir)
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)
    assert got.count() == len(pts) > 0


def test_smoothing_reproduces_a_rising_line(spark):
    # A made-up rising line: the edge padding continues it, so smoothing returns it everywhere.
    import datetime as dt
    from tickertext.operators import smoothing as SG
    rows = [("line", dt.date(2015, 1, 1) + dt.timedelta(days=i), 100.0 + 0.25 * i) for i in range(90)]
    df = spark.createDataFrame(rows, "series string, date date, value double")
    got = SG.smooth(df).orderBy("date").collect()
    assert all(abs(r["smooth"] - r["value"]) < 1e-9 for r in got)
