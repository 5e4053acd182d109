"""Savitzky-Golay smoothing, derivative and trend labels against hand-worked and brute-force values."""

import datetime as dt
import math

import numpy as np
import pytest

from tickertext.operators import smoothing as SG


def series(spark, values, name="s", start=dt.date(2020, 1, 1)):
    rows = [(name, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, date date, value double")


def padded(y, h):
    y = list(y)
    n = len(y)
    left = [y[0] - abs(y[j] - y[0]) for j in range(h, 0, -1)]
    right = [y[n - 1] + abs(y[n - 1 - j] - y[n - 1]) for j in range(1, h + 1)]
    return left + y + right


def brute(y, window, order, deriv=0):
    h = (window - 1) // 2
    b = np.array([[k ** i for i in range(order + 1)] for k in range(-h, h + 1)], dtype=float)
    c = np.linalg.pinv(b)[deriv] * math.factorial(deriv)
    p = np.array(padded(y, h), dtype=float)
    return [float(np.dot(c, p[i:i + window])) for i in range(len(y))]


def test_exact_weights_for_window_51_order_3():
    w, d = SG.savgol_weights(51, 3)
    assert d == 44149
    assert w == [1949 - 5 * k * k for k in range(-25, 26)]


def test_small_window_example(spark):
    df = SG.smooth(series(spark, [10, 8, 9, 12, 11, 15, 13]), 5, 2).orderBy("date")
    got = [r["smooth"] for r in df.collect()]
    assert got == pytest.approx([v / 35 for v in [308, 304, 330, 375, 445, 462, 503]], rel=1e-12)


def test_small_window_derivative(spark):
    df = SG.derivative(series(spark, [10, 8, 9, 12, 11, 15, 13]), 5, 2).orderBy("date")
    assert [r["derivative"] for r in df.collect()] == pytest.approx([0, 0.7, 0.6, 1.6, 1.1, 0.8, 0.8], abs=1e-12)


def test_small_window_directions(spark):
    df = SG.label_directions(series(spark, [10, 8, 9, 12, 11, 15, 13]), 5, 2).orderBy("date")
    assert [r["direction"] for r in df.collect()] == [None, "falling", "rising", "rising", "rising", "rising", "rising"]


def test_short_series_and_bad_windows(spark):
    df = SG.smooth(series(spark, range(25)), 51, 3)
    assert all(r["smooth"] is None for r in df.collect())
    assert SG.trend_days(series(spark, range(25))).count() == 0
    with pytest.raises(ValueError):
        SG.savgol_weights(4, 2)
    with pytest.raises(ValueError):
        SG.savgol_weights(3, 2)


def test_matches_brute_force_on_noisy_series(spark):
    rng = np.random.default_rng(7)
    y = np.round(1000 + np.cumsum(rng.normal(0, 5, 140)), 2)
    ys = [float(v) for v in y]
    df = series(spark, ys, "a").unionByName(series(spark, ys[:60], "b"))
    sm = {(r["series"], r["date"]): r["smooth"] for r in SG.smooth(df, 51, 3).collect()}
    de = {(r["series"], r["date"]): r["derivative"] for r in SG.derivative(df, 51, 3).collect()}
    for name, vals in [("a", ys), ("b", ys[:60])]:
        want_s, want_d = brute(vals, 51, 3, 0), brute(vals, 51, 3, 1)
        for i in range(len(vals)):
            key = (name, dt.date(2020, 1, 1) + dt.timedelta(days=i))
            assert sm[key] == pytest.approx(want_s[i], rel=1e-9, abs=1e-9)
            assert de[key] == pytest.approx(want_d[i], rel=1e-9, abs=1e-8)


def test_cubic_reproduced_away_from_edges(spark):
    ys = [0.5 * t ** 3 - 2 * t ** 2 + t - 7 for t in range(120)]
    got = SG.smooth(series(spark, ys), 51, 3).orderBy("date").collect()
    for i in range(25, 95):
        assert got[i]["smooth"] == pytest.approx(ys[i], rel=1e-12)


def test_flat_days_are_unlabelled(spark):
    ys = [100.0] * 80
    assert SG.trend_days(series(spark, ys)).count() == 0


def test_runs_partition_labelled_days(spark):
    rng = np.random.default_rng(3)
    ys = [float(v) for v in np.round(50 + np.cumsum(rng.normal(0, 1, 200)), 2)]
    df = series(spark, ys)
    runs = SG.trend_runs(df).collect()
    labelled = SG.trend_days(df).count()
    assert sum(r["points"] for r in runs) == labelled
    spans = sorted((r["run_start"], r["run_end"]) for r in runs)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_small_steps_and_large_values_are_exact(spark):
    tiny = series(spark, [float(f"{100 + i}e-9") for i in range(80)], "tiny")
    large = series(spark, [3e8 + i for i in range(80)], "large")
    days = SG.trend_days(tiny.unionByName(large)).groupBy("series", "direction").count().collect()
    assert sorted(map(tuple, days)) == [("large", "rising", 79), ("tiny", "rising", 79)]


def test_a_value_beyond_the_decimals_is_an_error(spark):
    with pytest.raises(Exception, match="cannot smooth exactly"):
        SG.smooth(series(spark, [1.0] * 60 + [1e20])).collect()
