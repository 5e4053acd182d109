"""Divide price series into periods of steady growth: exact segmentation with pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGIMES = "series string, regime_start date, regime_end date, points int, growth double"


def steady_runs(x: np.ndarray, y: np.ndarray, price: float, prune: bool = True) -> list[tuple[int, int]]:
    """Runs (first, end) of points that lie near a line each: least squared errors, plus ``price`` of the whole error per run.

    The best division up to each point extends a best one up to an earlier point. An earlier point that is already worse
    than the division up to now can never come back, since more points only add to its error.
    """
    n, x, y = len(x), x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(values)]) for values in (x, y, x * x, x * y, y * y)]

    def error(first, end):
        """Squared error of a line through the points from ``first`` (one or many) up to ``end``."""
        size = end - first
        sx, sy, sxx, sxy, syy = (s[end] - s[first] for s in sums)
        xx, xy, yy = sxx - sx * sx / size, sxy - sx * sy / size, syy - sy * sy / size
        return np.maximum(0.0, yy - np.where(size > 2, xy * xy / np.maximum(xx, 1e-300), yy))

    whole = float(error(np.array([0]), n)[0])
    if whole <= 1e-12 * float(y @ y):
        return [(0, n)]
    cost, runs, previous, alive = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int), np.array([0])
    for end in range(1, n + 1):
        up_to_now = cost[alive] + error(alive, end)
        # Of divisions equally good but for rounding, the one with fewest runs.
        near = alive[up_to_now <= up_to_now.min() + 1e-10 * whole]
        best = near[np.argmin(runs[near])]
        cost[end] = cost[best] + float(error(np.array([best]), end)[0]) + price * whole
        runs[end], previous[end] = runs[best] + 1, best
        if prune:
            alive = alive[up_to_now <= cost[end] + 1e-9 * whole]
        alive = np.append(alive, end)
    found, end = [], n
    while end:
        found.append((int(previous[end]), end))
        end = previous[end]
    return found[::-1]


def growth_regimes(points: DataFrame, price: float = 0.01) -> DataFrame:
    """series, regime_start, regime_end, points, growth (slope of the logarithm per day) of daily ``points``.

    ``points`` has ``series``, ``date`` and ``value``; values that are not finite and above 0 are left out. A series has
    one point per calendar date, so one task holds it whole.
    """
    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        x, y = rows["day"].to_numpy(float), np.log(rows["value"].to_numpy(float))
        out = []
        for first, end in steady_runs(x, y, price):
            slope = float(np.polyfit(x[first:end] - x[first], y[first:end], 1)[0]) if end - first > 1 else None
            dates = rows["date"].iloc[[first, end - 1]]
            out.append((rows["series"].iloc[0], *dates, end - first, slope))
        return pd.DataFrame(out, columns=[name.split()[0] for name in REGIMES.split(", ")])

    usable = points.where((F.col("value") > 0) & (F.col("value") < float("inf")))
    return usable.select("series", "date", F.unix_date("date").alias("day"), "value").groupBy("series").applyInPandas(divide, REGIMES)
