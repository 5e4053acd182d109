"""Savitzky-Golay smoothing and trend labels for many daily series at once.

A series has one point per calendar date, so each is smoothed in one window ordered by date: a point's
weighted neighbours are its ``lead`` and ``lag`` values. The filter weights are whole numbers over a
common denominator, and values are decimals with all the digits given, so the rising or falling
direction compares exact sums. A value that does not fit those decimals raises an error.

Edge handling pads both ends: for j = 1..h, y[-j] = y[0] - |y[j] - y[0]| and
y[n-1+j] = y[n-1] + |y[n-1-j] - y[n-1]| (not a mirror: the left pad never exceeds y[0] and the
right pad never falls below y[n-1]). Offsets count points, not calendar days.
"""

from __future__ import annotations

from fractions import Fraction
from math import factorial, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Digits before the decimal point that a value may have.
WHOLE_DIGITS = 14


def savgol_weights(window: int, order: int, deriv: int = 0, rate=1) -> tuple[list[int], int]:
    """Integer numerators (for k = -h..h) and their common positive denominator.

    Row ``deriv`` of the least-squares fit of a polynomial of degree ``order`` to points at
    k = -h..h, times deriv! * rate**deriv. ``rate`` must be an integer or a Fraction.
    """
    if window % 2 == 0 or window < order + 2 or not 0 <= deriv <= order:
        raise ValueError(f"no fit of order {order}, derivative {deriv}, over {window} points: "
                         "the window must be odd and exceed the order by two or more")
    h = (window - 1) // 2
    ks = range(-h, h + 1)
    m = order + 1
    # Normal equations: A[i][j] = sum_k k^(i+j); invert exactly by Gauss-Jordan.
    a = [[Fraction(sum(k ** (i + j) for k in ks)) for j in range(m)] + [Fraction(int(i == r)) for r in range(m)]
         for i in range(m)]
    for col in range(m):
        pivot = next(r for r in range(col, m) if a[r][col] != 0)
        a[col], a[pivot] = a[pivot], a[col]
        p = a[col][col]
        a[col] = [x / p for x in a[col]]
        for r in range(m):
            if r != col and a[r][col] != 0:
                f = a[r][col]
                a[r] = [x - f * y for x, y in zip(a[r], a[col])]
    inv_row = [a[deriv][m + j] for j in range(m)]
    scale = Fraction(factorial(deriv)) * Fraction(rate) ** deriv
    coeffs = [scale * sum(inv_row[j] * Fraction(k) ** j for j in range(m)) for k in ks]
    denom = lcm(*[c.denominator for c in coeffs])
    return [int(c * denom) for c in coeffs], denom


def _exact(value: Column, digits: int) -> Column:
    """The value as a decimal of ``digits`` digits, or an error if it has more than these hold."""
    kind = f"decimal({digits},{digits - WHOLE_DIGITS})"
    exact = value.try_cast(kind)
    return F.when(value.isNull() | (exact.cast("double") == value), exact).otherwise(
        F.raise_error(F.concat(F.lit("cannot smooth exactly: a price does not fit "), F.lit(kind), F.lit(": "),
                               value.cast("string"))).cast(kind))


def _padded(points: DataFrame, series: str, date: str, y: Column, h: int) -> DataFrame:
    """The points with their position ``_i``, value ``_y`` and series length ``_n``, and h rows more at each end."""
    dated = Window.partitionBy(series).orderBy(date)
    whole = dated.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (points.withColumn("_y", y).withColumn("_i", F.row_number().over(dated) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn("_first", F.first("_y").over(whole))
            .withColumn("_last", F.last("_y").over(whole)))
    i, last = F.col("_i"), F.col("_n") - 1
    kind = rows.schema["_y"].dataType
    place = lambda at, value: F.struct(at.cast("long").alias("at"), value.cast(kind).alias("y"))
    before = F.when(i.between(1, h), place(-i, F.col("_first") - F.abs(F.col("_y") - F.col("_first"))))
    after = F.when((i < last) & (i >= last - h), place(2 * last - i, F.col("_last") + F.abs(F.col("_y") - F.col("_last"))))
    places = F.filter(F.array(place(i, F.col("_y")), before, after), lambda p: p.isNotNull())
    return rows.withColumn("_place", F.explode(places)).select(
        *points.columns, "_n", (F.col("_place.at") == i).alias("_real"), F.col("_place.at").alias("_i"), F.col("_place.y").alias("_y"))


def _weighted(rows: DataFrame, series: str, weights: list, kind: str) -> DataFrame:
    """Add ``_sum``, the weighted sum around each row, and ``_before``, that of the row before it."""
    along, h = Window.partitionBy(series).orderBy("_i"), len(weights) // 2
    total = F.lit(0).cast(kind)
    for k, weight in enumerate(weights, -h):
        if weight:
            total = (total + F.lit(weight) * (F.lead("_y", k) if k >= 0 else F.lag("_y", -k)).over(along)).cast(kind)
    return rows.withColumn("_sum", F.when(F.col("_n") > h, total)).withColumn("_before", F.lag("_sum").over(along))


def _smoothed(points: DataFrame, window: int, order: int, series: str, date: str, value: str) -> tuple[DataFrame, int]:
    weights, denominator = savgol_weights(window, order)
    digits = 37 - len(str(max(map(abs, weights))))
    rows = _padded(points, series, date, _exact(F.col(value), digits), window // 2)
    return _weighted(rows, series, weights, f"decimal(38,{digits - WHOLE_DIGITS})").where("_real"), denominator


def smooth(points: DataFrame, window: int = 51, order: int = 3, series: str = "series",
           date: str = "date", value: str = "value", out: str = "smooth") -> DataFrame:
    """Add ``out`` = the smoothed value (double); null for series of h or fewer points."""
    rows, denominator = _smoothed(points, window, order, series, date, value)
    return rows.select(*points.columns, (F.col("_sum").cast("double") / denominator).alias(out))


def derivative(points: DataFrame, window: int = 51, order: int = 3, deriv: int = 1, rate=1,
               series: str = "series", date: str = "date", value: str = "value", out: str = "derivative") -> DataFrame:
    """Add ``out`` = the ``deriv``-th derivative of the fitted polynomial at each point."""
    weights, denominator = savgol_weights(window, order, deriv, rate)
    rows = _padded(points, series, date, F.col(value).cast("double"), window // 2)
    rows = _weighted(rows, series, [weight / denominator for weight in weights], "double")
    return rows.where("_real").select(*points.columns, F.col("_sum").alias(out))


def label_directions(points: DataFrame, window: int = 51, order: int = 3, series: str = "series",
                     date: str = "date", value: str = "value") -> DataFrame:
    """All points with ``direction`` ('rising', 'falling' or null) and ``weight`` (+1, -1, null).

    Point i >= 1 rises when its smoothed value exceeds point i-1's, falls when it is lower; equal
    values, the first point and series of h or fewer points are unlabelled. ``_idx`` is the position.
    """
    rows, _ = _smoothed(points, window, order, series, date, value)
    rising, falling = F.col("_sum") > F.col("_before"), F.col("_sum") < F.col("_before")
    weight = F.when(F.col("_i") > 0, F.when(rising, 1).when(falling, -1))
    return rows.select(*points.columns, F.col("_i").alias("_idx"), weight.alias("weight"),
                       F.when(weight == 1, "rising").when(weight == -1, "falling").alias("direction"))


def trend_days(points: DataFrame, window: int = 51, order: int = 3, series: str = "series",
               date: str = "date", value: str = "value", invert: bool = False) -> DataFrame:
    """Labelled points only: series, date, direction, weight. ``invert`` swaps the polarity."""
    df = label_directions(points, window, order, series, date, value).filter(F.col("weight").isNotNull())
    if invert:
        df = df.withColumn("weight", -F.col("weight")).withColumn(
            "direction", F.when(F.col("weight") == 1, "rising").otherwise("falling"))
    return df.select(series, date, "direction", F.col("weight").cast("int").alias("weight"))


def trend_runs(points: DataFrame, window: int = 51, order: int = 3, series: str = "series",
               date: str = "date", value: str = "value") -> DataFrame:
    """Maximal runs of consecutive points with the same label; unlabelled points end a run.

    Within a run, position minus the rank among same-direction points is constant.
    """
    df = label_directions(points, window, order, series, date, value).filter(F.col("weight").isNotNull())
    rank = F.row_number().over(Window.partitionBy(series, "direction").orderBy("_idx"))
    return (df.withColumn("_run", F.col("_idx") - rank).groupBy(series, "direction", "_run")
            .agg(F.min(date).alias("run_start"), F.max(date).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("points"))
            .select(series, "run_start", "run_end", "direction", "points"))
