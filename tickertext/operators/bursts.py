"""Periods in which a term is used far more than its share of all uses leads to expect."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.session import written

BURST = ("burst_start", "burst_end", "uses", "expected", "strength")


def _term_bursts(days, price: float) -> list[tuple]:
    """The best non-overlapping ranges of one term's days.

    ``days`` are the days of use in order: day number, uses, expected uses, and those expected on the days since the one
    before. Going along them, ``outside`` is the best choice so far and ``inside`` the best whose last range is still open.
    A choice is its strength, its days (fewer win ties, so they are negative) and its ranges.
    """
    outside, inside = (0.0, 0, ()), None
    for day, uses, expected, between in days:
        gain = uses * math.log(2) - expected
        options = [(outside[0] - price + gain, outside[1] - 1, (outside[2], day, day, uses, expected, gain - price))]
        if inside:
            strength, length, (earlier, start, end, used, due, own) = inside
            options.append((strength + gain - between, length - (day - end),
                            (earlier, start, day, used + uses, due + expected + between, own + gain - between)))
        inside = max(options, key=lambda option: option[:2])
        outside = max(outside, inside, key=lambda option: option[:2])
    found, rest = [], outside[2]
    while rest:
        rest, *burst = rest
        found.append(tuple(burst))
    return found[::-1]


def usage_bursts(uses: DataFrame, price: float = 3.0) -> DataFrame:
    """term, burst_start, burst_end, uses, expected, strength.

    ``uses`` has ``day``, ``term`` and ``n``, one row per day and term. A day's gain is its uses times ln 2, less the uses
    expected from the term's share of all uses; a burst's strength is its summed gains less ``price``, and the
    bursts of a term have the greatest sum of strengths. Terms with too few uses to pay the price are passed over.
    """
    uses = written(uses, "daily-uses")
    all_days = uses.groupBy("day").agg(F.sum("n").alias("of_day"))
    # One row per calendar day.
    up_to = Window.orderBy("day")
    calendar = F.broadcast(all_days.select("day", "of_day", F.sum("of_day").over(up_to).alias("so_far")))
    terms = uses.groupBy("term").agg(F.sum("n").alias("of_term")).where(F.col("of_term") * math.log(2) > price)
    total = uses.select(F.sum("n")).scalar()
    share = F.col("of_term") / total
    row = F.struct(F.unix_date("day").alias("day"), "n", (share * F.col("of_day")).alias("expected"), (share * F.col("so_far")).alias("so_far"))
    days = (uses.join(terms, "term").join(calendar, "day").groupBy("term").agg(F.sort_array(F.collect_list(row)).alias("days")))

    @F.pandas_udf("array<struct<burst_start:int,burst_end:int,uses:long,expected:double,strength:double>>")
    def found(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            out = []
            for days in column:
                before, rows = None, []
                for d in days:
                    rows.append((d["day"], d["n"], d["expected"], 0.0 if before is None else d["so_far"] - d["expected"] - before))
                    before = d["so_far"]
                out.append([dict(zip(BURST, burst)) for burst in _term_bursts(rows, price)])
            yield pd.Series(out)

    bursts = days.select("term", F.explode(found("days")).alias("burst")).select("term", "burst.*")
    return bursts.withColumns({name: F.date_from_unix_date(name) for name in ("burst_start", "burst_end")})
