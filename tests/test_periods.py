"""Bursts, regimes, last known values, active authors and common phrases against brute force."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickertext.operators.bursts import usage_bursts
from tickertext.operators.phrases import common_phrases
from tickertext.operators.regimes import growth_regimes, steady_runs
from tickertext.plans import activity, market
from tickertext.plans.tweets import tweet_phrases

DAY = dt.date(2015, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def best_ranges(gains, price):
    """Greatest summed gain of non-overlapping ranges, then fewest days, by trying every cut."""
    best = [(0.0, 0, ())]
    for end in range(1, len(gains) + 1):
        options = [best[-1]] + [(best[a][0] + sum(gains[a:end]) - price, best[a][1] - (end - a), best[a][2] + ((a, end - 1),)) for a in range(end)]
        best.append(max(options, key=lambda o: (round(o[0], 9), o[1])))
    return best[-1][2]


def test_bursts_match_all_choices_of_ranges(spark):
    draw = random.Random(2)
    uses = {(d, "#common"): draw.randint(5, 20) for d in range(40) if d != 13}
    uses |= {(d, "#burst"): 30 for d in (4, 5, 7, 30)} | {(d, "#rare"): 1 for d in (1, 9)}
    uses |= {(d, "#wild"): draw.choice([1, 2, 9]) for d in range(0, 40, 3)}
    rows = spark.createDataFrame([(day(d), t, n) for (d, t), n in uses.items()], "day date, term string, n long")
    got = sorted((r["term"], (r["burst_start"] - DAY).days, (r["burst_end"] - DAY).days, r["uses"], r["expected"], r["strength"])
                 for r in usage_bursts(rows).collect())
    total, want = sum(uses.values()), []
    for term in sorted({t for _, t in uses}):
        share = sum(n for (_, t), n in uses.items() if t == term) / total
        due = [share * sum(n for (e, _), n in uses.items() if e == d) for d in range(40)]
        gains = [uses.get((d, term), 0) * math.log(2) - due[d] for d in range(40)]
        for a, b in best_ranges(gains, 3):
            want.append((term, a, b, sum(uses.get((d, term), 0) for d in range(a, b + 1)), sum(due[a:b + 1]), sum(gains[a:b + 1]) - 3))
    assert [g[:4] for g in got] == [w[:4] for w in want] and {w[0] for w in want} >= {"#burst"}
    assert [x for g in got for x in g[4:]] == pytest.approx([x for w in want for x in w[4:]])


def test_regimes_match_all_divisions_and_pruning_changes_nothing(spark):
    draw = np.random.default_rng(3)
    for _ in range(20):
        x = np.cumsum(draw.integers(1, 4, 9)).astype(float)
        y = np.concatenate([0.1 * x[:4], 0.4 - 0.2 * (x[4:] - x[3])]) + draw.normal(0, 0.05, 9)
        error = lambda a, b: 0.0 if b - a < 3 else float(np.polyfit(x[a:b], y[a:b], 1, full=True)[1][0])
        whole, options = error(0, 9), []
        for n in range(9):
            for cuts in itertools.combinations(range(1, 9), n):
                runs = list(zip((0, *cuts), (*cuts, 9)))
                options.append((round(sum(error(a, b) for a, b in runs) + 0.05 * whole * len(runs), 12), len(runs), runs))
        assert steady_runs(x, y, 0.05) == min(options)[2]
    x, y = np.arange(400.0), np.cumsum(draw.normal(0, 1, 400))
    assert steady_runs(x, y, 0.01) == steady_runs(x, y, 0.01, prune=False)
    rows = [("up", day(i), 3.0 * 1.01 ** i) for i in range(30)] + [("one", DAY, 5.0), ("one", day(1), -1.0), ("one", day(2), None)]
    rows += [("turn", day(i), math.exp(0.1 * min(i, 20 - i))) for i in range(21)]
    got = sorted(map(tuple, growth_regimes(spark.createDataFrame(rows, "series string, date date, value double")).collect()))
    assert [(s, a, b, n) for s, a, b, n, _ in got] == [
        ("one", DAY, DAY, 1), ("turn", DAY, got[1][2], got[1][3]), ("turn", got[2][1], day(20), 21 - got[1][3]), ("up", DAY, day(29), 30)]
    assert got[0][4] is None and [g[4] for g in got[1:]] == pytest.approx([0.1, -0.1, math.log(1.01)]) and got[1][3] in (10, 11)


def test_last_known_values_match_a_lookup(spark):
    draw = random.Random(1)
    coin = {day(i): float(i) for i in range(30) if i % 7}
    markets = {(s, day(i)): draw.random() for s in "ab" for i in range(3 if s == "a" else -5, 40) if draw.random() < 0.4}
    rows = spark.createDataFrame([("indices", s, d, v) for (s, d), v in markets.items()] + [("indices", "a", day(2), None)],
                                 "chart string, series string, date date, value double")
    got = market.last_known_values(rows, spark.createDataFrame([*coin.items(), (day(7), None)], "date date, value double")).collect()
    want = []
    for series, (date, value) in itertools.product("ab", coin.items()):
        known = [d for s, d in markets if s == series and d <= date]
        if known:
            want.append(("indices", series, date, value, markets[series, max(known)], max(known)))
    assert sorted(map(tuple, got)) == sorted(want)


def test_active_authors_of_any_range_of_months(spark, odd_dir):
    active = defaultdict(set)
    for name in ("forum_posts", "forum_comments"):
        for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select("author", "created").collect():
            if r["author"] is not None:
                active[dt.datetime.fromtimestamp(r["created"], dt.timezone.utc).date()].add(r["author"])
    months = sorted({d.replace(day=1) for d in active})
    want = {(a, b): len(set().union(*(v for d, v in active.items() if a <= d.replace(day=1) <= b))) for a in months for b in months if a <= b}
    got = {(r["first_month"], r["last_month"]): r["est"] for r in activity.active_authors(spark, odd_dir).collect()}
    assert got == pytest.approx(want, rel=0.02)
    days = activity.daily_author_sketches(*(spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("forum_posts", "forum_comments")))
    first, last = sorted(active)[3], sorted(active)[40]
    exact = len(set().union(*(v for d, v in active.items() if first <= d <= last)))
    from pyspark.sql import functions as F
    assert activity.authors_between(days, F.lit(first), F.lit(last)).first()[0] == pytest.approx(exact, rel=0.02)


def test_common_phrases_match_counts_of_all_runs(spark, odd_dir):
    draw = random.Random(8)
    texts = {i: [draw.choice("abcd") for _ in range(draw.randint(0, 9))] for i in range(60)}
    texts |= {100 + i: "x y z x y z x y".split() for i in range(5)}
    counts = Counter()
    for words in texts.values():
        counts.update({" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)})
    rows = [(i, pos, word) for i, words in texts.items() for pos, word in enumerate(words)]
    got = common_phrases(spark.createDataFrame(rows, "id long, pos int, word string"), 5).collect()
    assert sorted(map(tuple, got)) == sorted((p, len(p.split()), n) for p, n in counts.items() if n >= 5)
    assert tweet_phrases(spark, odd_dir).where("words > 1").count() > 0
