"""Distributed positions agree with a plain sort, for any partitioning."""

import random

from pyspark.sql import functions as F

from tickertext.operators.ranking import rank_rows, top_k


def test_global_rank_matches_sort(spark):
    rng = random.Random(5)
    rows = [(f"t{i:04d}", rng.randint(1, 30)) for i in range(2000)]
    df = spark.createDataFrame(rows, "term string, n bigint").repartition(13)
    got = {r["term"]: r["rank"] for r in rank_rows(df, [F.col("n").desc(), F.col("term").asc()]).collect()}
    want = {t: i + 1 for i, (t, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_grouped_rank_matches_sort(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "c", None]), f"t{i}", rng.randint(1, 5)) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, term string, n bigint").repartition(7)
    got = {(r["g"], r["term"]): r["rank"] for r in rank_rows(df, [F.col("n").desc(), F.col("term")], group=["g"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(part)})
    assert got == want


def test_top_k_ties_settled_by_term(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 4), ("d", 9)], "term string, n bigint")
    got = [(r["term"], r["rank"]) for r in top_k(df, [F.col("n").desc(), F.col("term")], 3).orderBy("rank").collect()]
    assert got == [("d", 1), ("a", 2), ("b", 3)]
