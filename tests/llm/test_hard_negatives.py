"""Mined negatives against scores of all pairs."""

import numpy as np

from tickertext.llm.hard_negatives import _coded, _intervals, _stacked, hard_negatives


def brute_force(rows, anchors, positives, negatives, low, high, scale=256):
    rows = {i: (label, np.floor(scale * np.array(v)).astype(int)) for i, v, label in rows}
    out = []
    for anchor in anchors:
        label, vector = rows[anchor]
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in ranked if rows[i][0] == label][:positives]:
            fit = [(-s, i) for s, i in ranked if rows[i][0] != label and low * score <= -100 * s <= high * score][:negatives]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


def test_negatives_match_all_pairs_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 9) / 4], int(draw.integers(0, 3))) for i in range(400)]
    rows += [(400 + i, rows[3][1], 1) for i in range(40)]  # copies of one vector
    rows += [(500, [0.0] * 9, 2), (501, [-x for x in rows[0][1]], 2)]
    odd = [(600, None, 1), (601, [1.0] * 9, None), (602, [float("nan")] + [1.0] * 8, 1), (603, [None] * 9, 1), (604, [1.0], 1),
           (605, [float("inf")] * 9, 1), (606, [], 1), (None, [1.0] * 9, 1), (0, rows[0][1], rows[0][2]), (607, [1e30] * 9, 1)]
    table = spark.createDataFrame([(*row, 0.0) for row in rows + odd], "vec_id long, embedding array<double>, label int, rank double")
    anchors = [0, 3, 50, 410, 500, 501]
    asked = spark.createDataFrame([(i,) for i in [*anchors, 0, 600, 999, None]], "vec_id long")
    got = hard_negatives(table, asked, positives=4, negatives=6, low=20, high=80).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, anchors, 4, 6, 20, 80) != []
    assert hard_negatives(table.limit(0), asked).count() == 0
    assert hard_negatives(table, asked.limit(0)).count() == 0


def test_intervals_hold_every_product_and_are_narrow():
    import pandas as pd
    vectors = np.floor(256 * np.random.default_rng(1).normal(size=(300, 70)))
    rows = next(_coded([pd.DataFrame({"id": range(300), "label": 0, "vector": list(vectors)})]))
    signs = _stacked(rows["signs"], np.uint64).reshape(300, -1, 2)
    least, most = _intervals(vectors[:20], signs, _stacked(rows["aligned"], np.float64), rows["left"].to_numpy())
    products, lengths = vectors[:20] @ vectors.T, np.linalg.norm(vectors, axis=1)
    assert ((least <= products) & (products <= most)).all()
    assert ((most - least) / np.outer(lengths[:20], lengths)).mean() < 0.2
