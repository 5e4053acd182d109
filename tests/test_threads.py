"""Comment tree walk: reachability, depth, missing parents and cycles."""

from tickertext.operators.threads import walk_threads


def run(spark, posts, comments):
    p = spark.createDataFrame(posts, "id string, sub string")
    c = spark.createDataFrame(comments, "id string, parent_id string")
    return {r["id"]: (r["root_post_id"], r["sub"], r["depth"]) for r in walk_threads(p, c).collect()}


def test_chain_missing_parent_and_cycle(spark):
    got = run(spark, [("p", "s1"), ("q", "s2")],
              [("c1", "t3_p"), ("c2", "t1_c1"), ("c3", "t1_gone"), ("c4", "t1_c3"),
               ("c5", "t1_c6"), ("c6", "t1_c5"), ("c7", "t1_c5"), ("c8", "t3_nopost"), ("c9", "t3_q"),
               ("c10", "x_c1"), ("c11", "t1_c11")])
    assert got == {"c1": ("p", "s1", 1), "c2": ("p", "s1", 2), "c9": ("q", "s2", 1)}


def test_long_chain_any_depth(spark):
    depth = 150
    comments = [("c0", "t3_p")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, depth)]
    got = run(spark, [("p", "s")], comments)
    assert len(got) == depth
    assert all(got[f"c{i}"] == ("p", "s", i + 1) for i in range(depth))


def test_wide_tree(spark):
    comments = [("a", "t3_p")] + [(f"r{i}", "t1_a") for i in range(300)] + [(f"s{i}", f"t1_r{i}") for i in range(300)]
    got = run(spark, [("p", "s")], comments)
    assert len(got) == 601
    assert got["s7"] == ("p", "s", 3)


def test_walk_ends_soon_after_only_a_cycle_is_left(spark, monkeypatch):
    from tickertext.operators import threads
    rounds = []
    monkeypatch.setattr(threads, "written", lambda df, name, keep=threads.written: rounds.append(name) or keep(df, name))
    many = [(f"m{i}", "t3_p") for i in range(3000)]
    got = run(spark, [("p", "s")], [("a", "t1_b"), ("b", "t1_c"), ("c", "t1_a"), *many])
    assert len(got) == 3000 and len(rounds) <= 3
