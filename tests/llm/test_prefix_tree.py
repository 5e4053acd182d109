"""Prefix trees against nodes listed one by one, with containers small enough to burst."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tickertext.llm import prefix_tree as tree
from tickertext.llm.running import running


def brute_force(conversations):
    """Every node of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    childless = lambda node: len(below(node)) == 1
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    out = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below(node)), sum(childless(n) for n in below(node)),
                    sum((len(members[n]) - 1) * words(n) for n in below(node)), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_nodes_match_brute_force_when_containers_burst(spark, monkeypatch):
    monkeypatch.setattr(tree, "CONTAINER_TURNS", 25)
    monkeypatch.setattr(tree, "SHARD_TURNS", 60)
    draw = random.Random(4)
    conversations = {i: [(draw.choice(["user", "tool"]), draw.choice(["a b", "c", ""])) for _ in range(draw.randint(0, 5))] for i in range(60)}
    long = [("user", f"step {i % 3}") for i in range(70)]  # one path that no other conversation leaves early
    conversations |= {100: long, 101: long, 102: long + [("user", "x")], 103: long[:50] + [("user", "y z")] * 40}
    rows = [(i, place, role, text, "x") for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, None, 3]], "conv_id long")
    got = tree.digested_nodes(tree.prefix_tree(turns, ids)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(conversations)


def test_null_and_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "user", None), (1, 0, None, "b"), (1, 0, None, "b"), (2, 5, "user", ""), (2, 6, "", "b"), (2, 6, None, "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = tree.digested_nodes(tree.prefix_tree(turns)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force({i: [("user", ""), ("", "b"), ("", "b")] for i in (1, 2)})
    assert tree.prefix_tree(turns.limit(0)).nodes.count() == 0


def test_running_sums_of_a_group_in_many_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).alias("g"), (F.hash("id") % 1000).alias("o"), "id",
                                    F.lit(2).cast("long").alias("n"))
    got = sorted((r.g, r.place, r.total, r.o) for r in running(rows.repartition(5), "g", [F.col("o")], "n").collect())
    assert [r[1] for r in got[:4000]] == list(range(4000)) and all(r[2] == 2 * r[1] + 2 for r in got)
    assert [r[3] for r in got[:4000]] == sorted(r[3] for r in got[:4000]) and {r[1] for r in got[4000:]} == {0}
