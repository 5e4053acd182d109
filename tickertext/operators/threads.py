"""Comment trees: stamp every comment that reaches a post with its root post and depth.

Replies form parent pointers (``t3_<post>`` for a top-level comment, ``t1_<comment>`` for a reply).
The walk uses pointer doubling: each unresolved comment keeps a pointer to an ancestor and the
number of steps to it; every round replaces the pointer with the ancestor's own pointer, so the
distance covered doubles and a chain of length L resolves in about log2(L) rounds. Each round is
one shuffled join of the pending comments with the state of all nodes on the ancestor id
(adaptive execution splits a hot ancestor), written to the shared checkpoint folder and read back, so
that no round carries the plan of the ones before. Comments whose chain ends at a missing parent drop
out when their ancestor disappears. Comments on or behind a cycle never resolve: the walk ends as soon
as a round leaves as many pending as the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.operators.lookup import bounded_broadcast
from tickertext.session import written


def walk_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """id, root_post_id, sub, depth for every reachable comment.

    ``posts``: one row per post id with ``id`` and ``sub``. ``comments``: one row per comment id
    with ``id`` and ``parent_id``.
    """
    c = comments.select("id", "parent_id")
    kind = F.substring("parent_id", 1, 3)
    target = F.substring("parent_id", 4, 1 << 30)
    on_post = c.filter(kind == "t3_").select("id", target.alias("root_post_id"))
    # A post with a large share of all comments is a hot key here: the post table is broadcast
    # when its size allows, otherwise adaptive execution splits the skewed join partition.
    p = bounded_broadcast(posts.select(F.col("id").alias("root_post_id"), "sub"))
    # Node state: resolved nodes carry (root_post_id, sub, depth); pending ones (anc, dist).
    resolved = on_post.join(p, "root_post_id", "inner").select(
        "id", "root_post_id", "sub", F.lit(1).alias("depth"), F.lit(None).cast("string").alias("anc"),
        F.lit(None).cast("int").alias("dist"))
    pending = c.filter(kind == "t1_").select(
        "id", F.lit(None).cast("string").alias("root_post_id"), F.lit(None).cast("string").alias("sub"),
        F.lit(None).cast("int").alias("depth"), target.alias("anc"), F.lit(1).alias("dist"))
    state = written(resolved.unionByName(pending), "thread-walk")
    done = [state.filter(F.col("root_post_id").isNotNull())]
    pending = state.filter(F.col("root_post_id").isNull())

    left, before = pending.count(), None
    while left and left != before:
        # One join per round: each pending node looks up its ancestor's state, resolved or not.
        nodes = _union(done + [pending]).select(
            F.col("id").alias("_aid"), F.col("root_post_id").alias("_root"), F.col("sub").alias("_sub"),
            F.col("depth").alias("_depth"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"))
        step = pending.select("id", "anc", "dist").join(nodes, F.col("anc") == F.col("_aid"), "inner")
        step = written(step.select(
            "id", F.col("_root").alias("root_post_id"), F.col("_sub").alias("sub"),
            (F.col("dist") + F.col("_depth")).cast("int").alias("depth"), F.col("_anc").alias("anc"),
            (F.col("dist") + F.col("_dist")).cast("int").alias("dist")), "thread-walk")
        done.append(step.filter(F.col("root_post_id").isNotNull()))
        pending = step.filter(F.col("root_post_id").isNull())
        left, before = pending.count(), left
    return _union(done).select("id", "root_post_id", "sub", F.col("depth").cast("int").alias("depth"))


def _union(parts):
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
