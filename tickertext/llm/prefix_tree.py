"""A tree of the beginnings that conversations share, built as a burst trie.

A container holds what follows a common beginning, its head. Conversations start in one container. One that is
too large for a task bursts: the turns all its members share become nodes, and its members go to containers
by the turn after those. The containers left are dealt over shards; each shard sorts the members and makes
nodes in one sweep. Counts over subtrees are summed within a shard, then carried up through the burst heads.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.llm.running import running
from tickertext.session import written

# Turns that a container may hold, and that a shard holds about.
CONTAINER_TURNS = 1 << 14
SHARD_TURNS = 1 << 17
# Turns are known by digests of one width, so that joined digests sort like lists of turns.
WIDTH = 16
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ending long, parent binary")


class PrefixTree(NamedTuple):
    """``nodes`` are described at ``prefix_tree``; ``ends`` has every ``conv_id`` with the smallest id of an equal conversation."""

    nodes: DataFrame
    ends: DataFrame


def _swept(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of a shard's containers. A member's key is its container and its turns, so one sort serves all."""
    rows = rows.sort_values(["member", "depth"], kind="stable")
    first = np.flatnonzero(np.diff(rows["member"].to_numpy(), prepend=rows["member"].iloc[0] - 1))
    turns, words = rows["turn"].to_numpy(), rows["words"].to_numpy()
    members = []
    for begin, end in zip(first, [*first[1:], len(rows)]):
        row = rows.iloc[begin]
        members.append((row["container"] + b"".join(turns[begin:end]), begin, row))
    members.sort(key=lambda member: member[0])
    nodes, above, open_nodes, previous = [], [], [], b""

    def close(count: int) -> None:
        while len(open_nodes) > count:
            node = nodes[open_nodes.pop()]
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("words")
            if open_nodes:
                up = nodes[open_nodes[-1]]
                up["conv_id"] = min(up["conv_id"], node["conv_id"])
                up["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    up[name] += node[name]

    for key, begin, row in members:
        shared, shorter = 0, min(len(key), len(previous))
        while shared < shorter and key[shared:shared + WIDTH] == previous[shared:shared + WIDTH]:
            shared += WIDTH
        close(max(0, shared // WIDTH - 1))
        for i in range(len(open_nodes), len(key) // WIDTH - 1):
            above.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(nodes))
            nodes.append({"conv_id": row["member"], "depth": row["depth"] + i, "parent_conv_id": row["above"], "n_convs": 0,
                          "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ending": None,
                          "parent": None if i else row["parent"], "words": int(words[begin + i])})
        last = nodes[open_nodes[-1]]
        last["n_convs"], last["ending"] = int(row["copies"]), row["member"]
        previous = key
    close(0)
    for node, up in zip(nodes, above):
        if up >= 0:
            node["parent_conv_id"] = nodes[up]["conv_id"]
    out = pd.DataFrame(nodes)
    return out.astype({"parent_conv_id": "Int64", "ending": "Int64"})


def _burst(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes for the turns that all members of each container share, and the members dealt by the turn after those."""
    levels = written(rows.groupBy("container", "depth").agg(
        F.count("*").alias("members"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.min(F.struct("member", "words", "total", "parent", "above")).alias("first"), F.sum("copies").alias("n_convs"),
        F.min(F.when(F.col("size") == F.col("depth") + 1, F.col("member"))).alias("ending")), "burst-levels")
    whole = levels.groupBy("container").agg(F.max("members").alias("all_members"), F.min("first.member").alias("top_member"))
    forks = (levels.join(whole, "container").where("members < all_members or least <> most")
             .groupBy("container", "top_member").agg(F.min("depth").alias("fork")))
    forks = written(forks, "burst-forks")
    heads = levels.join(forks, "container").where("depth < fork")
    below = rows.join(forks, "container").where("depth >= fork")
    going = below.where("depth = fork").select("member", F.unhex(F.md5(F.concat("container", "turn"))).alias("next"))
    below = below.join(going, "member").select(
        F.col("next").alias("container"), F.col("container").alias("parent"), F.col("top_member").alias("above"),
        "member", "copies", "size", "whole", "depth", "turn", "words", "total")
    return written(heads, "burst-heads"), written(below, "burst-rows")


def _unbranched(rows: DataFrame) -> DataFrame:
    """Nodes of containers with one member: one per turn, however many there are."""
    first = F.col("depth") == F.col("top")
    last = F.col("depth") + 1 == F.col("size")
    return rows.select(
        F.col("member").alias("conv_id"), "depth", F.when(first, F.col("above")).otherwise(F.col("member")).alias("parent_conv_id"),
        F.col("copies").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("copies") - 1) * (F.col("whole") - F.col("total") + F.col("words"))).alias("saved_tokens"),
        F.when(last, F.col("member")).alias("ending"), F.when(first, F.col("parent")).alias("parent"))


def _carried_up(heads: DataFrame, below: DataFrame) -> DataFrame:
    """Complete the nodes of burst containers from the topmost nodes of the containers under them."""
    children = (below.where("parent is not null").groupBy(F.col("parent").alias("container"))
                .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")))
    ends = heads.groupBy("container").agg(F.max("first.total").alias("lowest_total"), F.min("depth").alias("top"))
    lowest, first = F.col("depth") + 1 == F.col("fork"), F.col("depth") == F.col("top")
    return heads.join(children, "container").join(ends, "container").select(
        F.col("top_member").alias("conv_id"), "depth",
        F.when(first, F.col("first.above")).otherwise(F.col("top_member")).alias("parent_conv_id"), "n_convs",
        F.when(lowest, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * (F.col("lowest_total") - F.col("first.total") + F.col("first.words"))).alias("saved_tokens"),
        "ending", F.when(first, F.col("first.parent")).alias("parent"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter. Turns are ordered by
    ``turn``, nulls first, ties by a digest of role and text, which are empty where null. ``conversations``
    has the ``conv_id`` of those that may lack turns. Rows without a ``conv_id`` are left out. Without
    conversations there is no node.

    Each distinct sequence of the first ``depth`` turns of a conversation is a node, from the root at depth 0.
    ``conv_id`` is the smallest conversation that begins so; with ``depth`` it names the node, and with
    ``parent_conv_id`` and ``depth - 1`` its parent. ``n_convs`` begin so, ``n_children`` nodes follow,
    ``n_leaves`` nodes of the subtree have none. ``saved_tokens`` are the words that need no second
    reading where conversations share the nodes of the subtree. ``ending`` is the smallest conversation that ends here.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("member"), F.lit(1).alias("spoken"), F.col("turn").alias("at"),
        F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ids = rows.select("member")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("member", F.lit(0).alias("spoken"), F.lit(None).alias("at"), F.lit(bytes(WIDTH)).alias("turn"),
                                  F.lit(0).cast("long").alias("words"))
    rows = running(roots.union(rows), "member", [F.col("spoken"), F.col("at").asc_nulls_first(), F.col("turn")], "words")
    rows = written(rows.select("member", F.col("place").alias("depth"), "turn", "words", "total"), "conversation-turns")

    # Equal conversations are one member. Their turns are digested in any order, each with its depth.
    digest = [F.bit_xor(F.xxhash64(F.lit(salt), "depth", "turn")).alias(f"digest_{salt}") for salt in (0, 1)]
    alike = ["size", "whole", "digest_0", "digest_1"]
    read = written(rows.groupBy("member").agg(F.count("*").alias("size"), F.max("total").alias("whole"), *digest), "conversations")
    distinct = written(read.groupBy(*alike).agg(F.min("member").alias("same_as"), F.count("*").alias("copies")), "distinct-conversations")
    ends = read.join(distinct, alike).select(F.col("member").alias("conv_id"), "same_as")
    rows = rows.join(distinct.select(F.col("same_as").alias("member"), "copies", "size", "whole"), "member")
    rows = rows.select(F.lit(bytes(WIDTH)).alias("container"), F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("long").alias("above"),
                       "member", "copies", "size", "whole", "depth", "turn", "words", "total")

    rows, bursts, kept = written(rows, "container-rows"), [], []
    while True:
        sizes = rows.groupBy("container").agg(F.count("*").alias("turns"), F.min("depth").alias("top"),
                                              F.count_distinct("member").alias("members"))
        sizes = written(sizes, "container-sizes")
        large = sizes.where((F.col("turns") > CONTAINER_TURNS) & (F.col("members") > 1))
        kept.append(rows.join(sizes.join(large, "container", "left_anti"), "container"))
        if large.isEmpty():
            break
        heads, rows = _burst(rows.join(large.select("container"), "container"))
        bursts.append(heads)
    rows = kept[0]
    for more in kept[1:]:
        rows = rows.union(more)
    few = rows.where("members > 1")
    shards = max(1, -(-few.count() // SHARD_TURNS))
    swept = few.groupBy(F.pmod(F.xxhash64("container"), F.lit(shards))).applyInPandas(_swept, NODES)
    nodes = written(swept.union(_unbranched(rows.where("members = 1"))), "prefix-nodes")
    for heads in reversed(bursts):
        nodes = nodes.union(written(_carried_up(heads, nodes), "prefix-nodes"))
    return PrefixTree(nodes.drop("parent"), written(ends, "conversation-ends"))


def _listed(batches):
    """Consecutive ids of each conversation in one text per batch."""
    for batch in batches:
        parts = batch.groupby("same_as", sort=False)["conv_id"]
        yield pd.DataFrame({"same_as": list(parts.groups), "least": parts.first().to_numpy(),
                            "ids": parts.agg(lambda ids: ",".join(map(str, ids))).to_numpy()})


def _digested(batches):
    current, digest = None, None
    for batch in batches:
        done = []
        for same_as, ids in zip(batch["same_as"], batch["ids"]):
            if same_as == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = same_as, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["ending", "ends_sha256"])
    if digest:
        yield pd.DataFrame({"ending": [current], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of equal conversations, by the smallest of them (``ending``).

    Ids are sorted and listed by many tasks; the one that digests a list reads it piece by piece.
    """
    listed = ends.orderBy("same_as", "conv_id").mapInPandas(_listed, "same_as long, least long, ids string")
    return (listed.repartition("same_as").sortWithinPartitions("same_as", "least")
            .mapInPandas(_digested, "ending long, ends_sha256 string"))


def digested_nodes(tree: PrefixTree) -> DataFrame:
    """Nodes with a digest of the conversations that end at each, that of an empty text where none does."""
    nodes = tree.nodes.join(end_digests(tree.ends), "ending", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
