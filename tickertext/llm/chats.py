"""Format reply trees as chat transcripts with a loss mask, in DataFrame operations only.

Every path from a first message to a last reply is one conversation. Paths are found by joining the
messages with themselves: each round doubles how far up a message has been followed.

The transcript marks every turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``. A control string
inside a role or text gets a backslash after its first character, and a backslash is doubled, so
``unescaped`` restores the original exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertext.session import written

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates in common use give a meaning.
CONTROL = (START, BETWEEN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    rest = "|".join(re.escape(control[1:]) for control in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={rest})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best paths: ``tree``, ``leaf``, ``place`` (from 0), ``role``, ``text``.

    ``messages`` has ``tree``, ``id``, ``parent`` (null for a first message), ``role``, ``text`` and
    ``score``; ids are unique within a tree. Of each tree, the ``branches`` paths with the highest mean
    score are kept, ties to the smaller leaf id. A message whose parent is missing starts a path; those
    on a cycle of replies are on none. Null scores count as 0. Messages with a null tree are one tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # joins match nulls inside a struct
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    above = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    leaves = nodes.join(nodes.select("tree", F.col("parent").alias("id")).distinct(), ["tree", "id"], "left_anti")
    # ``up`` is the next message to follow, ``path`` what has been passed, nearest last.
    steps = (nodes.join(above, ["tree", "parent"], "left")
             .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.array("id").alias("path"), "score"))
    steps = written(steps, "reply-paths")
    finished, left, before = steps.where("up is null"), steps.where("up is not null").count(), None
    steps = steps.where("up is not null")
    while left and left != before:
        # Only unfinished paths are followed further; what they meet may be finished or not.
        further = finished.union(steps).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next_up"), F.col("path").alias("earlier"),
            F.col("score").alias("earlier_score"))
        steps = written(steps.join(further, ["tree", "up"]).select(
            "tree", "id", F.col("next_up").alias("up"), F.concat("earlier", "path").alias("path"),
            (F.col("score") + F.col("earlier_score")).alias("score")), "reply-paths")
        finished, steps = finished.union(steps.where("up is null")), steps.where("up is not null")
        left, before = steps.count(), left
    paths = finished.join(leaves.select("tree", "id"), ["tree", "id"])
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.size("path")), "id")
    chosen = paths.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    places = chosen.select("tree", F.col("id").alias("leaf"), F.posexplode("path").alias("place", "id"))
    return places.join(messages.select("tree", "id", "role", "text"), ["tree", "id"]).drop("id").withColumn("tree", F.col("tree.tree"))


def formatted(turns: DataFrame) -> DataFrame:
    """One transcript per path: ``tree``, ``leaf``, ``transcript`` and ``loss_mask``.

    The mask is an array of ``start`` and ``end`` (code points of the transcript, end exclusive), one per
    assistant text, in order. Null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.withColumn("head", F.concat(F.lit(START), escaped(role), F.lit(BETWEEN))).withColumn("body", escaped(text))
    size = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head"))
    rows = rows.withColumn("end", F.when(role == "assistant", F.col("start") + F.char_length("body")))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), "start", "end")
    whole = rows.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t.end.isNotNull()), lambda t: F.struct(t.start.alias("start"), t.end.alias("end")))
    return whole.select("tree", "leaf", F.array_join("turns.turn", "").alias("transcript"), mask.alias("loss_mask"))


def turns_in(transcript: Column) -> Column:
    """Roles and texts read back from a transcript, as an array of ``role`` and ``text``."""
    parts = F.split(transcript, re.escape(END), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.substring_index(F.substr(part, F.lit(len(START) + 1)), BETWEEN, 1)).alias("role"),
        unescaped(F.substring_index(part, BETWEEN, -1)).alias("text")))


def masked_text(transcript: Column, loss_mask: Column) -> Column:
    """What a transcript's loss mask covers, restored and joined."""
    return F.array_join(F.transform(loss_mask, lambda m: unescaped(F.substr(transcript, m.start + 1, m.end - m.start))), "")


def conversation_messages(rows: DataFrame) -> DataFrame:
    """Turn plain conversations (``conv_id``, ``turn``, ``role``, ``text``) into messages, each a reply to the one before.

    Turns that repeat or are null stay apart, in the order of turn, role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return rows.select(F.col("conv_id").alias("tree"), place.alias("id"), F.when(place > 1, place - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what transcripts hold, taken from the transcripts and masks alone."""
    turns, covered = turns_in(F.col("transcript")), masked_text(F.col("transcript"), F.col("loss_mask"))
    rows = chats.select(F.col("tree").alias("conv_id"), "transcript", turns.alias("turns"), covered.alias("covered"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("covered").cast("long").alias("loss_chars"), F.sha2("covered", 256).alias("loss_sha256"),
        F.char_length("transcript").cast("long").alias("formatted_chars"))
