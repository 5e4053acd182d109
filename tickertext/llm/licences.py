"""Find licence notices by matching word pairs to templates along diagonals.

Every pair of consecutive words is joined to the places of the same pair in the templates. Matches of
one copy of a template lie on one diagonal, text place minus template place; words put in or left out
shift the rest to a neighbouring one. A diagonal with more matches than its neighbours is therefore a
possible copy: each word pair of the template is taken from the nearest diagonal that has it, and the copy
counts if these pairs hold enough of the template's words. Where variants of a notice match the same
words, the one that explains most of them stands.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.llm.hashed_words import LETTERS, Lookup, hashed_words, runs, text_blocks
from tickertext.session import written

# Short phrases, found wherever their words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Sentences by which licences are granted, found even if a few words differ.
SENTENCES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "0bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the apache license version 1 1": "apache-1.1",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "made available under the terms of the eclipse public license": "epl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license": "agpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# Conditions of Creative Commons licences, as one word and as two, and the licences that combine them.
CONDITIONS = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"), "nd": ("noderivatives", "no derivatives")}
COMBINED = ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))


def _creative_commons() -> dict[str, str]:
    """Notices of each licence, in words and in short."""
    found = {}
    for conditions in COMBINED:
        label = "-".join(["cc-by", *conditions])
        for spelling in (0, 1):
            found[" ".join(["licensed under a creative commons attribution", *[CONDITIONS[c][spelling] for c in conditions]])] = label
        if conditions:
            found[" ".join(["cc by", *conditions])] = label
    return found


NOTICES = {**SENTENCES, **_creative_commons()}
GRAM_WORDS = 2
MAX_SHIFT = 3
MIN_SHARE = 0.75


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word pairs, the first word of each text, and which pairs lie within one text."""
    words = hashed_words(texts, LETTERS)
    grams = runs(words.hashes, GRAM_WORDS)
    inside = np.ones(len(grams) + 1, dtype=bool)
    last = words.first[1:] - 1
    inside[last[last >= 0]] = False  # texts without words before the first word have no last one
    return grams, words.first, inside[:-1]


def _matching_grams(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document: its number of words, and the places and hashes of pairs that a template holds."""
    def search(batches):
        lookup = Lookup(wanted)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                grams, first, inside = _grams(block.column("text"))
                at, key = lookup.find(grams)
                at, key = at[inside[at]], key[inside[at]]
                begins = np.searchsorted(at, first)
                places = at - np.repeat(first[:-1], np.diff(begins))
                ends = pa.array(begins, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, pa.array(places)),
                     pa.ListArray.from_arrays(ends, pa.array(lookup.keys[key].view(np.int64)))],
                    names=["doc_id", "n_words", "places", "grams"])
    rows = docs.mapInArrow(search, "doc_id long, n_words long, places array<long>, grams array<long>")
    # Numbered once and written, so that rows that repeat an id stay apart.
    return written(rows.withColumn("row", F.monotonically_increasing_id()), "licence-words")


def licence_notices(docs: DataFrame, phrases: Mapping[str, str] | None = None, notices: Mapping[str, str] | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``notices``, an array of findings by start.

    A finding has ``start`` and ``end`` (words from 0, end exclusive), ``label``, ``share`` (of the
    template's words) and ``phrase`` (whether the template is a short phrase, which must be
    complete). Phrases are found wherever they stand, also within the notice of another licence; of
    notices that overlap, only the one with most words matched is kept. Templates are lower-case words of two
    or more, mapped to labels. Case of A-Z and everything but letters and digits is ignored. Null and
    empty texts have no words or findings; every row gives one row, repeated or not, and an empty table none;
    other columns are ignored.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    texts = [*phrases, *notices]
    grams, first, inside = _grams(pa.array(texts, pa.string()))
    rows = [(int(grams[at].view(np.int64)), number, int(at - first[number])) for number in range(len(texts))
            for at in range(first[number], min(first[number + 1], len(grams))) if inside[at]]
    spark = docs.sparkSession
    positions = spark.createDataFrame(rows, "gram long, template int, position long")
    labels = spark.createDataFrame(
        [(number, label, number < len(phrases), int(first[number + 1] - first[number]))
         for number, label in enumerate([*phrases.values(), *notices.values()])],
        "template int, label string, phrase boolean, words long")
    known = F.broadcast(positions.join(labels, "template"))  # a row per word of the templates
    rows = _matching_grams(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")),
                           np.unique(grams[inside]))
    votes = (rows.select("row", F.explode(F.arrays_zip("places", "grams")).alias("at"))
             .select("row", F.col("at.places").alias("place"), F.col("at.grams").alias("gram")).join(known, "gram"))
    template = ["row", "template", "label", "phrase", "words"]
    diagonals = (votes.groupBy(*template, (F.col("place") - F.col("position")).alias("diagonal"))
                 .agg(F.collect_list("position").alias("positions")))  # no more than the template has
    complete = diagonals.where(F.col("phrase") & (F.size("positions") == F.col("words") - GRAM_WORDS + 1)).select(
        "row", F.col("diagonal").alias("start"), (F.col("diagonal") + F.col("words")).alias("end"), "label", F.lit(1.0).alias("share"), "phrase")
    finding = F.struct("start", "end", "label", "share", "phrase")
    found = complete.union(_best(_copies(diagonals.where(~F.col("phrase")))).select(complete.columns))
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("notices"))
    none = F.array().cast(found.schema["notices"].dataType)
    return rows.join(found, "row", "left").select("doc_id", "n_words", F.coalesce("notices", none).alias("notices"))


def _copies(diagonals: DataFrame) -> DataFrame:
    """Copies of templates: the words matched on a diagonal that is complete or has the most matches around, and on its neighbours."""
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    strength = F.struct(F.size("positions"), -F.col("diagonal"))
    around = diagonals.withColumn("strongest", F.max(strength).over(near)).withColumn(
        "around", F.collect_list(F.struct("diagonal", "positions")).over(near)).where(
        (F.col("strongest") == strength) | (F.size("positions") == F.col("words") - GRAM_WORDS + 1))
    # By template position, the nearest diagonal first.
    pairs = F.sort_array(F.flatten(F.transform("around", lambda d: F.transform(d.positions, lambda p: F.struct(
        p.alias("position"), F.abs(d.diagonal - F.col("diagonal")).alias("shift"), (d.diagonal + p).alias("place"))))))
    nearest = F.filter("pairs", lambda pair, i: (i == 0) | (F.get("pairs", i - 1).position != pair.position))
    matched = F.size(F.array_distinct(F.flatten(F.transform("nearest", lambda pair: F.array(pair.position, pair.position + 1)))))
    places = F.transform("nearest", lambda pair: pair.place)
    return (around.withColumn("pairs", pairs).withColumn("nearest", nearest)
            .select("row", "template", "label", "phrase", F.array_min(places).alias("start"), (F.array_max(places) + GRAM_WORDS).alias("end"),
                    matched.alias("matched"), (matched / F.col("words")).alias("share")).where(F.col("share") >= MIN_SHARE))


def _best(copies: DataFrame) -> DataFrame:
    """Copies that no overlapping copy surpasses in words matched, then in their share of the template."""
    rank = F.struct("matched", "share", -F.col("start"), -F.col("template"))
    # Copies are short, so those that overlap one start or end near its start.
    cell = F.explode(F.sequence(F.floor(F.col("start") / 64), F.floor((F.col("end") - 1) / 64)))
    cells = copies.withColumn("rank", rank).withColumn("cell", cell)
    together = cells.groupBy("row", "cell").agg(F.collect_list(F.struct(*copies.columns, "rank")).alias("copies"))
    beaten = lambda x: F.exists("copies", lambda y: (y.start < x.end) & (x.start < y.end) & (y.rank > x.rank))
    judged = together.select("row", F.explode(F.transform("copies", lambda x: F.struct(x.alias("copy"), beaten(x).alias("beaten")))).alias("judged"))
    return judged.groupBy("judged.copy").agg(F.max("judged.beaten").alias("beaten")).where(~F.col("beaten")).select("copy.*")
