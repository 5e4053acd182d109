"""Mix text sources to target weights by cutting each source at an exact number of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertext.llm.tables import restored, set_aside
from tickertext.session import written

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of the random keys, per source, over which words are summed before any sorting: 2**12.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] | Mapping[str, float], share: float,
                   max_passes: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. ``share`` times all words is dealt out by weight; no source gives
    more than ``max_passes`` times its own words, and what it cannot give goes to the others by weight.
    A sequence of weights repeats over the sources in code-point order, null last; a mapping names
    them, and sources that it lacks weigh nothing.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    else:
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_passes)))
    # Sources fill up in the order of most / weight; the level at which the budget runs out is the
    # largest of the levels that assume all earlier ones full.
    filling = Window.orderBy(F.asc_nulls_last(F.try_divide("most", "weight")), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", F.try_divide(budget - full, open_weight))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return rows.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the key and words at which one more, partial pass ends."""
    goal = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    plan = (targets.withColumn("passes", passes).withColumn("rest", goal - F.col("passes") * F.col("source_size"))
            .select(F.struct("source").alias("of"), "source_size", "target", "passes", "rest"))
    part = F.shiftright("key", 64 - RANGE_BITS)
    keyed = sized.select(F.struct("source").alias("of"), part.alias("part"), "key", "size")
    sums = keyed.groupBy("of", "part").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("part")))
    ends = (sums.join(plan.select("of", "rest"), "of").where("rest > 0 and upto >= rest and upto - words < rest")
            .select("of", "part", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    # Only the range of keys in which a source's budget ends is sorted.
    units = keyed.join(ends, ["of", "part"]).groupBy("of", "left", "key").agg(F.sum("size").alias("unit"))
    units = units.withColumn("upto", F.sum("unit").over(Window.partitionBy("of").orderBy("key")))
    cut = (units.where("upto >= left and upto - unit < left")
           .select("of", F.col("key").alias("cut_key"), "unit", (F.col("left") - F.col("upto") + F.col("unit")).alias("cut_words")))
    return plan.drop("rest").join(cut, "of", "left")


def mixed_sizes(docs: DataFrame, weights: Sequence[float] | Mapping[str, float], share: float = 1.0,
                max_passes: float = 2.0, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``passes`` and ``taken`` to each document.

    Documents of a source stand in a random order that depends on their ids and ``seed`` alone. The mix
    takes the source in that order, as many times over as its target asks, and stops at the exact
    word, inside a document if need be. ``taken`` counts the words it takes from the document, repeats
    included; ``passes`` those it takes whole. A null text has no words; a null source is a source;
    rows that repeat an id share the cut in proportion. Columns named like a result are replaced. An
    empty table gives an empty one.

    Words are summed over ranges of the random keys first, so no source is ever sorted as a whole.
    """
    inner = set_aside(docs)
    name = {c: f"input_{i}" for i, c in enumerate(docs.columns)}
    key = F.xxhash64(F.lit(seed), F.col(name[id_column]))
    inner = (inner.withColumn("source", F.col(name[source_column])).withColumn("key", key)
             .withColumn("size", word_count(F.col(name[text_column]))))
    sized = written(inner.select("source", "key", "size"), "document-sizes")
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                                     max_passes), "source-targets")
    # One row per source: small enough for Spark to send to every task, which it checks by size.
    cuts = written(_cuts(sized, targets), "source-cuts")
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("size") / F.greatest("unit", F.lit(1))))
            .otherwise(0).cast("long"))
    out = (inner.withColumn("of", F.struct("source")).join(cuts, "of")
           .withColumn("taken", F.col("passes") * F.col("size") + last))
    return restored(out, docs, ["size", "source_size", "target", "passes", "taken"])


def mixed_texts(docs: DataFrame, weights: Sequence[float] | Mapping[str, float], text_column: str = "text",
                **options) -> DataFrame:
    """The mix itself: a row per pass over a document, numbered by ``pass`` from 1.

    Options are those of ``mixed_sizes``, whose columns come along. Documents without a taken word are
    left out, and the text in which a source's budget ends is cut after its last taken word.
    """
    sized = mixed_sizes(docs, weights, text_column=text_column, **options)
    part = F.col("taken") - F.col("passes") * F.col("size")
    rows = (sized.where("taken > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes") + F.when(part > 0, 1).otherwise(0)))))
    text = F.col(text_column)
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    start = F.array_join(F.slice(pieces, 1, (part + leading).cast("int")), "")
    cut = (F.col("pass") > F.col("passes")) & (part < F.col("size"))
    return rows.withColumn(text_column, F.when(cut, start).otherwise(text))
