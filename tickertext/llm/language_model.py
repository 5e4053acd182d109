"""Probability of texts under a Katz backoff model of their words.

Runs of words (grams) are counted over all training texts. Small counts are discounted by Good-Turing, and what
that frees of a context goes to the words not seen after it, in proportion to their probability after the
next shorter context, so that the probabilities after every context sum to 1.

With P for a gram seen in training and B for the backoff weight of a context, the recursion for one word,
``log P(gram)`` if seen, else ``log B(context) + `` the same for the shorter gram, equals a sum over all
lengths: of ``log B`` for each context and ``log P(gram) - log B(context) - log P(shorter gram)`` for each seen
gram. The stored tables hold these terms by gram, so a text asks for one number per word and length.

Grams are known by 64-bit hashes. Those that make up a millionth of all words or more are at most a million,
and go to every task; all others are counted and looked up in parts of bounded size. Texts ask one share of the
parts after another, so that only that share's words lie on disk.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.llm.hashed_words import Lookup, hashed_words, mixed, text_blocks
from tickertext.session import scratch_path, written

# Counts up to this one are discounted.
DISCOUNTED = 5
COMMON_SHARE = 1e-6
# Words gathered before they are counted or sent on, and words per part of a table.
GATHERED = 1 << 20
PART_WORDS = 1 << 22
# Counting a gram takes several times the memory of looking one up.
COUNTED_WORDS = 1 << 19
# Texts are read this many times to be scored; each time takes as much less disk.
SHARES = 2
BEFORE, AFTER = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
CONTEXT = np.uint64(0xD1342543DE82EF95)


class LanguageModel(NamedTuple):
    """``levels[m]``: ``key``, ``count`` and ``weight`` of each gram of ``m + 1`` words; ends of texts are words."""

    levels: list[DataFrame]
    tokens: int
    words: int
    unknown: float  # log10 probability of a word not seen in training


@contextmanager
def _freed_shuffles(spark: SparkSession):
    """Let Spark delete the shuffle files of each query that ends within the block."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of a gram from those of its context and of the gram without its first word."""
    return mixed(context * CONTEXT + shorter)


def _texts(batches, order: int):
    """Ids of gathered texts, the text of every place, whether it is a word, and hashes of grams that end there by length.

    Each text begins with ``order`` - 1 starts, and at least one, and ends with one end.
    """
    starts, found, size = max(1, order - 1), [], 0

    def gathered():
        ids, places, sizes = (np.concatenate(part) for part in zip(*found))
        owner = np.repeat(np.arange(len(ids)), sizes)
        grams = [places]
        for _ in range(order - 1):
            longer = joined(np.roll(grams[-1], 1), grams[-1])
            grams.append(longer)
        return ids, owner, places != BEFORE, grams

    for batch in batches:
        for block in text_blocks(batch, "text"):
            words = hashed_words(block.column("text"))
            counts = np.diff(words.first)
            sizes = counts + starts + 1
            ends = np.cumsum(sizes)
            places = np.full(ends[-1], BEFORE, dtype=np.uint64)
            places[ends - 1] = AFTER
            places[np.arange(len(words.hashes)) + np.repeat(ends - sizes + starts - words.first[:-1], counts)] = words.hashes
            found.append((block.column("doc_id").to_numpy(zero_copy_only=False), places, sizes))
            size += len(places)
            if size >= GATHERED:
                yield gathered()
                found, size = [], 0
    if found:
        yield gathered()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _counted(batches):
    for _, _, spoken, grams in _texts(batches, 1):
        keys, counts = np.unique(grams[0][spoken], return_counts=True)
        yield pa.RecordBatch.from_pydict({"key": _signed(keys), "count": pa.array(counts.astype(np.int64))})


def _common(table: DataFrame, least: float, columns: list[str]) -> list[np.ndarray]:
    """Keys, in order, and other columns of the grams seen ``least`` times or more: at most a million."""
    rows = table.where(F.col("count") >= least).select("key", *columns).toPandas()
    rows = rows.assign(key=rows["key"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
    return [rows[name].to_numpy() for name in ("key", *columns)]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.min_scalar_type(parts))  # small numbers sort faster


def _dealt(keys: np.ndarray, parts: int):
    """Places of the keys of each part, in their order."""
    part = _part(keys, parts)
    order = np.argsort(part, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(places):
            yield int(part[places[0]]), places


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Places where another value begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _neighbours(shorter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """An order that brings together nearly all equal grams, and those with equal last words, which then take little space.

    Places are sorted as the last bits of the values, as sorting places by other values takes ten times as long.
    """
    place = len(keys).bit_length()
    half = (64 - place) // 2
    values = (shorter >> np.uint64(64 - half)) << np.uint64(64 - half) | (keys >> np.uint64(half + place)) << np.uint64(place)
    return (np.sort(values | np.arange(len(keys), dtype=np.uint64)) & np.uint64((1 << place) - 1)).astype(np.int64)


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``wanted``, places in ``known``, which is in order) of every value that is known."""
    entry = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    found = np.flatnonzero(known[entry] == wanted) if len(known) else np.zeros(0, dtype=np.int64)
    return found, entry[found]


def _joined_up(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=kind)


def _dealt_grams(length: int, parts: int, common):
    """Grams by the part that has the gram without its first word, or by their own hash where every task knows that one."""
    def deal(batches):
        lookup = Lookup(common.value[0])
        for _, _, spoken, grams in _texts(batches, length):
            at = np.flatnonzero(spoken)
            at = at[_neighbours(grams[length - 2][at], grams[length - 1][at])]
            first = _firsts(grams[length - 1][at])
            counts, at = np.diff(first, append=len(at)), at[first]
            keys, contexts, shorter = grams[length - 1][at], grams[length - 2][at - 1], grams[length - 2][at]
            home, known = shorter.copy(), lookup.find(shorter)[0]
            home[known] = keys[known]
            dealt = list(_dealt(home, parts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part for part, _ in dealt], pa.int64()),
                **{name: pa.array([values[places].tobytes() for _, places in dealt], pa.binary())
                   for name, values in (("contexts", contexts), ("shorter", shorter), ("counts", counts.astype(np.int32)))}})
    return deal


def _totals(common):
    """Distinct grams of one part with their counts and the probability of the gram without its first word."""
    def total(grams: pa.Table, table: pa.Table) -> pa.Table:
        contexts, shorter = (_joined_up(grams, name, np.uint64) for name in ("contexts", "shorter"))
        keys, counts = joined(contexts, shorter), _joined_up(grams, "counts", np.int32)
        order = np.argsort(keys)
        keys = keys[order]
        first = _firsts(keys)
        counts = np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, dtype=np.int64)
        keys, contexts, shorter = keys[first], contexts[order[first]], shorter[order[first]]
        log_p = np.zeros(len(keys))
        rare = _joined_up(table, "keys", np.uint64)
        by_key = np.argsort(rare)
        for known, values in (common.value, (rare[by_key], _joined_up(table, "weights", np.float64)[by_key])):
            found, entry = _found(known, shorter)
            log_p[found] = values[entry]
        order = np.argsort(contexts)
        return pa.table({"key": _signed(keys[order]), "context": _signed(contexts[order]), "count": counts[order], "shorter_log_p": log_p[order]})
    return total


def _gram_counts(texts: DataFrame, length: int, level: DataFrame, parts: int, least: float) -> DataFrame:
    """Count grams of two words or more; ``level`` has those of one word less."""
    common = texts.sparkSession.sparkContext.broadcast(_common(level, least, ["log_p"]))
    rare = level.where(F.col("count") < least).select("key", "count", F.col("log_p").alias("weight"))
    grams = texts.mapInArrow(_dealt_grams(length, parts, common), "part long, contexts binary, shorter binary, counts binary")
    return grams.groupBy("part").cogroup(rare.mapInArrow(_packed_table(length - 2, parts), PACKED).groupBy("part")).applyInArrow(
        _totals(common), "key long, context long, count long, shorter_log_p double")


def _discounts(counts: DataFrame) -> list[float]:
    """What remains of counts 1 to ``DISCOUNTED``: by Good-Turing, or where it gives no share, one half less than the count."""
    n = {row["count"]: row["n"] for row in counts.where(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count("*").alias("n")).collect()}
    above = (DISCOUNTED + 1) * n.get(DISCOUNTED + 1, 0) / n.get(1, np.inf)
    out = []
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n.get(r + 1, 0) / (r * n[r]) - above) / (1 - above) if n.get(r) and above != 1 else 0.0
        out.append(share * r if 0 < share < 1 else r - 0.5)
    return out


def _kept(discounts: list[float]):
    return F.coalesce(F.try_element_at(F.array(*map(F.lit, discounts)), F.least(F.col("count"), F.lit(DISCOUNTED + 1)).cast("int")), F.col("count"))


def _matched(rows: DataFrame, table: DataFrame, key: str, size: str, least: float) -> DataFrame:
    """Join each row to the one of ``table`` with its key; the keys with the largest sizes are sent to every task."""
    common = F.broadcast(table.where(F.col(size) >= least))
    rare = rows.join(common.select(key), key, "left_anti").join(table.where(F.col(size) < least), key)
    return rows.join(common, key).unionByName(rare)


def fit_language_model(texts: DataFrame, order: int = 3) -> LanguageModel:
    """Learn from all rows of ``texts`` (``doc_id``, ``text``) how likely a word is after ``order`` - 1 others.

    Words are runs without ASCII white space, A-Z in lower case. Every text, null and empty ones too, is
    followed by an end. A context whose words were all seen too often to be discounted counts one unseen word more.
    Without texts, every word is unknown.
    """
    texts, spark = texts.select("doc_id", "text"), texts.sparkSession
    with _freed_shuffles(spark):
        counts = texts.mapInArrow(_counted, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
        counts = written(counts, "word-counts")
        tokens, words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        kept = _kept(_discounts(counts))
        share = counts.agg(F.sum(kept)).first()[0] or 0.0
        total = tokens + (share == tokens)
        unknown = float(np.log10(1 - share / total))
        log_p = F.log10(kept / total)
        level, levels, least = counts.select("key", "count", log_p.alias("log_p"), log_p.alias("weight")), [], max(1.0, COMMON_SHARE * tokens)
        parts = max(1, -(-tokens // COUNTED_WORDS))
        for length in range(2, order + 1):
            path = scratch_path(spark, "gram-counts")
            _gram_counts(texts, length, level, parts, least).write.parquet(path)
            grams = spark.read.parquet(path)
            grams = grams.withColumn("kept", _kept(_discounts(grams)))
            contexts = grams.groupBy("context").agg(F.sum("count").alias("seen"), F.sum("kept").alias("share"),
                                                    F.sum(F.pow(F.lit(10.0), "shorter_log_p")).alias("covered"))
            contexts = contexts.withColumn("total", F.col("seen") + (F.col("share") == F.col("seen")).cast("int"))
            backoff = F.log10((1 - F.col("share") / F.col("total")) / (1 - F.col("covered")))
            contexts = written(contexts.select("context", "seen", "total", backoff.alias("backoff")), "contexts")
            grams = _matched(grams, contexts, "context", "seen", least).withColumn("log_p", F.log10(F.col("kept") / F.col("total")))
            grams = grams.withColumn("weight", F.col("log_p") - F.col("backoff") - F.col("shorter_log_p"))
            # Only longer grams need the probability itself.
            longer = written(grams.select("key", "count", "weight", *["log_p"] * (length < order)), "grams")
            # Starts of texts are contexts without being words themselves.
            both = level.join(contexts.withColumnRenamed("context", "key"), "key", "full")
            weight = F.coalesce("weight", F.lit(0.0)) + F.coalesce("backoff", F.lit(0.0))
            levels.append(written(both.select("key", F.coalesce("count", F.lit(0)).alias("count"), weight.alias("weight")), "gram-weights"))
            level = longer
            _remove(spark, path)
    return LanguageModel([*levels, level.select("key", "count", "weight")], tokens, words, unknown)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written and needs no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


PACKED = "part long, level long, keys binary, counts binary, weights binary"


def _packed_table(level: int, parts: int):
    """Entries of a level by part, many in one row."""
    def pack(batches):
        found, size = [], 0
        def rows():
            keys, counts, weights = (np.concatenate(column) for column in zip(*found))
            dealt = list(_dealt(keys.view(np.uint64), parts))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part for part, _ in dealt], pa.int64()), "level": pa.array([level] * len(dealt), pa.int64()),
                **{name: pa.array([values[at].tobytes() for _, at in dealt], pa.binary())
                   for name, values in (("keys", keys), ("counts", counts), ("weights", weights))}})
        for batch in batches:
            found.append([batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "count", "weight")])
            size += len(batch)
            if size >= GATHERED // 4:
                yield rows()
                found, size = [], 0
        if size:
            yield rows()
    return pack


def _sums(owner: np.ndarray, n: int, counts: np.ndarray, weights: np.ndarray, level: int) -> np.ndarray:
    """Known words, additions to the score by single words and to the score, for each of ``n`` texts."""
    known = counts > 0 if level == 0 else np.zeros(len(counts), dtype=bool)
    alone = np.log10(2 * counts + 1) * known
    return np.stack([np.bincount(owner, values, n) for values in (known, alone, weights)])


SUMS = "doc_id long, n_tokens long, n_known double, base double, score double"
ANSWERED = "part long, texts binary, sums binary"
ASKED = "part long, level long, texts binary, sizes binary, keys binary, sums binary"


def _asked(order: int, parts: int, common, share: int):
    """What texts ask of each part in a share of the tables, and what the common grams of that share already give."""
    def ask(batches):
        tables = [(Lookup(keys), *values) for keys, *values in common.value]
        for number, (ids, owner, spoken, grams) in enumerate(_texts(batches, order)):
            begins = np.concatenate([~spoken[:-1] & spoken[1:], [False]])  # the last start is a context
            total, rows = np.zeros((3, len(ids))), []
            for level, (lookup, counts, weights) in enumerate(tables):
                at = np.flatnonzero(spoken | begins if level < order - 1 else spoken)
                at = at[_part(grams[level][at], parts) % SHARES == share]
                keys, texts = grams[level][at], owner[at]
                found, entry = lookup.find(keys)
                total += _sums(texts[found], len(ids), counts[entry], weights[entry], level)
                rest = np.ones(len(at), dtype=bool)
                rest[found] = False
                keys, texts = keys[rest], texts[rest]
                for part, places in _dealt(keys, parts):
                    # Places keep the order of texts, so each text's share is one run.
                    own, sizes = np.unique(texts[places], return_counts=True)
                    rows.append((part, level, ids[own].tobytes(), sizes.astype(np.int32).tobytes(), keys[places].tobytes(), None))
            n_tokens = np.bincount(owner[spoken], minlength=len(ids)) * float(share == 0)
            rows.append((number % parts, -1, ids.tobytes(), None, None, np.concatenate([n_tokens[None], total]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 4)],
                [column.split()[0] for column in ASKED.split(", ")])
    return ask


def _added(texts: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct texts and what they have in all."""
    own, place = np.unique(np.concatenate(texts), return_inverse=True)
    return own, np.stack([np.bincount(place, values, len(own)) for values in np.concatenate(sums, axis=1)])


def _answers(asked: pa.Table, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sums for all texts that ask one part of the tables."""
    texts, sums = [np.zeros(0, dtype=np.int64)], [np.zeros((4, 0))]
    for level in np.unique(asked.column("level").to_numpy()):
        at_level = lambda rows: rows.filter(pa.array(rows.column("level").to_numpy() == level))
        rows = at_level(asked)
        if level < 0:
            for ids, values in zip(rows.column("texts").to_pylist(), rows.column("sums").to_pylist()):
                texts.append(np.frombuffer(ids, dtype=np.int64))
                sums.append(np.frombuffer(values).reshape(4, -1))
            continue
        there = at_level(table)
        keys = _joined_up(there, "keys", np.uint64)
        order = np.argsort(keys)
        keys, counts, weights = keys[order], _joined_up(there, "counts", np.int64)[order], _joined_up(there, "weights", np.float64)[order]
        for ids, sizes, wanted in zip(*(rows.column(name).to_pylist() for name in ("texts", "sizes", "keys"))):
            ids, sizes, wanted = np.frombuffer(ids, dtype=np.int64), np.frombuffer(sizes, dtype=np.int32), np.frombuffer(wanted, dtype=np.uint64)
            found, entry = _found(keys, wanted)
            texts.append(ids)
            values = _sums(np.repeat(np.arange(len(ids)), sizes)[found], len(ids), counts[entry], weights[entry], int(level))
            sums.append(np.concatenate([np.zeros((1, len(ids))), values]))
    return _added(texts, sums)


def _answered(parts: int):
    """Sums from one part of the tables, many texts in one row: a text asks most parts."""
    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        texts, sums = _answers(asked, table)
        dealt = list(_dealt(mixed(texts.view(np.uint64)), parts))
        return pa.table({"part": pa.array([part for part, _ in dealt], pa.int64()),
                         "texts": pa.array([texts[at].tobytes() for _, at in dealt], pa.binary()),
                         "sums": pa.array([sums[:, at].tobytes() for _, at in dealt], pa.binary())})
    return answer


def _text_sums(answered: pa.Table) -> pa.Table:
    texts = [np.frombuffer(ids, dtype=np.int64) for ids in answered.column("texts").to_pylist()]
    own, (n_tokens, n_known, base, score) = _added(texts, [np.frombuffer(sums).reshape(4, -1) for sums in answered.column("sums").to_pylist()])
    return pa.table({"doc_id": own, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known, "base": base, "score": score})


def scored(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Each text's ``n_tokens``, ``n_known`` (words seen in training), ``base_score`` and ``score``, by ``doc_id``.

    ``score`` is the log10 probability of the whole text and its end under the model, ``base_score`` that
    of its single words with half a count added to each. Null texts are empty. Ids are whole numbers; texts that
    share one are summed, and rows without an id are left out.
    """
    spark, order = texts.sparkSession, len(model.levels)
    parts, least = max(1, -(-model.tokens // PART_WORDS)), max(1.0, COMMON_SHARE * model.tokens)
    # A word not found has the probability of an unknown one; those found make up for the difference.
    shift = lambda level: F.col("weight") - F.when(F.col("count") > 0, model.unknown if level == 0 else 0.0).otherwise(0.0)
    levels = [table.select("key", "count", shift(level).alias("weight")) for level, table in enumerate(model.levels)]
    common = spark.sparkContext.broadcast([_common(table, least, ["count", "weight"]) for table in levels])
    texts, found = texts.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    with _freed_shuffles(spark):
        for share in range(min(SHARES, parts)):
            packed = None
            for level, table in enumerate(levels):
                rows = table.where((F.col("count") < least) & (F.shiftrightunsigned("key", 20) % parts % SHARES == share))
                rows = rows.mapInArrow(_packed_table(level, parts), PACKED)
                packed = rows if packed is None else packed.union(rows)
            asked = texts.mapInArrow(_asked(order, parts, common, share), ASKED)
            answered = asked.groupBy("part").cogroup(packed.groupBy("part")).applyInArrow(_answered(parts), ANSWERED)
            sums = written(answered.groupBy("part").applyInArrow(_text_sums, SUMS), "text-sums")
            found = sums if found is None else found.union(sums)
    sums = found.groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base", "score")])
    single = float(np.log10(0.5 / (model.tokens + 0.5 * (model.words + 1))))
    return sums.select("doc_id", "n_tokens", F.round("n_known").cast("long").alias("n_known"),
                       (F.col("base") + F.col("n_tokens") * single).alias("base_score"),
                       (F.col("score") + F.col("n_tokens") * model.unknown).alias("score"))
