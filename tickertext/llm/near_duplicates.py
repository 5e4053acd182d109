"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document's set of hashed five-word shingles is reduced to its k smallest values. Inverted
lists of these values yield candidate pairs, the sketch of the pair's union estimates its
similarity, and the full sets confirm it. Confirmed pairs are joined to groups.

Long lists stay linear in their members:

* Documents with equal sets are one document from the start.
* Similar documents must share at least ``shared_at_least`` sketch values, so each sketch is listed
  only under its rarest values, one more than it may lack. A passage that many documents quote
  fills lists only with documents that consist mostly of it.
* Up to ``SHORT_LIST`` members, all pairs of a list are candidates. In longer lists, every member is
  paired with ``PIVOTS`` members whose shingles are the most common ones: such a document is closest to
  the text that the others vary, so variants of one text meet in it.
* What pivots leave apart is compared as well: members of a long list that are of similar size but
  still in different groups meet in blocks of bounded size, first sketch against sketch, then those with a
  likely partner set against set. Pairs live only within such a task: what moves between tasks is a row per document
  and block. Lists whose members have all found each other, and lists with the same members as another, need no such pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.llm.components import connected_components
from tickertext.llm.hashed_words import hashed_words, mixed, ranges, runs, text_blocks
from tickertext.session import written

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
SHORT_LIST = 32
PIVOTS = 4
BLOCK_SHINGLES = 400_000
# Sizes of two fixed tables sent to every task: approximate frequencies, and documents to confirm.
FREQUENCY_BITS = 18
WANTED_BITS = 22


def shared_at_least(similarity: float, size: int = SKETCH_SIZE) -> int:
    """Sketch values that two similar documents share but for a chance below one in a billion."""
    return math.floor(size * similarity - 6 * math.sqrt(size * similarity * (1 - similarity)))


def _shingle_sets(batch: pa.RecordBatch):
    """Yield (row id, sorted distinct shingles) of each row of a two-column batch.

    Shingles have 63 bits, so that they have the same order as signed and as unsigned numbers.
    """
    for block in text_blocks(batch, batch.schema.names[1]):
        words = hashed_words(block.column(1))
        shingles = runs(words.hashes, SHINGLE_WORDS) >> np.uint64(1)
        for i, row in enumerate(block.column(0).to_pylist()):
            begin, end = words.first[i], words.first[i + 1]
            if end - begin >= SHINGLE_WORDS:
                yield row, np.unique(shingles[begin:end - SHINGLE_WORDS + 1])
            elif end > begin:
                yield row, runs(words.hashes[begin:end], int(end - begin)) >> np.uint64(1)
            else:
                yield row, shingles[:0]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([*arrays, np.zeros(0, dtype=np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def shingle_sketches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit key of the whole set, and the sketch."""
    def sketch(batches):
        for batch in batches:
            ids, sizes, sums, folds, smallest = [], [], [], [], []
            for row, values in _shingle_sets(batch):
                ids.append(row)
                sizes.append(len(values))
                sums.append(mixed(values).sum(dtype=np.uint64))
                folds.append(np.bitwise_xor.reduce(values) if len(values) else np.uint64(0))
                smallest.append(values[:SKETCH_SIZE].copy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                 pa.array(np.array(folds, dtype=np.uint64).view(np.int64)), _lists(smallest)],
                names=["doc_id", "n_shingles", "set_sum", "set_fold", "sketch"])
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_sum long, set_fold long, sketch array<long>")


def _frequencies(sketches: DataFrame) -> np.ndarray:
    """How often sketch values fall into each of 2**FREQUENCY_BITS slots."""
    def count(batches):
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().view(np.uint64)
            total += np.bincount((values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FREQUENCY_BITS))
                                 .astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])
    rows = (sketches.select("sketch").mapInArrow(count, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    table[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return table


def _listed(sketches: DataFrame, similarity: float) -> DataFrame:
    """Each document under the rarest values of its sketch, with how common its values are."""
    frequency, bound = _frequencies(sketches), shared_at_least(similarity)

    def rows(batches):
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, len(whole), 2000)):
            column = batch.column(1)
            values = column.flatten().to_numpy().view(np.uint64)
            sizes = np.diff(column.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            common = frequency[(values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
            centre = np.bincount(row, np.log1p(common), len(sizes)) / np.maximum(sizes, 1)
            order = np.lexsort((values, common, row))
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            lacking = sizes - np.minimum(np.ceil(sizes * similarity - 1e-9).astype(np.int64), bound)
            keep = place <= lacking[row]
            ids = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[order][keep].view(np.int64)), pa.array(ids[row[keep]]), pa.array(centre[row[keep]])],
                names=["value", "doc_id", "centre"])
    return sketches.select("doc_id", "sketch").mapInArrow(rows, "value long, doc_id long, centre double")


def _shared_lists(listed: DataFrame) -> DataFrame:
    """The lists with more than one member, and their number of members."""
    lists = listed.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    return written(listed.join(lists, "value"), "shared-shingles")


def _candidates(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a < b): all pairs of short lists, each member and the pivots of long ones."""
    short = (shared.where(F.col("members") <= SHORT_LIST).groupBy("value")
             .agg(F.sort_array(F.collect_set("doc_id")).alias("ids")).select("ids").distinct()
             .select("ids", F.explode("ids").alias("a"))
             .select("a", F.explode(F.expr("filter(ids, x -> x > a)")).alias("b")))
    long = shared.where(F.col("members") > SHORT_LIST)
    pivots = (long.groupBy("value", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS)).alias("slot"))
              .agg(F.max_by("doc_id", F.struct("centre", "doc_id")).alias("pivot"))
              .groupBy("value").agg(F.collect_set("pivot").alias("pivots")))
    # A document stands in few lists, so its pivots are gathered before they are spread over rows.
    spread = (long.select("value", "doc_id").join(pivots, "value").groupBy("doc_id")
              .agg(F.array_distinct(F.flatten(F.collect_list("pivots"))).alias("pivots"))
              .select("doc_id", F.explode("pivots").alias("pivot")).where("doc_id <> pivot")
              .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")))
    return short.union(spread).distinct()


def _estimated(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose union sketch does not rule the similarity out, by five standard errors."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                     F.col("sketch").alias(f"sketch_{c}"))
    both = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")))
    union = both.withColumn("joint", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE))
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), "joint"))
    error = math.sqrt(similarity * (1 - similarity))
    return (union.where(common >= similarity * F.size("joint") - 5 * error * F.sqrt(F.size("joint")))
            .select("a", "b", "n_a", "n_b"))


def _ranked(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of values as rows of their ranks, filled up with -1, and the length of each."""
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.arange(sizes.max(initial=0)) < sizes[:, None]
    ranks = np.full(filled.shape, -1)
    ranks[filled] = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)[1]
    return ranks, sizes


def _similar_sketches(sketches: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, apart: np.ndarray, similarity: float):
    """Places (i, j) of rows marked in ``apart`` whose union sketch does not rule the similarity out.

    Rows that also share one of their ``earlier`` lists are left to that list.
    """
    needed = np.minimum(np.ceil(similarity * sizes - 1e-9), shared_at_least(similarity))
    # The last slot stands for -1 and is never held.
    held, met = (np.zeros(ranks.max(initial=0) + 2, dtype=np.uint8) for ranks in (sketches, earlier))
    left, right = [], []
    for i in np.flatnonzero(apart.any(axis=1)):
        others = np.flatnonzero(apart[i])
        own = earlier[i][earlier[i] >= 0]
        met[own] = 1
        others = others[~met[earlier[others]].any(axis=1)]
        met[own] = 0
        held[sketches[i, :sizes[i]]] = 1
        others = others[held[sketches[others]].sum(axis=1) >= np.maximum(needed[i], needed[others])]
        held[sketches[i, :sizes[i]]] = 0
        left.append(np.full(len(others), i))
        right.append(others)
    left, right = (np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (left, right))
    error = math.sqrt(similarity * (1 - similarity))
    for at in range(0, len(left), 4096):
        i, j = left[at:at + 4096], right[at:at + 4096]
        both = np.sort(np.concatenate([sketches[i], sketches[j]], axis=1), axis=1)
        real = both >= 0
        again = np.zeros_like(real)
        again[:, 1:] = real[:, 1:] & (both[:, 1:] == both[:, :-1])
        place = np.cumsum(real & ~again, axis=1)
        joint = np.minimum(place[:, -1], SKETCH_SIZE)
        common = (again & (place <= SKETCH_SIZE)).sum(axis=1)
        likely = common >= similarity * joint - 5 * error * np.sqrt(joint)
        # Sketches that are not full hold the whole sets, whose similarity is then known.
        whole = (sizes[i] < SKETCH_SIZE) & (sizes[j] < SKETCH_SIZE)
        likely = np.where(whole, again.sum(axis=1) >= similarity * place[:, -1] - 1e-9, likely)
        yield i[likely], j[likely], (common / np.maximum(joint, 1))[likely]


def _joining(left: np.ndarray, right: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Places of the pairs that join all groups which the pairs connect, the most similar pairs first."""
    leader, kept = list(range(int(max(left.max(initial=-1), right.max(initial=-1))) + 1)), []

    def top(group: int) -> int:
        while leader[group] != group:
            leader[group] = group = leader[leader[group]]
        return group

    for at in np.argsort(-shares, kind="stable").tolist():
        a, b = top(int(left[at])), top(int(right[at]))
        if a != b:
            leader[a] = b
            kept.append(at)
    return np.array(kept, dtype=np.int64)


def _left_apart(shared: DataFrame, groups: DataFrame, sketches: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) among members of long lists that are not in one group yet.

    Sizes of similar documents differ by less than one step of a logarithmic scale, so members meet in
    the cells of their own and the next step. Many lists hold about the same large group and a few others. Only
    the others are taken from each list; they are compared with each other there, and with the whole group once.
    What meets is cut into blocks of about ``BLOCK_SHINGLES``, and each two blocks are one unit of work: first
    on sketches, then on the full sets of documents with a likely partner. A unit gives no more links than join its groups.
    """
    step = F.floor(F.log("n_shingles") / (-math.log(similarity) * (1 + 1e-9)))
    # A document stands in few lists: they are gathered first, so that joins see one row per document.
    members = written(
        shared.where(F.col("members") > SHORT_LIST).groupBy("doc_id").agg(F.collect_set("value").alias("values"))
        .join(sketches.select("doc_id", F.greatest("n_shingles", F.lit(500)).alias("size"), step.alias("step")), "doc_id")
        .join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .select("doc_id", "size", "component", "values", F.explode(F.array("step", F.col("step") + 1)).alias("cell")), "long-list-members")
    cells = members.select("doc_id", "size", "component", "cell", F.explode("values").alias("value"))
    parts = cells.groupBy("value", "cell", "component").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("value", "cell").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1"))
    outside = written(cells.alias("c").join(largest.alias("l"), (F.col("c.value") == F.col("l.value")) & (F.col("c.cell") == F.col("l.cell"))
                                            & (F.col("component") != F.col("largest")))
                      .select("c.value", "c.cell", "doc_id", "size", "component", "largest"), "outside-largest-groups")
    # Members outside the largest groups meet each other in their lists, once where lists have the same ones.
    mark = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    once = (outside.groupBy("value", "cell").agg(F.sum("size").alias("n"), mark.alias("mark"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").groupBy("n", "mark").agg(F.min(F.struct("value", "cell")).alias("first")).select("first.*"))
    among = (outside.join(once, ["value", "cell"])
             .select(F.xxhash64("value", "cell").alias("list"), "doc_id", "size", "component", F.lit(False).alias("inside")))
    # They meet a largest group once, in however many lists they stand with it.
    met = outside.select("doc_id", "size", "component", "cell", "largest").distinct()
    whole = members.join(met.select("cell", F.col("largest").alias("component")).distinct(), ["cell", "component"])
    unit = lambda group: F.xxhash64(F.lit("group"), group, "cell").alias("list")
    against = (met.select(unit("largest"), "doc_id", "size", "component", F.lit(False).alias("inside"))
               .union(whole.select(unit("component"), "doc_id", "size", "component", F.lit(True))))
    meetings = written(among.union(against), "meetings")
    blocks = meetings.groupBy("list").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    lists = among.groupBy("doc_id").agg(F.collect_set("list").alias("lists"))  # as few as its rare values
    units = (meetings.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("list", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "doc_id", "component", "inside")
             .join(sketches.select("doc_id", "sketch").join(lists, "doc_id", "left"), "doc_id")
             .select("list", "i", "j", "block", "doc_id", "component", "inside",
                     F.expr("filter(coalesce(lists, array()), x -> x < list)").alias("earlier"), "sketch"))

    def likely(unit: pa.Table, sketch: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of likely pairs of different groups, and their estimated similarity."""
        ids, component = unit["doc_id"].to_numpy(), unit["component"].to_numpy()
        ranks, sizes = _ranked(sketch)
        earlier, _ = _ranked(unit["earlier"].combine_chunks())
        inside = unit["inside"].to_numpy()
        apart = (component[:, None] != component[None, :]) & (ids[:, None] < ids[None, :])
        if inside.any():
            apart &= inside[:, None] != inside[None, :]
            earlier = np.full((len(ids), 1), -1)
        if unit["i"][0] != unit["j"][0]:
            block = unit["block"].to_numpy()
            apart &= block[:, None] != block[None, :]
        found = list(_similar_sketches(ranks, sizes, earlier, apart, similarity))
        return tuple(np.concatenate([np.zeros(0, dtype=kind), *[pair[side] for pair in found]]) for side, kind in enumerate((int, int, float)))

    def with_partners(unit: pa.Table) -> pa.Table:
        i, j, _ = likely(unit, unit["sketch"].combine_chunks())
        return unit.drop_columns(["sketch"]).take(np.unique(np.concatenate([i, j])))

    def confirm(unit: pa.Table) -> pa.Table:
        sets = unit["shingles"].combine_chunks()
        ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        starts, sizes, values = ends[:-1], np.diff(ends), sets.flatten().to_numpy()
        # Sets are sorted, so that each begins with its sketch.
        places, _ = ranges(starts, np.minimum(sizes, SKETCH_SIZE))
        sketch = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.minimum(sizes, SKETCH_SIZE)]), pa.int32()), pa.array(values[places]))
        a, b, shares = likely(unit, sketch)
        codes = np.unique(values, return_inverse=True)[1].astype(np.int32)
        by_a = np.argsort(a, kind="stable")
        a, b, shares = a[by_a], b[by_a], shares[by_a]
        held, linked = np.zeros(len(codes) + 1, dtype=bool), np.zeros(len(a), dtype=bool)
        firsts = np.flatnonzero(np.diff(a, prepend=-1))
        for first, end in zip(firsts, [*firsts[1:], len(a)]):
            own, others = codes[starts[a[first]]:ends[a[first] + 1]], b[first:end]
            held[own] = True
            places, owner = ranges(starts[others], sizes[others])
            common = np.bincount(owner, held[codes[places]], len(others))
            held[own] = False
            linked[first:end] = common >= similarity * (len(own) + sizes[others] - common)
        a, b, shares = a[linked], b[linked], shares[linked]
        group = np.unique(unit["component"].to_numpy(), return_inverse=True)[1]
        joining, ids = _joining(group[a], group[b], shares), unit["doc_id"].to_numpy()
        return pa.table({"a": ids[a[joining]], "b": ids[b[joining]]})

    key = ["list", "i", "j"]
    members = written(units.groupBy(*key).applyInArrow(with_partners, units.drop("sketch").schema), "left-apart")
    full = _full_sets(docs, members.select("doc_id").distinct())
    return members.join(full, "doc_id").groupBy(*key).applyInArrow(confirm, "a long, b long")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in ``ids``.

    A fixed-size table of marked slots keeps nearly all others out before their texts would have to move.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << WANTED_BITS))
    marked = np.zeros(1 << WANTED_BITS, dtype=bool)
    marked[ids.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    marks = np.packbits(marked)

    def sets(batches):
        wanted = np.unpackbits(marks).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            for at in range(0, len(batch), 1000):
                found = [(row, values) for row, values in _shingle_sets(batch.slice(at, 1000)) if row is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row for row, _ in found], pa.int64()), _lists([values for _, values in found])],
                    names=["doc_id", "shingles"])
    return written(docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(sets, "doc_id long, shingles array<long>")
                   .join(ids, "doc_id", "left_semi"), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    full = _full_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    both = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          similarity: float = 0.75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have a Jaccard similarity of at least ``similarity`` are linked, and
    ``component_id`` is the smallest id that links lead to. A text of one to four words is one
    shingle; a null or wordless text has none and stands alone. Case of A-Z does not count. Ids are
    integers; rows repeating an id count as one document, and a row without an id never groups others
    (its group is that of its copies, or null). Other columns are ignored. An empty table gives none.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = written(shingle_sketches(docs), "sketches")
    whole_set = ["n_shingles", "set_sum", "set_fold"]
    copies = written(sketches.where("n_shingles > 0").groupBy(*whole_set).agg(F.min("doc_id").alias("copy_of")), "copies")
    single = written(sketches.join(copies.select(F.col("copy_of").alias("doc_id")).distinct(), "doc_id", "left_semi")
                     .dropDuplicates(["doc_id"]), "distinct-sketches")
    shared = _shared_lists(_listed(single, similarity))
    pairs = written(_estimated(_candidates(shared), single, similarity), "likely-pairs")
    links = written(_confirmed(pairs, docs, similarity), "links")
    groups = connected_components(links)
    groups = connected_components(groups.union(_left_apart(shared, groups, single, docs, similarity)))
    named = copies.join(groups, copies["copy_of"] == groups["node"], "left").select(
        *whole_set, F.coalesce("component", "copy_of").alias("component_id"))
    out = sketches.select("doc_id", *whole_set).join(named, whole_set, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
