"""Hard negatives: rows much like an anchor, though less so than the anchor's positives.

Every vector is kept with a few one-bit codes. A code holds the signs of what the codes before it left of
the vector, under a rotation of its own, together with its alignment: the length along the signs. Products
with an anchor are estimated by counting common bits. What the codes leave of a vector has a known length, so
the Cauchy-Schwarz inequality bounds how far an estimate can be off, and no row that could matter is lost.
Rows whose interval reaches the sought scores get their exact integer score.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.session import written

CODES = 6
# Anchors take part in the counting of bits as whole numbers of so many bits.
ANCHOR_BITS = 8
# Rows and anchors compared in one step, and anchors that are estimated together.
BLOCK_ROWS = 4096
STRIP = 32
# Longer vectors could have scores beyond 64 bits.
LONGEST = 2.0 ** 31
CODED = "id long, label long, vector binary, signs binary, aligned binary, left double"
FOUND = "anchor_id long, positive_id long, other_id long, positive_score long, score long"


@lru_cache(maxsize=CODES)
def _rotation(size: int, code: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([size, code]).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of each row in 64-bit words."""
    rows = np.packbits(bits, axis=-1)
    padding = [(0, 0)] * (rows.ndim - 1) + [(0, -rows.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(rows, padding)).view(np.uint64)


def _coded(batches):
    for batch in batches:
        if not len(batch):
            continue
        vectors = np.stack(batch["vector"].to_numpy()).astype(np.int64)
        rest, signs, aligned = vectors.astype(float), [], []
        for code in range(CODES):
            turned = rest @ _rotation(rest.shape[1], code)
            signs.append(_packed(turned >= 0))
            aligned.append(np.abs(turned).mean(axis=1))
            rest = rest - aligned[-1][:, None] * np.where(turned >= 0, 1.0, -1.0) @ _rotation(rest.shape[1], code).T
        yield pd.DataFrame({
            "id": batch["id"], "label": batch["label"], "vector": [v.tobytes() for v in vectors],
            "signs": [v.tobytes() for v in np.stack(signs, axis=1)], "aligned": [v.tobytes() for v in np.stack(aligned, axis=1)],
            "left": np.sqrt((rest * rest).sum(axis=1))})


def _stacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(value, dtype=kind) for value in column])


def _intervals(anchors: np.ndarray, signs: np.ndarray, aligned: np.ndarray, left: np.ndarray):
    """Least and greatest possible product of each anchor with each row."""
    size = anchors.shape[1]
    length = np.sqrt((anchors * anchors).sum(axis=1))
    middle, off = np.zeros((len(anchors), len(left))), np.outer(length, left)
    half = 1 << (ANCHOR_BITS - 1)
    for code in range(CODES):
        turned = anchors @ _rotation(size, code)
        step = np.maximum(np.abs(turned).max(axis=1), 1e-300) / (half - 1)
        whole = np.rint(turned / step[:, None]).astype(np.int64)
        rows, common = signs[:, code], 0
        for bit in range(ANCHOR_BITS):
            plane = _packed((whole + half) >> bit & 1)
            common = common + (np.bitwise_count(plane[:, None] & rows[None]).sum(axis=2, dtype=np.int32) << bit)
        # Signs are 1 and -1: the sum over set bits counts twice, less the sum over all.
        set_bits = np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
        along = 2 * (common - half * set_bits) - whole.sum(axis=1)[:, None]
        middle += along * step[:, None] * aligned[:, code]
        rounded = np.sqrt(((turned - whole * step[:, None]) ** 2).sum(axis=1))
        off += np.outer(rounded, aligned[:, code] * np.sqrt(size))
    off += 1e-9 * (1 + off + np.abs(middle))
    return middle - off, middle + off


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, len(values) - n)[-n] if len(values) >= n else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _searched(search):
    """Run ``search`` for every anchor of a group against the group's rows."""
    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((0, 5), dtype=np.int64)]
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors, left = _stacked(rows["vector"], np.int64), rows["left"].to_numpy()
            aligned = _stacked(rows["aligned"], np.float64)
            signs = _stacked(rows["signs"], np.uint64).reshape(len(rows), CODES, -1)
            for begin in range(0, len(anchors), STRIP):
                strip = anchors.iloc[begin:begin + STRIP]
                asked = _stacked(strip["vector"], np.int64)
                least, most = _intervals(asked.astype(float), signs, aligned, left)
                for i, anchor in enumerate(strip.itertuples()):
                    exact = lambda at, v=asked[i]: vectors[at] @ v
                    out += search(anchor, ids, labels, least[i], most[i], exact)
        return pd.DataFrame(np.concatenate(out), columns=[c.split()[0] for c in FOUND.split(", ")])
    return compare


def _like(count: int):
    """The rows of the anchor's label with the highest scores."""
    def search(anchor, ids, labels, least, most, exact):
        same = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        same = same[most[same] >= _nth_largest(least[same], count)]
        scores = exact(same)
        for at in _first(scores, ids[same], count):
            yield np.array([[anchor.id, ids[same[at]], ids[same[at]], scores[at], scores[at]]])
    return search


def _unlike(count: int, low: int, high: int):
    """For each positive, the rows of other labels with the highest scores within its bounds."""
    def search(anchor, ids, labels, least, most, exact):
        other = np.flatnonzero(labels != anchor.label)
        least, most = least[other], most[other]
        for positive, score in zip(anchor.positives, anchor.scores):
            bottom, top = low * int(score) / 100, high * int(score) / 100
            # Rows that are within the bounds for certain set a mark that others must be able to reach.
            mark = _nth_largest(least[(least >= bottom) & (most <= top)], count)
            at = np.flatnonzero((most >= max(bottom, mark)) & (least <= top))
            scores = exact(other[at])
            within = (low * int(score) <= 100 * scores) & (100 * scores <= high * int(score))
            at, scores = other[at[within]], scores[within]
            best = _first(scores, ids[at], count)
            yield np.stack([np.full(len(best), anchor.id), np.full(len(best), positive), ids[at[best]],
                            np.full(len(best), score), scores[best]], axis=1)
    return search


def _compared(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """Search all rows for every anchor, one block of each at a time."""
    n_anchors, n_rows = (max(1, -(-side.count() // BLOCK_ROWS)) for side in (anchors, rows))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("anchor_part", own(n_anchors)).withColumn("part", every(n_rows))
    there = rows.withColumn("part", own(n_rows)).withColumn("anchor_part", every(n_anchors))
    return (asked.groupBy("anchor_part", "part").cogroup(there.groupBy("anchor_part", "part"))
            .applyInPandas(_searched(search), FOUND))


def _best(found: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def coded_vectors(table: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """Usable rows with components as whole numbers, ``floor(scale * x)``, and their codes."""
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fine))
    usual = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(usual)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.where(length < LONGEST * LONGEST)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    return written(rows.mapInPandas(_coded, CODED), "coded-vectors")


def hard_negatives(table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` holds ids of rows of ``table``. A score is the inner product with the anchor of components
    ``floor(scale * x)``; higher ones come first, ties by smaller id. Positives are the first rows of the
    anchor's own label, negatives the first rows of other labels that score ``low`` to ``high`` percent of the
    positive. All of them are exact.

    Rows with a null id, label or vector, a null or non-finite component, an unusual number of components or
    components too large for scores of 64 bits take no part. Of rows that share an id the one with the
    smallest label counts, then the smallest vector. Anchors without positives, and empty tables, give no row.
    """
    rows = coded_vectors(table, id_column, vector_column, label_column, scale)
    wanted = anchors.select(F.col(id_column).cast("long").alias("id")).distinct()
    asked = written(rows.select("id", "label", "vector").join(wanted, "id", "left_semi"), "anchors")
    like = written(_best(_compared(asked, rows, _like(positives)), positives, "anchor_id"), "anchor-positives")
    given = like.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("like"))
    asked = asked.join(given, "id").withColumns({"positives": F.col("like.positive_id"), "scores": F.col("like.positive_score")}).drop("like")
    found = _compared(asked, rows, _unlike(negatives, low, high))
    return _best(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
