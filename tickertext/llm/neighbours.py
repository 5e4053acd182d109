"""Nearest vectors by cosine, found with cross-polytope hashing.

A fast pseudo-random rotation (three rounds of random signs and a Hadamard transform) turns each unit
vector, and the signed axis nearest to it is its bucket. Each table has a rotation of its own. A query
looks into the buckets of its ``PROBES`` nearest axes in every table, and all vectors found there are
compared exactly. A query that finds too few there is compared with all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.session import written

TABLES = 8
PROBES = 16
SEED = 7
# Vectors compared with each other in one step; fuller buckets are dealt over several steps.
BLOCK_ROWS = 4096


def _axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Coordinates of each vector along all signed axes after the table's rotation."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned = turned * flips
        width = 1
        while width < size:
            pairs = turned.reshape(len(vectors), -1, 2, width)
            turned = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2)
            turned = turned.reshape(len(vectors), size)
            width *= 2
    return np.concatenate([turned, -turned], axis=1)


def _bucketed(vectors: DataFrame, probes: int) -> DataFrame:
    """Each vector with the ``probes`` nearest signed axes of every table, as ``place`` values."""
    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            stack = np.stack(batch["vector"].to_numpy())
            found = []
            for table in range(TABLES):
                axes = _axes(stack, table)
                count = min(probes, axes.shape[1])
                found.append(np.argsort(-axes, axis=1, kind="stable")[:, :count] + table * axes.shape[1])
            yield batch.assign(places=list(np.concatenate(found, axis=1).astype(np.int64)))
    rows = vectors.mapInPandas(place, "id long, vector array<double>, places array<long>")
    return rows.select("id", "vector", F.explode("places").alias("place"))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a finite, non-zero vector of the table's usual length, as doubles."""
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fine)
                      & F.exists("vector", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(usual))


def _closest(k: int):
    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        rows = rows.drop_duplicates("id")
        near, ids = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy()
        lengths = np.sqrt((near * near).sum(axis=1))
        out = []
        for query, vector in zip(queries["id"], queries["vector"]):
            length = np.sqrt((vector * vector).sum())
            rough = np.where(ids == query, -np.inf, near @ vector / lengths / length)
            if len(ids) > k:
                at = np.flatnonzero(rough >= np.partition(rough, len(rough) - k)[-k] - 1e-9)
            else:
                at = np.arange(len(ids))
            at = at[ids[at] != query]
            # The same sum for equal vectors wherever they stand, so that ties are ties.
            score = (near[at] * vector).sum(axis=1) / (lengths[at] * length)
            best = np.lexsort((ids[at], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(out)
    return compare


def _compared(asked: DataFrame, rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` closest rows for each query among those with the same ``keys``.

    A pair that meets several times counts once, even if its scores differ in the last digit.
    """
    return (asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInPandas(_closest(k), "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))


def _among_all(asked: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` closest of all rows for each query, block by block."""
    n_asked, n_rows = (max(1, -(-side.count() // BLOCK_ROWS)) for side in (asked, rows))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return _compared(asked.withColumn("asked_part", own(n_asked)).withColumn("part", every(n_rows)),
                     rows.withColumn("part", own(n_rows)).withColumn("asked_part", every(n_asked)), k, "asked_part", "part")


def nearest(queries: DataFrame, table: DataFrame, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have an integer id and an array of numbers; a row never answers a query of its own id.
    Ranks start at 1, ties go to the smaller id, and the score is the cosine in double precision.
    Vectors that are null, zero, of an unusual length, or hold a null or non-finite component take no
    part. An id that repeats counts once. Empty tables give no row.

    Of equal vectors, only the ``k + 1`` with the smallest ids can be in any answer, so the others are
    left out before anything is compared. Full buckets are split, so no task holds one whole.
    """
    rows = usable_vectors(table, id_column, vector_column)
    asked = usable_vectors(queries, id_column, vector_column).dropDuplicates(["id"])
    same = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    all_rows, all_asked = rows, asked
    rows, asked = _bucketed(rows, 1), _bucketed(asked, PROBES)
    # One row per bucket: twice the vector length per table, whatever the number of vectors.
    parts = F.broadcast(rows.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")))
    rows = rows.join(parts, "place").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    asked = asked.join(parts, "place").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = written(_compared(asked, rows, k, "place", "part"), "neighbours")
    answered = found.groupBy("query_id").agg(F.count("*").alias("answers")).where(F.col("answers") >= k)
    short = written(all_asked.join(answered.withColumnRenamed("query_id", "id"), "id", "left_anti"), "queries-short-of-neighbours")
    if not short.isEmpty():
        found = found.join(answered, "query_id", "left_semi").union(_among_all(short, all_rows, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
