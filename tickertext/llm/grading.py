"""Grade documents by ordinal regression on rated examples.

One weight per hashed word feature serves all grades, and ordered thresholds split the score into
grades: P(grade >= j) = sigmoid(score - threshold_j). The fitted model gives every text an expected
grade and the probability of a grade at or above any given one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.llm.hashed_words import LETTERS, Lookup, hashed_words, mixed, text_blocks
from tickertext.llm.tables import restored, set_aside

# Rated texts that a model is fitted on.
MAX_EXAMPLES = 6_000
MIN_EXAMPLES_WITH_WORD = 4
STEPS = 300
PREFIX_BYTES = (4, 5)
REPEATED_WORD = 1  # hash of that feature


class Grader(NamedTuple):
    """A fitted model: feature hashes, their weights, and thresholds between grades 0, 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts, the text of each, and each text's number of words.

    A word counts by its letters and digits without case, by its beginnings, which inflected forms
    share, and by its shape: whether it starts in upper case, and its last two bytes. A word that
    repeats the one before it is a feature too.
    """
    plain, spaced = hashed_words(column, LETTERS), hashed_words(column, lower=False)
    upper = (spaced.data[spaced.starts] >= 65) & (spaced.data[spaced.starts] <= 90)
    last = spaced.data[spaced.ends - 1].astype(np.uint64)
    before = np.where(spaced.ends - spaced.starts > 1, spaced.data[spaced.ends - 2], 0).astype(np.uint64)
    shape = mixed(upper.astype(np.uint64) + np.uint64(2) + (last << np.uint64(8)) + (before << np.uint64(16)))
    beginnings, reached = [], np.zeros(len(plain.hashes), dtype=np.uint64)
    for place in range(max(PREFIX_BYTES)):
        at = np.minimum(plain.starts + place, max(len(plain.data) - 1, 0))
        byte = np.where(plain.starts + place < plain.ends, plain.data[at], 0).astype(np.uint64)
        reached = reached | (byte << np.uint64(8 * place))
        if place + 1 in PREFIX_BYTES:
            beginnings.append(mixed(reached + (np.uint64(place + 1) << np.uint64(56))))
    again = np.flatnonzero(spaced.hashes[1:] == spaced.hashes[:-1]) + 1
    again = again[~np.isin(again, spaced.first)]
    texts = np.arange(len(column))
    owner = [np.repeat(texts, np.diff(w.first)) for w in (plain, *[plain] * len(beginnings), spaced)]
    hashes = [plain.hashes, *beginnings, shape, np.full(len(again), REPEATED_WORD, dtype=np.uint64)]
    return np.concatenate(hashes), np.concatenate([*owner, owner[-1][again]]), np.diff(spaced.first)


def _distinct(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features, text by text, with their owner and count."""
    order = np.lexsort((features, owner))
    features, owner = features[order], owner[order]
    first = np.ones(len(features), dtype=bool)
    first[1:] = (features[1:] != features[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(first)
    return features[begins], owner[begins], np.diff(np.append(begins, len(features)))


def _telling(index: np.ndarray, owner: np.ndarray, grades: np.ndarray, n: int) -> np.ndarray:
    """Features found in enough examples, whose grades differ from the mean by three standard errors."""
    found = np.bincount(index, minlength=n)
    apart = np.abs(np.bincount(index, (grades - grades.mean())[owner], n))
    return (found >= MIN_EXAMPLES_WITH_WORD) & (apart > 3 * grades.std() * np.sqrt(found))


def _fit(features: np.ndarray, owner: np.ndarray, count: np.ndarray, words: np.ndarray, grades: np.ndarray,
         steps: int) -> Grader:
    """Minimize the cumulative-link loss with a small ridge penalty by Adam over all examples."""
    n, levels = len(grades), int(grades.max(initial=0)) + 1
    thresholds = np.arange(1, levels, dtype=float) - levels / 2
    if n == 0 or levels == 1:
        return Grader(features[:0], np.zeros(0), thresholds)
    keys, index = np.unique(features, return_inverse=True)
    telling = _telling(index, owner, grades, len(keys))
    keep = telling[index]
    index, owner, keys = (np.cumsum(telling) - 1)[index[keep]], owner[keep], keys[telling]
    value = count[keep] / np.sqrt(np.maximum(words[owner], 1))
    params = np.concatenate([np.zeros(len(keys)), thresholds])
    first, second = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        weights, thresholds = params[:len(keys)], params[len(keys):]
        score = np.bincount(owner, weights[index] * value, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, next_above = sigmoid(score - edges[grades]), sigmoid(score - edges[grades + 1])
        likely = np.maximum(above - next_above, 1e-12)
        by_score = (above + next_above - 1) / n
        slope = np.zeros(len(params))
        slope[:len(keys)] = np.bincount(index, by_score[owner] * value, len(keys)) + 1e-5 * weights
        low, high = above * (1 - above) / likely / n, next_above * (1 - next_above) / likely / n
        edge = np.bincount(grades, low, levels + 1) - np.bincount(grades + 1, high, levels + 1)
        slope[len(keys):] = edge[1:levels]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        params = params - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        params[len(keys):] = np.maximum.accumulate(params[len(keys):])  # thresholds stay in order
    return Grader(keys, params[:len(keys)], params[len(keys):])


def fit_grader(rated: DataFrame, text_column: str = "text", grade_column: str = "grade",
               max_examples: int = MAX_EXAMPLES, steps: int = STEPS) -> Grader:
    """Fit a model on texts with integer grades from 0.

    At most ``max_examples`` rated texts, chosen by a hash of the text, are used, each with all its
    features: the fit does not grow with the number of rated texts, only with their length.
    Rows without a text or grade are passed over. Without examples there are no thresholds, and every text gets grade 0.
    """
    examples = (rated.select(F.col(text_column).alias("text"), F.col(grade_column).cast("int").alias("grade"))
                .where("text is not null and grade >= 0")
                .orderBy(F.xxhash64("text"), "grade").limit(max_examples))

    def fit(batches):
        kept = []
        for batch in batches:
            for block in text_blocks(batch, "text"):
                features, owner, words = _features(block.column(0))
                features, owner, count = _distinct(features, owner)
                kept.append((features, owner.astype(np.int32), count.astype(np.int32), words,
                             block.column(1).to_numpy().astype(np.int64)))
        if not kept:
            return
        features, owner, count, words, grades = zip(*kept)
        before = np.cumsum([0, *map(len, grades)])
        owner = np.concatenate([part + np.int32(first) for part, first in zip(owner, before)])
        model = _fit(np.concatenate(features), owner, np.concatenate(count), np.concatenate(words), np.concatenate(grades), steps)
        for part, (keys, values) in enumerate([(model.features.view(np.int64), model.weights),
                                               (np.arange(len(model.thresholds)), model.thresholds)]):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), part, np.int32)), pa.array(keys), pa.array(values)],
                                             names=["part", "key", "value"])
    # The bounded sample is one partition, so the fit runs in one task and only the model comes back.
    table = examples.coalesce(1).mapInArrow(fit, "part int, key long, value double").toPandas()
    weights, thresholds = table[table["part"] == 0], table[table["part"] == 1].sort_values("key")
    return Grader(weights["key"].to_numpy(dtype=np.int64).view(np.uint64), weights["value"].to_numpy(dtype=float),
                  thresholds["value"].to_numpy(dtype=float))


def graded(docs: DataFrame, model: Grader, at_least: int, text_column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of a grade of ``at_least`` or more.

    Whole texts count. A null or empty text has no features and gets the chances of a score of 0.
    Columns named like a result are replaced; an empty table gives an empty one.
    """
    inner = set_aside(docs)
    text = f"input_{docs.columns.index(text_column)}"

    def score(batches):
        lookup = Lookup(model.features)
        for batch in batches:
            for block in text_blocks(batch, text):
                features, owner, words = _features(block.column(text))
                at, key = lookup.find(features)
                score = np.bincount(owner[at], model.weights[key], len(block)) / np.sqrt(np.maximum(words, 1))
                above = 1 / (1 + np.exp(-np.clip(score[:, None] - model.thresholds, -30, 30)))
                tail = above[:, at_least - 1] if 0 < at_least <= len(model.thresholds) else np.full(len(block), float(at_least <= 0))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(above.sum(axis=1)), pa.array(tail)],
                                                 names=[*block.schema.names, "expected_grade", "tail_probability"])
    columns = ", ".join(f"{name} {kind}" for name, kind in inner.dtypes)
    out = inner.mapInArrow(score, f"{columns}, expected_grade double, tail_probability double")
    return restored(out, docs, ["expected_grade", "tail_probability"])
