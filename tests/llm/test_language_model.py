"""The language model against a plain recursion over dictionaries."""

import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tickertext.llm import language_model as lm


def plain_model(texts, order):
    """A function giving P(word | context), and the counts of single words."""
    rows = [["<s>"] * (order - 1) + re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["</s>"] for t in texts]
    counts = [Counter(tuple(row[i - m + 1:i + 1]) for row in rows for i in range(order - 1, len(row))) for m in range(1, order + 1)]

    def kept(m):
        n = Counter(counts[m - 1].values())
        above = 6 * n[6] / n[1] if n[1] else 0
        share = {}
        for r in range(1, 6):
            d = ((r + 1) * n[r + 1] / (r * n[r]) - above) / (1 - above) if n[r] and above != 1 else 0
            share[r] = d * r if 0 < d < 1 else r - 0.5
        return {gram: share.get(c, c) for gram, c in counts[m - 1].items()}
    tables = [kept(m) for m in range(1, order + 1)]

    def after(context, m):
        """Discounted probabilities of the words seen after a context, and what is left for others."""
        found = {gram: v for gram, v in tables[m - 1].items() if gram[:-1] == context}
        seen = sum(counts[m - 1][gram] for gram in found)
        total = seen + (math.isclose(sum(found.values()), seen))
        return {gram[-1]: v / total for gram, v in found.items()}, 1 - sum(found.values()) / total if total else 1

    def probability(word, context):
        known, left = after(context, len(context) + 1)
        if word in known:
            return known[word]
        if not context:
            return left
        if not known:
            return probability(word, context[1:])
        return left / (1 - sum(probability(w, context[1:]) for w in known)) * probability(word, context[1:])
    return probability, counts[0]


TRAINING = ["a b a b c", "the cat sat on the mat " * 3, "The cat ran", "a b", None, "", "a\tb\nC d", "x x x x x x x x x", "cat cat the"]
HELD_OUT = ["the cat", "unseen words here", "b a the mat x", None, "A B C D", "é a b \x1f"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_a_plain_recursion(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "COMMON_SHARE", 0.08)  # some grams are sent to every task, others looked up
    monkeypatch.setattr(lm, "PART_WORDS", 10)
    texts = TRAINING + HELD_OUT
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "lost", 1)], "doc_id long, text string, score int").repartition(3)
    model = lm.fit_language_model(rows.where(f"doc_id < {len(TRAINING)}"), order)
    probability, single = plain_model(TRAINING, order)
    vocabulary = [gram[0] for gram in single]
    for context in ([], ["the"], ["cat", "cat"], ["<s>", "a"], ["no"])[:order + 2]:
        context = tuple(context)[:order - 1]
        assert math.isclose(sum(probability(w, context) for w in vocabulary) + probability("never seen", context), 1)
    n, v = sum(single.values()), len(single)
    assert (model.tokens, model.words) == (n, v)
    got = {r["doc_id"]: r for r in lm.scored(rows, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = ["<s>"] * (order - 1) + re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"]
        spoken = range(order - 1, len(words))
        want = sum(math.log10(probability(words[j], tuple(words[j - order + 1:j]))) for j in spoken)
        base = sum(math.log10((single[words[j],] + 0.5) / (n + 0.5 * (v + 1))) for j in spoken)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(spoken), sum(single[words[j],] > 0 for j in spoken))
        assert math.isclose(got[i]["base_score"], base, abs_tol=1e-9) and math.isclose(got[i]["score"], want, abs_tol=1e-9), text


def test_without_training_texts_every_word_is_unknown(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = lm.scored(rows, lm.fit_language_model(rows.limit(0), 2)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["score"]) for r in got) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert lm.scored(rows.limit(0), lm.fit_language_model(rows, 2)).count() == 0


def test_texts_ask_one_share_of_the_tables_at_a_time():
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": [" ".join(f"w{i * j}" for j in range(40)) for i in range(50)]})
    nothing = [np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0)]
    asked = [0] * lm.SHARES
    for share in range(lm.SHARES):
        for rows in lm._asked(2, 8, SimpleNamespace(value=[nothing, nothing]), share)([texts]):
            asked[share] += sum(len(keys) // 8 for keys in rows.column("keys").to_pylist() if keys)
    # Each text asks for 41 pairs, and for 41 words and its start.
    assert sum(asked) == 50 * (41 + 42) and max(asked) < 0.7 * sum(asked)


def test_answers_for_many_texts_share_rows():
    ids = np.arange(1000)
    asked = pa.table({"part": [0], "level": [-1], "texts": [ids.tobytes()], "sizes": pa.array([None], pa.binary()),
                      "keys": pa.array([None], pa.binary()), "sums": [np.ones((4, 1000)).tobytes()]})
    answers = lm._answered(3)(asked, pa.table({"level": pa.array([], pa.int64())}))
    assert len(answers) == 3
    sums = lm._text_sums(pa.concat_tables([answers, answers])).to_pydict()
    assert sums["doc_id"] == ids.tolist() and set(sums["n_tokens"]) == {2} and set(sums["score"]) == {2.0}
