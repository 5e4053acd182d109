"""Find benchmark items inside training documents.

The benchmark is indexed once, as pieces of up to ``PIECE_WORDS`` words with BM25 weights, and every
passage of every document queries it. Weights are divided by the piece's score for its own text, so
1 means that the passage has all its words. As in block-max WAND, a passage is scored only against
blocks of pieces that it can still lift over the threshold: each block holds the largest weight of
each term, and terms too common to decide anything are not looked up before that. What is retrieved
is then compared word by word: question and answer must both be there.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertext.llm.hashed_words import LETTERS, Lookup, hashed_words, ranges, runs, text_blocks

PIECE_WORDS = 64
BLOCK_PIECES = 16
MIN_SCORE = 0.6
MIN_OVERLAP = 0.75
SHINGLE_WORDS = 5
# Words of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_WORDS = 4_000_000
# Saturation of repeated words and strength of length normalization, the usual BM25 constants.
K1, B = 1.2, 0.75


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]  # hashes of question and answer
    question: list[int]  # words that belong to the question


class Index(NamedTuple):
    """Postings sorted by term, then block; a cell is one term's run of postings in one block."""

    terms: Lookup
    cell_of_term: np.ndarray  # first cell of each term, and the end
    cell_block: np.ndarray
    cell_most: np.ndarray
    cell_start: np.ndarray  # first posting of each cell, and the end
    piece: np.ndarray
    weight: np.ndarray
    decisive: np.ndarray  # per cell: largest weight among pieces for which the term can decide
    spare: np.ndarray  # per block: the most that all other terms can add
    item_of_piece: np.ndarray
    blocks: int


def _build(items: Items) -> Index:
    pieces, owner = [], []
    for i, words in enumerate(items.words):
        for part in np.array_split(words, max(1, math.ceil(len(words) / PIECE_WORDS))):
            pieces.append(part)
            owner.append(i)
    lookup = Lookup(np.concatenate([*pieces, np.zeros(0, np.uint64)]))
    rows = []
    for number, part in enumerate(pieces):
        term, tf = np.unique(np.searchsorted(lookup.keys, part), return_counts=True)
        rows.append((term, np.full(len(term), number), tf, np.full(len(term), len(part))))
    term, piece, tf, length = (np.concatenate([np.zeros(0, np.int64), *(r[i] for r in rows)]) for i in range(4))
    n = len(pieces)
    with_term = np.bincount(term, minlength=len(lookup.keys))
    rarity = np.log1p((n - with_term + 0.5) / (with_term + 0.5))
    weight = rarity[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / max(length.mean() if n else 1, 1e-9)))
    weight = weight / np.maximum(np.bincount(piece, weight, n)[piece], 1e-12)
    # Of each piece, the lightest terms that together stay below half the threshold decide nothing.
    order = np.lexsort((weight, piece))
    upto = np.cumsum(weight[order])
    first = np.searchsorted(piece[order], np.arange(n))
    light = np.zeros(len(term), dtype=bool)
    light[order] = upto - (upto - weight[order])[np.minimum(first, max(len(upto) - 1, 0))][piece[order]] < MIN_SCORE / 2
    blocks = max(1, math.ceil(n / BLOCK_PIECES))
    order = np.lexsort((piece, term))
    term, piece, weight, light = term[order], piece[order], weight[order], light[order]
    cell, start = np.unique(term * blocks + piece // BLOCK_PIECES, return_index=True)
    most = np.maximum.reduceat(weight, start) if len(start) else weight
    decisive = np.maximum.reduceat(np.where(light, 0, weight), start) if len(start) else weight
    spare = np.zeros(blocks)
    np.maximum.at(spare, np.arange(n) // BLOCK_PIECES, np.bincount(piece, weight * light, n))
    return Index(lookup, np.searchsorted(cell // blocks, np.arange(len(lookup.keys) + 1)), cell % blocks, most,
                 np.append(start, len(term)), piece, weight, decisive, spare, np.array(owner, dtype=np.int64), blocks)


def _promising(index: Index, at: np.ndarray, term: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Passages (by their first stretch) that may reach the threshold in some block."""
    cells, hit = ranges(index.cell_of_term[term], np.diff(index.cell_of_term)[term])
    cells, hit = cells[index.decisive[cells] > 0], hit[index.decisive[cells] > 0]
    both = np.concatenate([stretch[at[hit]], stretch[at[hit]] - 1])  # a word lies in two passages
    key = both * index.blocks + np.tile(index.cell_block[cells], 2)
    found, group = np.unique(key, return_inverse=True)
    bound = np.bincount(group, np.tile(index.decisive[cells], 2), len(found)) + index.spare[found % index.blocks]
    return np.unique(found[bound >= MIN_SCORE - 1e-9] // index.blocks)


def _retrieved(index: Index, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that score over the threshold for a passage with these distinct terms, block by block."""
    cells, _ = ranges(index.cell_of_term[terms], np.diff(index.cell_of_term)[terms])
    bound = np.bincount(index.cell_block[cells], index.cell_most[cells], index.blocks)
    cells = cells[bound[index.cell_block[cells]] >= MIN_SCORE - 1e-9]
    places, _ = ranges(index.cell_start[cells], np.diff(index.cell_start)[cells])
    pieces, group = np.unique(index.piece[places], return_inverse=True)
    score = np.bincount(group, index.weight[places], len(pieces))
    return pieces[score >= MIN_SCORE - 1e-9], score[score >= MIN_SCORE - 1e-9]


def _overlap(words: np.ndarray, question: int, near: np.ndarray) -> tuple[float, float]:
    """Shares of the question's word runs, and of the answer's words, that stand in a passage."""
    size = min(SHINGLE_WORDS, max(question, 1))
    asked = runs(words[:question], size)
    said = words[question:]
    return (float(np.isin(asked, runs(near, size)).mean()) if len(asked) else 1.0,
            float(np.isin(said, near).mean()) if len(said) else 1.0)


def _search(index: Index, items: Items, block: pa.RecordBatch):
    """Yield (doc_id, item_id, score, question share, answer share) of every item found in a block."""
    words = hashed_words(block.column(1), LETTERS)
    sizes = np.diff(words.first)
    base = np.cumsum(sizes // PIECE_WORDS + 3) - sizes // PIECE_WORDS - 2  # a gap between documents
    doc = np.repeat(np.arange(len(sizes)), sizes)
    stretch = base[doc] + (np.arange(len(doc)) - words.first[doc]) // PIECE_WORDS
    at, term = index.terms.find(words.hashes)
    if not len(at):
        return
    ids, best = block.column(0).to_pylist(), {}
    for passage in _promising(index, at, term, stretch):
        low, high = np.searchsorted(stretch, [passage, passage + 2])
        begin, end = np.searchsorted(at, [low, high])
        pieces, scores = _retrieved(index, np.unique(term[begin:end]))
        for piece, score in zip(pieces, scores):
            item, number = int(index.item_of_piece[piece]), int(doc[low])
            size = len(items.words[item])
            near = words.hashes[max(words.first[number], low - size):min(words.first[number + 1], high + size)]
            asked, said = _overlap(items.words[item], items.question[item], near)
            if min(asked, said) >= MIN_OVERLAP:
                best[number, item] = max(best.get((number, item), (0.0,)), (float(score), asked, said))
    for (number, item), found in best.items():
        yield (ids[number], items.ids[item], *found)


def _read(rows: list, ids: list) -> Items:
    asked = hashed_words(pa.array([r["question"] for r in rows], pa.string()), LETTERS)
    said = hashed_words(pa.array([r["answer"] for r in rows], pa.string()), LETTERS)
    one = lambda w, i: w.hashes[w.first[i]:w.first[i + 1]]
    both = [(i, np.concatenate([one(asked, i), one(said, i)]), len(one(asked, i))) for i in range(len(rows))]
    both = [x for x in both if len(x[1])]
    return Items([ids[i] for i, _, _ in both], [w for _, w, _ in both], [q for _, _, q in both])


def question_and_answer(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Split items that hold one text: its last sentence is the answer, the rest the question."""
    text = F.trim(F.coalesce(F.col(text_column), F.lit("")))
    answer = F.regexp_extract(text, r"[.?!]\s+([^.?!]+[.?!]*)$", 1)
    return items.select("item_id", text.alias("text"), answer.alias("answer")).select(
        "item_id", F.substring(F.col("text"), F.lit(1), F.length("text") - F.length("answer")).alias("question"), "answer")


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    ``items`` has columns ``item_id`` (an integer), ``question`` and ``answer``; one of the two may be
    null or empty, and items without a word are never found. Documents are searched in passages of 128
    words that overlap by half, to their end; case and punctuation do not count. An item is found if a
    passage scores at least 0.6 against one of its pieces and the text around it holds three quarters
    of the question's five-word runs and of the answer's words. Null texts and empty tables give no
    row; repeated rows repeat theirs.

    The index goes to every task. A benchmark of more than ``INDEX_WORDS`` words is dealt over several
    indexes by item, and the documents are searched once for each.
    """
    sized = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    text = F.concat_ws(" ", "question", "answer")
    total = sized.agg(F.sum(F.length(text) / 4)).first()[0] or 0
    parts, out = max(1, math.ceil(total / INDEX_WORDS)), None
    for part in range(parts):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        found = _found(docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")), _read(rows, [r["item_id"] for r in rows]))
        out = found if out is None else out.union(found)
    return out


def _found(docs: DataFrame, items: Items) -> DataFrame:
    index = _build(items)

    def search(batches):
        for batch in batches:
            found = [row for block in text_blocks(batch, batch.schema.names[1]) for row in _search(index, items, block)]
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.float64()] * 3))],
                                             names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return docs.mapInArrow(search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
