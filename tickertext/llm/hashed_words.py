"""Words of whole Arrow text columns as 64-bit hashes, a few megabytes at a time.

Words are told apart on UTF-8 bytes, which is exact as long as every separator is ASCII. All steps
are whole-array NumPy operations; memory is a fixed multiple of ``BLOCK_BYTES`` (or of the longest
single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
# Odd multipliers: the base of the byte polynomial and one per place in a run of words.
BASE = 0x9E3779B97F4A7C15
PLACE = 0xD6E8FEB86659FD93


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words as runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
# Words as runs of ASCII letters, digits and everything beyond ASCII.
LETTERS = byte_table(bytes(i for i in range(128) if not chr(i).isalnum()))


class Words(NamedTuple):
    """Words of consecutive texts: text i has those from ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray  # byte position of each text in ``data``, and the end of the last


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; the table of a usual block is kept."""
    if n > BLOCK_BYTES + 1:
        return _powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = _powers(base, BLOCK_BYTES + 1)
    return _POWERS[base][:n]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def hashed_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Hash every word of a text column; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    texts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(texts[-1] - texts[0])
    if size == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(column) + 1, dtype=np.int64), none.astype(np.uint64), none, none,
                     none.astype(np.uint8), np.zeros(len(column) + 1, dtype=np.int64))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[texts[0]:texts[-1]]
    texts = texts - texts[0]
    if lower:
        data = lower_ascii(data)
    inside = word_bytes[data]
    cut = np.zeros(size + 1, dtype=bool)  # a text begins here, so no word runs across
    cut[texts] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(BASE, size), out=sums[1:])
    inverse = _table(pow(BASE, -1, 1 << 64), size)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(np.searchsorted(starts, texts), hashes, starts, ends, data, texts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values, by the place of its first."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for place, factor in enumerate(_powers(PLACE, length + 1)[1:]):
        total += hashes[place:place + n] * factor
    return mixed(total)


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold at most ``limit`` bytes together, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(sizes), 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, one after another, and which range each belongs to."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner], owner


class Lookup:
    """Places of hashes in a sorted vocabulary; a table of marked slots passes over most others."""

    SLOT_BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.marked = np.zeros(1 << self.SLOT_BITS, dtype=bool)
        self.marked[self._slot(self.keys)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``hashes``, places in ``keys``) of every hash that is a key."""
        at = np.flatnonzero(self.marked[self._slot(hashes)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), max(len(self.keys) - 1, 0))
        same = self.keys[key] == hashes[at] if len(self.keys) else np.zeros(len(at), dtype=bool)
        return at[same], key[same]
