"""Hashes of words and word sequences, computed over the UTF-8 bytes of whole texts with numpy.

A batch of texts is one byte array with an offset per text. Words are runs of
bytes outside a set of ASCII separators, so multi-byte characters need no
decoding. A word's hash depends on its bytes alone (A-Z count as a-z), not on
the text or batch it stands in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; longer words are hashed one by one.
PIECE_BYTES = 1 << 19
#: Bytes of text whose words are held at once, unless a single text is longer.
BLOCK_BYTES = 1 << 22

SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0xD1342543DE82EF95
_STEP = np.uint64(0x9FB21C651E98DF25)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each byte its value plus one, capitals as small letters."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[0x41:0x5B] += np.uint64(32)
    return codes


@lru_cache(maxsize=4)
def _word_bytes(separators: bytes) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of consecutive rows, about ``limit`` bytes at once; a null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    rows = len(column)
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + rows + 1].astype(np.int64) if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of every word in bytes, and where each text's words begin and end among them."""
    inside = _word_bytes(separators)[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    powers, inverse, codes = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64)), _letter_codes()
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + PIECE_BYTES, "right"))
        if last <= first:
            word = data[base : ends[first]].tobytes().lower()
            out[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            first += 1
            continue
        piece = codes[data[base : ends[last - 1]]]
        piece *= powers[: len(piece)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * inverse[at]
        first = last
    return mixed(out)


class SpanHashes:
    """Hashes of any spans of up to ``PIECE_BYTES`` bytes of text, as they are (A-Z differ from a-z)."""

    def __init__(self, data: np.ndarray):
        codes = data.astype(np.uint64)
        codes += np.uint64(1)
        codes *= _powers(_BASE)[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=self._sums[1:])
        self._inverse = _powers(pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        return mixed((self._sums[size:] - self._sums[:-size]) * self._inverse[: len(self._sums) - size])


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin and end among them."""
    starts, ends, bounds = word_spans(data, offsets, separators)
    return span_hashes(data, starts, ends), bounds


def sequence_hashes(words: np.ndarray, k: int, skip: int = 1) -> np.ndarray:
    """A hash of the ``k`` words from each position on, taking every ``skip``-th word."""
    count = max(0, len(words) - (k - 1) * skip)
    h = words[:count] + np.uint64(k * 31 + skip)
    for j in range(1, k):
        h *= _STEP
        h += words[j * skip : j * skip + count]
    return mixed(h)


class HashSet:
    """Membership of 64-bit hashes in a fixed set: a small table of bits first, then a binary search."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        size = 1 << max(16, int(16 * len(self.values)).bit_length())
        self._mask = np.uint64(size - 1)
        self._seen = np.zeros(size, bool)
        self._seen[self.values & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of members, and the rank of each in the sorted set."""
        at = np.flatnonzero(self._seen[hashes & self._mask])
        if not len(at):
            return at, at
        rank = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        hit = self.values[rank] == hashes[at]
        return at[hit], rank[hit]


class BitTable:
    """A set of 64-bit hashes as bits of a table of fixed size: members are always found, others seldom."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._mask = np.uint64(64 * len(words) - 1)

    def __or__(self, other: BitTable) -> BitTable:
        return BitTable(self._words | other._words)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self._mask
        return ((self._words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists, one per count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
