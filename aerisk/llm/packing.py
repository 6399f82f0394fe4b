"""Packing tokenized documents, in their order, into sequences of one size.

Where to cut is chosen by dynamic programming over the ends of documents and
sentences: the cost of a sequence is its padding plus a penalty for a document
or sentence that its end cuts through. The best predecessor of a cut is the
least of a sliding window, kept in a monotone queue, so the work is linear in
the number of possible cuts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerisk.llm.tables import column, map_batches
from aerisk.llm.words import SPACE, span_hashes, text_blocks, word_spans

#: Added cost, in tokens, of an end that cuts a document between sentences, or within one.
CUT_DOCUMENT, CUT_SENTENCE = 8, 32
#: A sentence may be cut after so many tokens, and their multiples.
SENTENCE_STEP = 64
#: Sequences that are laid out together; the last few are laid out again with what follows.
STRETCH, AGAIN = 64, 4
#: Distinct text pieces whose tokens a worker remembers, and bytes of text that it tokenizes at once.
REMEMBERED, TEXT_BYTES = 250_000, 1 << 21

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[0x21:0x7F] = True
_SIGN &= ~_LETTER
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
_JOINING = np.zeros(256, bool)
_JOINING[list(b"'<")] = True


def token_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of text pieces whose tokens don't depend on their surroundings, and each text's bounds among them.

    Words are cut where an ASCII letter meets an ASCII digit or sign. Those
    with an apostrophe (as in "it's") or "<" (special tokens) stay whole.
    """
    starts, ends, _ = word_spans(data, offsets, SPACE)
    letter, sign = _LETTER[data], _SIGN[data]
    cuts = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
    if len(cuts):
        word = np.searchsorted(starts, cuts, "right") - 1
        whole = np.zeros(len(starts), bool)
        whole[np.searchsorted(starts, np.flatnonzero(_JOINING[data]), "right") - 1] = True
        cuts = cuts[(starts[word] != cuts) & ~whole[word]]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ``count`` numbers from each ``first`` on, one run after the other."""
    place = np.repeat(first - (np.cumsum(count) - count), count)
    place += np.arange(len(place))
    return place


class PieceTokens:
    """Token ids of text pieces, which are remembered, so that a common piece goes through the tokenizer once.

    When there are too many, those stay that have come again since the last time.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again, self.ids = np.zeros(0, bool), np.zeros(0, np.uint32)

    def _forget(self) -> None:
        kept = self.again
        self.keys, count = self.keys[kept], self.count[kept]
        self.ids = self.ids[_runs(self.first[kept], count)]
        self.first, self.count, self.again = np.cumsum(count) - count, count, np.zeros(len(count), bool)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        keys, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = np.ones(len(keys), bool)
        if len(self.keys):
            known = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            new = self.keys[known] != keys
            self.again[known[~new]] = True
        if new.any():
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)]
            found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
            count = np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts))
            first = np.cumsum(count) - count + len(self.ids)
            self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]
            self.again = np.concatenate([self.again, np.zeros(len(first), bool)])[order]
        known = np.searchsorted(self.keys, keys)[inverse]
        count = self.count[known]
        return self.ids[_runs(self.first[known], count)], count


@lru_cache(maxsize=1)
def piece_tokens(definition: str) -> PieceTokens:
    """Kept by a worker from task to task."""
    return PieceTokens(definition)


def best_cuts(start: int, places: list[int], penalties: list[int], size: int, final: bool) -> list[int]:
    """The cheapest ends of sequences from ``start`` to the last of ``places``, which are at most ``size`` apart.

    With ``final``, the last sequence costs no padding.
    """
    cost, back = [0], [0]
    at = [start, *places]
    queue = deque([(start, 0)])
    for j, (place, penalty) in enumerate(zip(places, penalties, strict=True), 1):
        while at[queue[0][1]] < place - size:
            queue.popleft()
        least, best = queue[0]
        value = least + size + penalty  # the cost up to here plus this place
        cost.append(value - place)
        back.append(best)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(places)
    cuts = [at[j]]
    if final:
        low = j
        while low and at[low - 1] >= at[j] - size:
            low -= 1
        j = min(range(low, len(places)), key=cost.__getitem__)
    else:
        j = back[j]
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


class Layout:
    """Sequences of one partition, laid out a stretch at a time; places count tokens from the partition's start."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.done = self.end = 0
        self.ids = np.zeros(0, np.uint32)
        self.places, self.penalties = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.names, self.starts, self.lengths = pa.array([]), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, names: pa.Array, lengths: np.ndarray, ids: np.ndarray, stops: np.ndarray) -> None:
        """Documents with their token ids; ``stops``: where sentences end in ``ids``."""
        ends = self.end + np.cumsum(lengths)
        places = np.unique(np.concatenate([[self.end], ends, self.end + stops]))
        gap, step = np.diff(places), min(SENTENCE_STEP, self.size)
        wide = np.flatnonzero(gap > step)
        inner = [np.arange(places[i] + step, places[i + 1], step) for i in wide]
        forced = np.concatenate([*inner, np.zeros(0, np.int64)])
        penalties = np.full(len(places), CUT_DOCUMENT)
        penalties[np.searchsorted(places, ends)] = 0
        places, penalties = np.concatenate([places[1:], forced]), np.concatenate([penalties[1:], np.full(len(forced), CUT_SENTENCE)])
        order = np.argsort(places, kind="stable")
        self.places, self.penalties = np.concatenate([self.places, places[order]]), np.concatenate([self.penalties, penalties[order]])
        self.names = pa.concat_arrays([self.names.cast(names.type), names])
        self.starts, self.lengths = np.concatenate([self.starts, ends - lengths]), np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.end = int(ends[-1])

    def pieces(self, final: bool = False) -> Iterator[pa.RecordBatch]:
        """Sequences of full stretches, or of all that is left."""
        while self.end > self.done and (final or self.end - self.done >= STRETCH * self.size):
            reach = int(np.searchsorted(self.places, self.done + STRETCH * self.size, "right"))
            last = final and reach == len(self.places)
            cuts = best_cuts(self.done, self.places[:reach].tolist(), self.penalties[:reach].tolist(), self.size, last)
            if last:
                start = cuts[-2] if len(cuts) > 1 else self.done
                rest, cuts = cuts[-1] - start, cuts[:-1]
                for bit in reversed(range(rest.bit_length())):  # sequences of a power of two need no padding
                    if rest >> bit & 1:
                        start += 1 << bit
                        cuts.append(start)
            else:
                cuts = cuts[:-AGAIN]
            yield self._rows(np.array([self.done, *cuts]))

    def _rows(self, cuts: np.ndarray) -> pa.RecordBatch:
        stop = int(cuts[-1])
        edges = np.unique(np.concatenate([cuts, self.starts[(self.starts > self.done) & (self.starts < stop)]]))
        begin, length = edges[:-1], np.diff(edges)
        doc, sequence = np.searchsorted(self.starts, begin, "right") - 1, np.searchsorted(cuts, begin, "right") - 1
        ids = [self.ids[a : a + n].tobytes() for a, n in zip((begin - self.done).tolist(), length.tolist(), strict=True)]
        rows = pa.RecordBatch.from_arrays([
            self.names.take(pa.array(doc)), pa.array(begin - self.starts[doc]), pa.array(length), pa.array(ids, pa.binary()),
            pa.array(self.lengths[doc]), pa.array(self.sequence + sequence), pa.array(begin - cuts[sequence]),
        ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        self.ids = self.ids[stop - self.done :]
        ahead = self.places > stop
        self.places, self.penalties = self.places[ahead], self.penalties[ahead]
        first = int(np.searchsorted(self.starts + self.lengths, stop, "right"))
        self.names, self.starts, self.lengths = self.names[first:], self.starts[first:], self.lengths[first:]
        self.done = stop
        return rows


def pack(docs: DataFrame, tokenizer: str, *, end_id: int, size: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` definition on the driver. A
    document is its text's ids, without special tokens, then ``end_id``; a null
    or empty text has that one alone. Returns, per piece: ``doc_id``; ``start``,
    the document's ids before it; ``length``; ``ids``, little-endian 32-bit
    numbers; ``doc_tokens``, the document's length; ``sequence_id`` and
    ``offset``, its place. A sequence is to be padded to ``size`` unless its
    length is a power of two. Documents keep their order within a partition;
    repeated rows are packed each, and other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(definition.value)
        layout = Layout(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), TEXT_BYTES):
                starts, ends, bounds = token_pieces(data, offsets)
                ids, count = tokens.encode(data, starts, ends)
                place = np.append(0, np.cumsum(count))
                lengths = np.diff(place[bounds])
                text_of = np.repeat(np.arange(last - first), np.diff(bounds))
                stop = _STOP[data[ends - 1]] if len(ends) else np.zeros(0, bool)
                layout.add(batch.column(0).slice(first, last - first), lengths + 1, np.insert(ids, place[bounds[1:]], end_id), (place[1:] + text_of)[stop])
                yield from layout.pieces()
        yield from layout.pieces(final=True)

    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(n, T.BinaryType() if n == "ids" else T.LongType())
                                                   for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])
    return map_batches(rows, lay_out, schema)
