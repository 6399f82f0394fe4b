"""Benchmark decontamination by winnowing.

Of every window of consecutive word k-grams the smallest hash is kept as a
fingerprint, in the benchmark and in the documents. Two equal windows keep the
same fingerprint, so every shared span as long as a window is found from the
fingerprints that both sides hold; each such hit is then extended to the whole
window and checked there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.llm.tables import Workspace, column, map_batches, without
from aerisk.llm.words import (
    NOT_ALPHANUMERIC,
    HashSet,
    list_array,
    sequence_hashes,
    text_blocks,
    word_hashes,
)

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Characters of benchmark text whose fingerprints are sent to the executors at once.
BLOCK_CHARS = 32_000_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("leaks", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("leaked_items", T.ArrayType(T.StringType())),
])


def fingerprints(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest hash among the ``gram``-grams of each window of ``window`` words."""
    grams = sequence_hashes(words, min(gram, window))
    count = max(0, len(words) - window + 1)
    least = grams[:count].copy()
    for j in range(1, window - min(gram, window) + 1):
        np.minimum(least, grams[j : j + count], out=least)
    return least


class BenchmarkIndex:
    """Fingerprints and windows of benchmark items, by window length (short items are one window each)."""

    def __init__(self, items: pa.Table, window: int, gram: int, least_words: int = 1):
        ids, self.gram = items.column(0).combine_chunks(), gram
        prints, spans = defaultdict(list), defaultdict(list)
        for first, last, data, offsets in text_blocks(items.column(1).combine_chunks()):
            words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
            for row in range(first, last):
                own = words[bounds[row - first] : bounds[row - first + 1]]
                if (size := min(window, len(own))) >= least_words:
                    prints[size].append(fingerprints(own, size, gram))
                    windows = np.unique(sequence_hashes(own, size))
                    spans[size].append((windows, np.full(len(windows), row)))
        self.ids = ids.to_pylist()
        self.lengths = {}
        for size in prints:
            windows, rows = (np.concatenate(x) for x in zip(*spans[size], strict=True))
            order = np.argsort(windows, kind="stable")
            known = HashSet(windows)
            first = np.searchsorted(windows[order], known.values)
            self.lengths[size] = HashSet(np.concatenate(prints[size])), known, np.append(first, len(order)), rows[order]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Benchmark windows in texts: (start, end) in words, and (text, item row) pairs, each once."""
        starts, ends, texts, items = [], [], [], []
        for size, (prints, windows, first, rows) in self.lengths.items():
            at, _ = prints.find(fingerprints(words, size, self.gram))
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[text + 1]
            at, text = at[inside], text[inside]
            if not len(at):
                continue
            hit, rank = windows.find(sequence_hashes(words[at[:, None] + np.arange(size)].ravel(), size)[::size])
            at, text = at[hit], text[hit]
            starts.append(at)
            ends.append(at + size)
            pairs = np.unique(np.stack([text, rank], 1), axis=0)
            counts = first[pairs[:, 1] + 1] - first[pairs[:, 1]]
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            texts.append(np.repeat(pairs[:, 0], counts))
            items.append(rows[np.repeat(first[pairs[:, 1]], counts) + inner])
        if not starts:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        starts, ends = np.concatenate(starts), np.concatenate(ends)
        order = np.argsort(starts, kind="stable")
        pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)], 1), axis=0)
        return starts[order], ends[order], pairs[:, 0], pairs[:, 1]


def merged_spans(starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans in order of their starts, as (start, end, text); spans of two texts stay apart."""
    if not len(starts):
        return starts, ends, texts
    reach = np.maximum.accumulate(ends)
    new = np.append(True, (starts[1:] > reach[:-1]) | (texts[1:] != texts[:-1]))
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1], texts[first]


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               keep: list[str] | None = None, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS, block_chars: int = BLOCK_CHARS,
               least_words: int = 1) -> DataFrame:
    """Every run of ``window`` words that a document shares with a benchmark item.

    Adds to the columns ``keep`` (all, unless given): ``n_words``; ``leaks``,
    the shared spans as word positions, merged, end exclusive; and
    ``leaked_items``, the distinct ids of the items they come from, as text.
    Columns of these names are replaced. An item of fewer words is one window
    of its own length, or none if they are fewer than ``least_words``. A null or empty text has no words and no leaks; an item
    without words matches nothing; an item without an id counts for the spans
    but isn't listed. Repeated rows are judged alike.

    Texts never leave their partition: the benchmark's fingerprints go to the
    executors in blocks of about ``block_chars`` characters, one pass each.
    """
    spark = docs.sparkSession
    items = benchmark.select(column(benchmark, item_id).cast("string").alias("id"), column(benchmark, item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    work = Workspace(spark, "leaks") if blocks > 1 else None
    added = [f.name for f in FOUND]
    kept = [c for c in (keep or docs.columns) if c.lower() not in added]
    found = without(docs, added)
    found = found.select(*[column(found, c) for c in dict.fromkeys([*kept, text])])
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(BenchmarkIndex(part.toArrow(), window, gram, least_words))
        last = block == blocks - 1
        names = kept if last else found.columns if block == 0 else [c for c in found.columns if c not in added]
        schema = T.StructType([found.schema[c] for c in names] + FOUND.fields)
        found = map_batches(found, _searcher(index, text, names, block > 0), schema)
        if not last:
            found = work.save(found, f"pass{block}")
    return found


def _searcher(index, text: str, names: list[str], again: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.array(index.value.ids, object)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(text)):
                rows = batch.slice(first, last - first)
                words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                starts, ends, texts, items = index.value.search(words, bounds)
                names_of = ids[items]
                named = np.array([x is not None for x in names_of], bool)
                texts, names_of = texts[named], names_of[named]
                of = np.searchsorted(bounds, starts, "right") - 1
                if again:
                    starts, ends, of, texts, names_of = _with_earlier(rows, bounds, starts, ends, of, texts, names_of)
                starts, ends, of = merged_spans(starts, ends, of)
                if len(texts):
                    once = sorted(set(zip(texts.tolist(), names_of.tolist(), strict=True)))
                    texts, names_of = np.array([x for x, _ in once]), [x for _, x in once]
                spans = pa.StructArray.from_arrays([pa.array(starts - bounds[of], pa.int64()), pa.array(ends - bounds[of], pa.int64())], ["start", "end"])
                n = last - first
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in names), pa.array(np.diff(bounds), pa.int64()), list_array(spans, np.bincount(of, minlength=n)),
                     list_array(pa.array(list(names_of), pa.string()), np.bincount(texts.astype(np.int64), minlength=n))],
                    [*names, *(f.name for f in FOUND)])

    return search


def _with_earlier(rows, bounds, starts, ends, of, texts, names_of):
    """Join what earlier passes found in the same rows."""
    leaks, listed = rows.column("leaks"), rows.column("leaked_items")
    row = np.repeat(np.arange(len(rows)), np.diff(np.asarray(leaks.offsets)))
    spans = leaks.flatten()
    starts = np.concatenate([starts, np.asarray(spans.field("start")) + bounds[row]])
    ends = np.concatenate([ends, np.asarray(spans.field("end")) + bounds[row]])
    order = np.argsort(starts, kind="stable")
    texts = np.concatenate([texts, np.repeat(np.arange(len(rows)), np.diff(np.asarray(listed.offsets)))])
    names_of = np.concatenate([names_of, np.array(listed.flatten().to_pylist(), object)])
    return starts[order], ends[order], np.concatenate([of, row])[order], texts, names_of


def drop_leaked(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents that share no full window with the benchmark, with their own columns.

    Shorter items don't count, as clean texts may well hold their few words.
    """
    rows = docs.select(F.struct(*[column(docs, c) for c in docs.columns]).alias("document"), column(docs, text).alias("text"))
    return find_leaks(rows, benchmark, keep=["document"], least_words=WINDOW_WORDS).where(F.size("leaks") == 0).select("document.*")
