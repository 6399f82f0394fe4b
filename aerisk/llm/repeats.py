"""Repeated passages: every byte covered by a string of bytes that also starts elsewhere in the corpus.

1. The smallest hash of short grams within a string of the given length is its
   anchor. Strings in a row that have the same anchor form a segment of their
   text. Equal strings have the same anchor at the same place within them, so
   only segments with equal anchor grams need to meet.
2. Segments of one anchor that are all equal repeat each other as a whole.
3. Others are merged like the Burrows-Wheeler transforms of shards: suffixes of
   all segments stand in one order, the interleave, which tells from which
   segment the next suffix comes. It is refined byte by byte from the right: a
   stable sort by the byte before each suffix gives the order of the suffixes
   that are one byte longer. As the segments are aligned at their anchors, one
   step settles each column, no suffix is ever sorted anew, and the lengths of
   common prefixes follow from those of the step before. An interval of
   suffixes that have the whole length in common is a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.llm.tables import Workspace, bit_table, column, map_batches, without
from aerisk.llm.words import PIECE_BYTES, BitTable, SpanHashes, list_array, text_blocks


@dataclass(frozen=True)
class Repeat:
    """What counts as a repeated string, and how the work is cut."""

    length: int = 200
    #: Bytes of an anchor gram; longer ones bring fewer segments together, shorter ones make fewer segments.
    gram: int = 32
    #: Distinct segments of an anchor that are merged in one task. Of anchors with more, the strings are counted one by one.
    together: int = 20_000
    #: Bytes of segments that a task merges at once.
    merged_bytes: int = 4_000_000
    #: Rows up to which a list of texts is broadcast.
    broadcast: int = 500_000


PLACES = "gram long, segment long, a long, b long, start long, strings int, left int"
SEGMENTS = "gram long, segment long, strings int, left int, bytes binary"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest of the ``window`` grams from each position on stands; of equal ones the first."""
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    return (least & low).astype(np.int64)


def segments(data: np.ndarray, offsets: np.ndarray, size: Repeat) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start in text, strings, bytes before the anchor, anchor gram, segment hash) of a block of texts, piece by piece."""
    step, text_of = PIECE_BYTES - size.length, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for base in range(0, max(0, len(data) - size.length + 1), step):
        hashes = SpanHashes(data[base : base + PIECE_BYTES])
        grams = hashes.grams(size.gram)
        at = anchors(grams, size.length - size.gram + 1)[:step]
        text = text_of[base : base + len(at)]
        whole = text == text_of[base + size.length - 1 :][: len(at)]
        new = whole.copy()
        new[1:] &= (at[1:] != at[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        ends = whole.copy()
        ends[:-1] &= new[1:] | ~whole[1:]
        last = np.flatnonzero(ends)
        left = at[first] - first
        own = hashes.of(first, last + size.length) + left.astype(np.uint64)
        yield text[first], first + base - offsets[text[first]], last - first + 1, left, grams[at[first]], own


def repeated_grams(texts: DataFrame, size: Repeat) -> BitTable:
    """The anchor grams that occur more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                for *_, grams, _ in segments(data, offsets, size):
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["gram"])

    return bit_table(map_batches(texts.select("text"), find, "gram long").groupBy("gram").count().where("count > 1"), "gram")


def segment_places(texts: DataFrame, known: BitTable, size: Repeat) -> DataFrame:
    """The segments of each (text, a, b) row whose grams may occur again."""
    table = texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [batch.column(i).to_numpy() for i in (1, 2)]
            for row, _, data, offsets in text_blocks(batch.column(0)):
                for text, start, strings, left, grams, own in segments(data, offsets, size):
                    some = table.value.holds(grams)
                    columns = [grams.view(np.int64), own.view(np.int64), *(name[text + row] for name in names), start, strings.astype(np.int32), left.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], _names(PLACES))

    return map_batches(texts.select("text", "a", "b"), find, PLACES)


def cut_out(texts: DataFrame, wanted: DataFrame, size: Repeat) -> DataFrame:
    """The bytes of the ``wanted`` segments, by joining the lists of each text's segments to the texts."""
    lists = wanted.groupBy("a", "b").agg(F.collect_list(F.struct("gram", "segment", "start", "strings", "left")).alias("segments"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(0), batch.column(1)
            parts = lists.flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(np.asarray(lists.offsets)))
            start, strings = (np.asarray(parts.field(name)) for name in ("start", "strings"))
            for first, last, data, offsets in text_blocks(texts):
                own = np.flatnonzero((row >= first) & (row < last))
                data, begin = data.tobytes(), offsets[row[own] - first] + start[own]
                some = parts.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [*(some.field(name) for name in ("gram", "segment", "strings", "left")),
                     pa.array([data[a:b] for a, b in zip(begin.tolist(), (begin + strings[own] + size.length - 1).tolist(), strict=True)], pa.binary())],
                    _names(SEGMENTS))

    found = map_batches(texts.join(lists, ["a", "b"]).select("text", "segments"), cut, SEGMENTS)
    return found.dropDuplicates(["gram", "segment"])  # each copy of a text has given them


def merge_transforms(data: np.ndarray, offsets: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Which strings of the segments start another time: a mark for each byte of ``data`` where such a string begins.

    ``left`` is the number of bytes before each segment's anchor.
    """
    anchor = offsets[:-1] + left
    begin, end = -left, offsets[1:] - anchor
    repeated = np.zeros(len(data), bool)
    joins = np.argsort(-end, kind="stable")
    joined = np.searchsorted(-end[joins], -np.arange(end.max(), begin.min(), -1), "right") if len(end) else []
    interleave, common, done = joins[:0], np.zeros(0, np.int16), 0
    for at, count in zip(range(int(end.max(initial=0)) - 1, int(begin.min(initial=0)) - 1, -1), joined, strict=False):
        if count > done:  # segments that end here, with an empty suffix
            interleave = np.concatenate([joins[done:count], interleave])
            common = np.concatenate([np.zeros(count - done, np.int16), common])
            done = count
        before = data[anchor[interleave] + at]
        order = np.argsort(before, kind="stable")
        # two suffixes that get the same byte have in common what all between them had, and that byte
        between = np.stack([np.append(0, order[:-1] + 1), order + 1], 1).ravel()
        shared = np.minimum.reduceat(np.append(common, np.int16(0)), between)[::2] + np.int16(1)
        interleave, before = interleave[order], before[order]
        shared[0] = 0
        shared[1:][before[1:] != before[:-1]] = 0
        common = np.minimum(shared, np.int16(length))
        if at <= 0:
            again = common == length
            again[:-1] |= again[1:]
            repeated[anchor[interleave[again]] + at] = True
            stay = begin[interleave] < at
            if not stay.all():  # what two neighbours of a leaving segment have in common is the less of both
                kept = np.flatnonzero(stay)
                if len(kept):
                    spans = np.stack([np.append(0, kept[:-1] + 1), kept + 1], 1).ravel()
                    common = np.minimum.reduceat(np.append(common, np.int16(0)), spans)[::2]
                    common[0] = 0
                else:
                    common = common[:0]
                interleave = interleave[kept]
    return repeated


RUNS = "gram long, segment long, first int, last int"


def merged_runs(found: DataFrame, size: Repeat) -> DataFrame:
    """(gram, segment, first, last): runs of strings in the segments that start in another segment of the same anchor too."""

    def runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        texts = rows.column("bytes").to_pylist()
        offsets = np.cumsum([0, *map(len, texts)])
        marks = merge_transforms(np.frombuffer(b"".join(texts), np.uint8), offsets, rows.column("left").to_numpy(), size.length)
        first = np.flatnonzero(marks & ~np.append(False, marks[:-1]))
        last = np.flatnonzero(marks & ~np.append(marks[1:], False))
        row = np.searchsorted(offsets, first, "right") - 1
        columns = [rows.column(name).to_numpy()[row] for name in ("gram", "segment")]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *(pa.array((x - offsets[row]).astype(np.int32)) for x in (first, last))], _names(RUNS))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size_of = [], 0
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            for part in np.split(np.arange(len(batch)), np.flatnonzero(grams[1:] != grams[:-1]) + 1) if len(batch) else []:
                if size_of >= size.merged_bytes and waiting[-1].column("gram")[0].as_py() != grams[part[0]]:
                    yield runs(waiting)
                    waiting, size_of = [], 0
                waiting.append(batch.slice(part[0], len(part)))
                size_of += (size.length + int(batch.column("strings")[int(part[0])].as_py())) * len(part)
        if waiting:
            yield runs(waiting)

    return map_batches(found.repartition("gram").sortWithinPartitions("gram"), merge, RUNS)


def counted_runs(found: DataFrame, size: Repeat) -> DataFrame:
    """What ``merged_runs`` returns, by counting every string of the segments; for anchors with very many segments."""
    strings = found.select("gram", "segment", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("first"))
    string = F.expr(f"substring(bytes, first + 1, {size.length})")
    strings = strings.select("gram", "segment", "first", F.xxhash64(string).alias("x"), F.xxhash64(F.lit(1), string).alias("y"))
    again = strings.groupBy("x", "y").count().where("count > 1")
    return strings.join(again, ["x", "y"]).select("gram", "segment", "first", F.col("first").alias("last"))


def repeated_spans(texts: DataFrame, size: Repeat, work: Workspace) -> DataFrame:
    """(a, b, spans) of the (text, a, b) rows with repeated strings; a span is start * 2^32 + end, and they may overlap."""
    places = segment_places(texts, repeated_grams(texts, size), size)
    # copies of a text are one row from here on
    places = work.save(places.groupBy(*places.columns).agg(F.count("*").alias("copies")), "places")
    # a gram may have a large part of all places, but few distinct segments
    place = F.struct("a", "b", "start", "strings", "left")
    distinct = places.groupBy("gram", "segment").agg(F.sum("copies").alias("copies"), F.min(place).alias("place"))
    kinds = distinct.groupBy("gram").agg(F.sum("copies").alias("count"), F.count("*").alias("segments")).where("count > 1")
    known = work.save(distinct.join(kinds, "gram").select("gram", "segment", "copies", "segments", "place.*"), "known")

    found = work.save(cut_out(texts, known.where("segments > 1"), size), "segments")
    crowded = known.where(F.col("segments") > size.together).select("gram").distinct()
    runs = merged_runs(found.join(crowded, "gram", "left_anti"), size).union(counted_runs(found.join(crowded, "gram", "left_semi"), size))
    copied = known.where("copies > 1").select("gram", "segment", F.lit(0).alias("first"), (F.col("strings") - 1).alias("last"))
    runs = work.save(copied.union(runs.join(copied, ["gram", "segment"], "left_anti")), "runs")

    span = F.shiftleft(F.col("start") + F.col("first"), 32) + F.col("start") + F.col("last") + size.length
    return places.join(runs, ["gram", "segment"]).groupBy("a", "b").agg(F.collect_set(span).alias("spans"))


ADDED = T.StructType([
    T.StructField("n_bytes", T.LongType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType()),
])


def remove_repeats(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None, size: Repeat = Repeat()) -> DataFrame:
    """Every document without the bytes that a repeated string of ``size.length`` bytes covers.

    Adds to the columns ``keep`` (all, unless given): ``n_bytes`` of the text in
    UTF-8; ``removed``, the runs taken out, in bytes, end exclusive; and
    ``kept``, the bytes that are left, which may begin or end within a
    character. Columns of these names are replaced. A string is repeated if it
    starts at any other place in any text, the same one included; all its
    occurrences go. Strings never cross documents. A null text is an empty one.
    Repeated rows repeat each other, so nothing is left of long ones.
    """
    work = Workspace(docs.sparkSession, "repeats")
    body = F.coalesce(column(docs, text), F.lit(""))
    identity = [F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b")]
    texts = docs.select(body.alias("text"), *identity).where(F.octet_length("text") >= size.length)
    spans = work.save(repeated_spans(texts, size, work), "spans")
    if spans.count() <= size.broadcast:
        spans = F.broadcast(spans)

    names = [c for c in (keep or docs.columns) if c.lower() not in ADDED.names]
    rows = docs.select(F.struct(*[column(docs, c) for c in names]).alias("row"), body.alias("text"), *identity).join(spans, ["a", "b"], "left")
    rows = rows.select("row", "text", F.coalesce("spans", F.array().cast("array<long>")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                spans = part.column(2).flatten().to_numpy()
                base = offsets[np.repeat(np.arange(len(part)), np.diff(np.asarray(part.column(2).offsets)))]
                edges = np.bincount(base + (spans >> 32), minlength=len(data) + 1) - np.bincount(base + (spans & 0xFFFFFFFF), minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                begins, ends = gone.copy(), gone.copy()
                inner = offsets[(offsets > 0) & (offsets < len(data))]
                begins[1:] &= ~gone[:-1]
                begins[inner] = gone[inner]
                ends[:-1] &= ~gone[1:]
                ends[inner - 1] = gone[inner - 1]
                begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
                of = np.searchsorted(offsets, begins, "right") - 1
                removed = pa.StructArray.from_arrays([pa.array(begins - offsets[of]), pa.array(ends - offsets[of])], ["start", "end"])
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left.astype(np.int32).tobytes()), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), list_array(removed, np.bincount(of, minlength=len(part))), kept], ["row", *ADDED.names])

    found = map_batches(rows, remove, T.StructType([rows.schema["row"], *ADDED.fields]))
    return found.select("row.*", *ADDED.names)
