"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Only the longest window from each word on is counted, padded where a piece of
text ends sooner. ROLLUP then sums these counts over ever shorter beginnings,
which gives the frequency of every phrase without listing the phrases of each
length. A window also ends before two or three words that are together too rare
to stand in any phrase, and rare words only count towards their language. A
table of bits of fixed size says which words, pairs and triples aren't rare, so
most windows are short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, bit_table, column, map_batches
from aerisk.llm.words import BitTable, sequence_hashes, span_hashes, text_blocks, word_spans

LONGEST = 5
LEAST = 100
#: Phrases returned for each language.
TOP = 2000
UNKNOWN = "und"
#: Bytes of text whose words are counted at once; each takes about 30 bytes of memory.
BLOCK_BYTES = 1 << 20

#: A phrase doesn't go on across these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = BREAKS + b" \t"


class Words:
    """The words of a block of texts: their hashes, which differ by language, and whether the next word follows in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = data
        self.starts, self.ends, bounds = word_spans(data, offsets, SEPARATORS)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        self.hashes = span_hashes(data, self.starts, self.ends) + languages[self.text]
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        piece = np.searchsorted(np.flatnonzero(is_break[data]), self.starts)
        self.goes_on = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.pairs = sequence_hashes(self.hashes, 2)

    @property
    def triples(self) -> np.ndarray:
        return sequence_hashes(self.hashes, 3)


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """(language of each text, words) of the (text, lang, hash of lang) rows, block by block."""
    for batch in batches:
        hashes = batch.column(2).to_numpy().view(np.uint64)
        for first, last, data, offsets in text_blocks(batch.column(0), BLOCK_BYTES):
            yield batch.column(1).slice(first, last - first), Words(data, offsets, hashes[first:last])


def frequent_hashes(texts: DataFrame, least: int) -> BitTable:
    """The hashes of words, pairs and triples that occur ``least`` times or more in a language. Others that are found only add to the windows."""

    def often(hashes_of: Callable[[Words], list[np.ndarray]]) -> BitTable:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, words in word_blocks(batches):
                for hashes in hashes_of(words):
                    once, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64)), pa.array(counts)], ["hash", "n"])

        return bit_table(map_batches(texts, count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "hash")

    first = often(lambda words: [words.hashes, words.pairs[words.goes_on]])
    known = texts.sparkSession.sparkContext.broadcast(first)

    def triples(words: Words) -> list[np.ndarray]:
        pairs = words.goes_on & known.value.holds(words.pairs)
        return [words.triples[pairs[1:] & pairs[:-1]]]

    return first | often(triples)


def longest_windows(words: Words, frequent: BitTable, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, members, text, counts): the distinct windows of a block, as ranks of their words among its distinct words.

    ``first`` is where each distinct word first stands, ``members`` has a row
    for each window, padded with -1, and ``text`` is a text that holds it. The
    window of a rare word is all padding.
    """
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    goes_on = words.goes_on & frequent.holds(words.pairs)
    third = frequent.holds(words.triples)
    members = [np.stack([np.arange(len(first)), *[np.full(len(first), -1)] * (longest - 1)], 1)]
    window, known, at = word.copy(), len(first), np.arange(len(word))
    for size in range(2, longest + 1):
        at = at[at + size - 1 < len(word)]
        at = at[goes_on[at + size - 2]]
        at = at[third[at + size - 3]] if size > 2 else at
        longer, of = np.unique(window[at] * len(first) + word[at + size - 1], return_inverse=True)
        rows = np.concatenate(members)[longer // max(1, len(first))]
        rows[:, size - 1] = longer % max(1, len(first))
        members.append(rows)
        window[at] = known + of
        known += len(longer)
    counts = np.bincount(window, minlength=known)
    seen = counts > 0
    members = np.concatenate(members)[seen]
    text = words.text[first[members[:, 0]]]
    members[~frequent.holds(words.hashes[first])[members[:, 0]]] = -1
    return first, members, text, counts[seen]


def phrase_counts(texts: DataFrame, frequent: BitTable, longest: int) -> DataFrame:
    """(lang, words, n) of every phrase of up to ``longest`` words but the rare ones; no words: all words of the language."""
    names = [f"w{i}" for i in range(1, longest + 1)]
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, words in word_blocks(batches):
            first, members, text, counts = longest_windows(words, table.value, longest)
            data = words.data.tobytes()
            spelt = pa.array([data[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)], pa.binary()).cast(pa.string())
            columns = [spelt.take(pa.array(m, mask=m < 0)) for m in members.T]
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(text)), *columns, pa.array(counts, pa.int64())], ["lang", *names, "n"])

    schema = f"lang string, {', '.join(f'{w} string' for w in names)}, n long"
    counted = map_batches(texts, windows, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed_over = sum((F.grouping(w) for w in names), F.lit(0))
    sums = counted.rollup("lang", *names).agg(F.sum("n").alias("n"), summed_over.alias("summed_over"), F.grouping("lang").alias("all_langs"))
    words = F.array_compact(F.array(*names))
    # a beginning that reaches into the padding repeats a shorter one
    return sums.where((F.col("all_langs") == 0) & (F.size(words) + F.col("summed_over") == longest)).select("lang", words.alias("words"), "n")


def _whole(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP, absorbed: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a``
    times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times
    among the language's ``n`` words; the score 1000 a n / (l r), rounded down,
    is that of the weakest cut. A phrase within a longer one is left out if the
    longer one has ``absorbed`` percent of its occurrences. Phrases rank by
    score, then by ``a``, then by their bytes. A-Z count as a-z.

    A null or empty text has no words. Texts without a language count as
    "und". Repeated rows count each. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(column(docs, text).alias("text"), F.coalesce(column(docs, lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    texts = texts.where("text != ''").withColumn("key", F.xxhash64("lang"))
    counts = phrase_counts(texts, frequent_hashes(texts, least), longest).where((F.col("n") >= least) | (F.size("words") == 0))
    counts = work.save(counts.select("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), "words", "n"), "counts")
    known = counts.where("size > 0")
    phrases = known.where("size > 1").withColumnRenamed("n", "a")

    def part(name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = phrases.select("lang", "phrase", "words", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("l_part", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ")).withColumn(
        "r_part", F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " "))
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(total, "lang").select(
        "lang", "phrase", "a", "total", "cut", "l", "r",
        (_whole(F.col("a")) * 1000 * _whole(F.col("total"))).cast("decimal(38,0)").alias("over"), (_whole(F.col("l")) * _whole(F.col("r"))).cast("decimal(38,0)").alias("under"))
    weakest = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("weakest"))

    places = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda at: F.array_join(F.slice("words", at, length), " ")))))
    within = phrases.where("size > 2").select("lang", "a", places.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = weakest.join(within, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {int(absorbed)} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
