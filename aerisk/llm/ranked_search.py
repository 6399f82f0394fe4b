"""Ranked search for the words of many queries at once, term at a time with a limited set of accumulators.

Each task keeps the postings of its own documents for the queries' terms. It
takes the terms of a query from the rarest on and adds what each is worth to
the documents' accumulators. Once the terms that remain can't lift a new
document to the k-th best partial score, no accumulator is added any more; the
existing ones are still updated to their exact scores. The best of each task
then compete for the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.llm.tables import Workspace, column, map_batches
from aerisk.llm.words import NOT_ALPHANUMERIC, HashSet, text_blocks, word_hashes

TOP = 50
#: Characters of query text whose terms are sent to the executors at once.
BLOCK_CHARS = 32_000_000
#: Postings that a task gathers before it ranks their documents.
BLOCK_POSTINGS = 2_000_000


@dataclass(frozen=True)
class Weighting:
    """How repeats and length count: ``saturation`` / 10 occurrences earn half of a term's worth in a document of mean length; ``length_percent`` of that grows with the length."""

    saturation: int = 20
    length_percent: int = 50


class Postings:
    """Occurrences of known terms in a block of texts: (term, text, count) by term, and each text's length in terms."""

    def __init__(self, terms: HashSet, data: np.ndarray, offsets: np.ndarray):
        words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
        self.lengths = np.diff(bounds)
        at, term = terms.find(words)
        text = np.searchsorted(bounds, at, "right") - 1
        pairs, self.counts = np.unique(term * len(self.lengths) + text, return_counts=True)
        self.terms, self.texts = np.divmod(pairs, max(1, len(self.lengths)))


class Queries:
    """Queries with the ranks of their distinct terms. Rows that share an id are one query."""

    def __init__(self, rows: pa.Table):
        ids, hashes = [], []
        texts = rows.column(1).combine_chunks()
        for first, last, data, offsets in text_blocks(texts):
            words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
            ids.append(np.repeat(np.arange(first, last), np.diff(bounds)))
            hashes.append(words)
        found = rows.column(0).combine_chunks().dictionary_encode("encode")
        self.ids, self.id_type = found.dictionary.to_pylist(), rows.column(0).type
        self.terms = HashSet(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64))
        self.own: list[np.ndarray] = [np.zeros(0, np.int64)] * len(self.ids)
        if hashes:
            query = found.indices.to_numpy(zero_copy_only=False)[np.concatenate(ids)]
            rank = np.searchsorted(self.terms.values, np.concatenate(hashes))
            for q in range(len(self.ids)):
                self.own[q] = np.unique(rank[query == q])


def term_statistics(texts: DataFrame, terms: HashSet) -> tuple[int, int, np.ndarray]:
    """(documents with terms, their terms with repeats, documents that hold each known term)."""
    known = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, held = 0, 0, np.zeros(len(known.value.values), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(1)):
                own = Postings(known.value, data, offsets)
                documents += int((own.lengths > 0).sum())
                length += int(own.lengths.sum())
                held += np.bincount(own.terms, minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, (-1, -2))), pa.array(np.append(held[some], (documents, length)))], ["term", "n"])

    counted = map_batches(texts, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = counted.column("term").to_numpy(), counted.column("n").to_numpy()
    held = np.zeros(len(terms.values), np.int64)
    held[term[term >= 0]] = n[term >= 0]
    return int(n[term == -1].sum()), int(n[term == -2].sum()), held


def best_documents(first: np.ndarray, texts: np.ndarray, worth: np.ndarray, terms: np.ndarray, size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of the accumulators after all ``terms``, rarest first; the ``top`` best are among them.

    ``first`` says where each term's postings begin among (``texts``, ``worth``).
    """
    most = np.array([worth[first[t] : first[t + 1]].max(initial=0) for t in terms], np.int64)
    left = np.cumsum(most[::-1])[::-1]
    score, open_to_all = np.zeros(size, np.int64), True
    for term, bound in zip(terms, left, strict=True):
        own, earned = texts[first[term] : first[term + 1]], worth[first[term] : first[term + 1]]
        if open_to_all:
            partial = score[score > 0]
            open_to_all = len(partial) < top or np.partition(partial, -top)[-top] <= bound
        if not open_to_all:
            known = score[own] > 0
            own, earned = own[known], earned[known]
        score[own] += earned
    found = np.flatnonzero(score)
    return found, score[found]


def rank_documents(docs: DataFrame, queries: DataFrame, *, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
                   top: int = TOP, weighting: Weighting = Weighting(), block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents for each query with a score above 0, equal ones by ascending id.

    Terms are runs of letters and digits, A-Z count as a-z. A query's distinct
    terms count once each: its weight, which falls with the share of documents
    that hold it, times what its repeats earn in a document of that length.
    Scores are whole numbers, so they don't depend on the order of sums.

    A null or empty text has no terms: such a document is never found, such a
    query finds nothing. Queries that share an id (or have none) are one query.
    Document ids are whole numbers; rows that repeat one are ranked each, and a
    null id comes first among equals.
    """
    spark = docs.sparkSession
    texts = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).alias("text"))
    asked = queries.select(column(queries, query_id).alias("query_id"), column(queries, query_text).alias("text")).where("text is not null")
    blocks = int((asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) + 1
    schema = T.StructType([asked.schema["query_id"], *T.StructType.fromDDL("doc_id long, score long").fields])
    work = Workspace(spark, "search") if blocks > 1 else None
    found = None
    for block in range(blocks):
        part = asked if blocks == 1 else asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        best = map_batches(texts, _ranker(texts, Queries(part.toArrow()), top, weighting), schema)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")
        best = best if work is None else work.save(best, f"block{block}")
        found = best if found is None else found.union(best)
    return found


def _ranker(texts: DataFrame, queries: Queries, top: int, weighting: Weighting):
    documents, length, held = term_statistics(texts, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rarest_first = [own[np.lexsort((own, -weights[own]))] for own in queries.own]
    shared = texts.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, weights, rarest_first))
    query_type = queries.id_type

    def ranked(ids: pa.Array, parts: list[Postings]) -> Iterator[pa.RecordBatch]:
        names, terms, weights, asked = shared.value
        starts = np.cumsum([0, *(len(p.lengths) for p in parts)])
        sizes = np.concatenate([p.lengths for p in parts])
        term, count = np.concatenate([p.terms for p in parts]), np.concatenate([p.counts for p in parts])
        text = np.concatenate([p.texts + s for p, s in zip(parts, starts, strict=False)])
        order = np.argsort(term, kind="stable")
        term, text, count = term[order], text[order], count[order]
        norm = 100 - weighting.length_percent + weighting.length_percent * sizes[text] * documents // max(1, length)
        worth = weights[term] * (1_000_000_000 * count // (1000 * count + weighting.saturation * norm))
        first = np.searchsorted(term, np.arange(len(terms.values) + 1))
        number = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        for name, own in zip(names, asked, strict=True):
            documents_found, score = best_documents(first, text, worth, own, len(sizes), top)
            best = np.lexsort((number[documents_found], -score))[:top]
            if len(best):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(best), query_type), ids.take(pa.array(documents_found[best])), pa.array(score[best])], ["query_id", "doc_id", "score"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held_back = [], [], 0
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                parts.append(Postings(shared.value[1], data, offsets))
                ids.append(batch.column(0).slice(first, last - first))
                held_back += len(parts[-1].terms)
                if held_back >= BLOCK_POSTINGS:
                    yield from ranked(pa.concat_arrays(ids), parts)
                    ids, parts, held_back = [], [], 0
        if parts:
            yield from ranked(pa.concat_arrays(ids), parts)

    return rank
