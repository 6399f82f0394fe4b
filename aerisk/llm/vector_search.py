"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors has a list per dimension, sorted by that component. A
query walks all lists at once, from the end that its own component favours,
and scores the vectors it meets in full. What the lists hold at the depth
reached bounds the score of every vector not yet met; once that bound is below
the k-th best score, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, column, map_batches

#: Queries that are sent to the executors at once, about; vectors whose lists are sorted together.
QUERY_BLOCK, VECTOR_BLOCK = 4_000, 16_384
#: Entries read from each list at first; each further step reads four times as deep.
FIRST_DEPTH = 16


class SortedLists:
    """A block of vectors (one per row) with the order of rows by each component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.up = np.argsort(rows, axis=0, kind="stable").T
        self.values = np.take_along_axis(rows, self.up.T, 0).T

    def best(self, query: np.ndarray, own: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best rows but ``own``, ties to smaller ids; those below ``floor`` may be missing."""
        used = np.flatnonzero(query)
        high = query[used] > 0
        size, depth = len(self.ids), FIRST_DEPTH
        while True:
            depth = min(depth, size)
            if depth == size or not len(used):
                met = np.arange(size)
            else:
                seen = np.zeros(size, bool)
                seen[self.up[used[high], size - depth :]] = True
                seen[self.up[used[~high], :depth]] = True
                met = np.flatnonzero(seen)
            met = met[self.ids[met] != own]
            scores = self.rows[met] @ query
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                top = np.flatnonzero(scores >= max(least, floor))
                top = top[np.lexsort((self.ids[met[top]], -scores[top]))[:k]]
            else:
                least, top = -np.inf, np.lexsort((self.ids[met], -scores))
            if depth == size or not len(used):
                return self.ids[met[top]], scores[top]
            bound = np.where(high, self.values[used, size - depth], self.values[used, depth - 1]) @ query[used]
            if bound < max(least, floor):
                return self.ids[met[top]], scores[top]
            depth *= 4


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x) as doubles; one row per id, unusable vectors left out."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(column(vectors, vec_id).cast("long").alias("vec_id"), column(vectors, vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(usable)
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def nearest(vectors: DataFrame, queries: str, *, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors with the highest inner product, for each query.

    ``queries`` is a condition on ``vec_id`` that picks the queries. Components
    count as floor(``scale`` * x), so scores are whole numbers and exact below
    2^53; ties go to the smaller id. Vectors that are null or hold a null or
    non-finite component take no part; one of another length than the query's
    isn't compared with it. Of rows that share an id the greatest vector counts.

    All vectors are read once for each block of queries.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    rows = work.save(whole_numbers(vectors, vec_id, vector, scale), "vectors")
    asked = rows.where(queries)
    blocks = asked.count() // QUERY_BLOCK + 1
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        mine = vectors.sparkSession.sparkContext.broadcast(_by_length(part.column("vec_id").to_numpy(), part.column("vector").combine_chunks()))
        found.append(work.save(map_batches(rows, _searcher(mine, k), "query_id long, vec_id long, score long"), f"block{block}"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(ids: np.ndarray, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    sizes, values = np.diff(np.asarray(vectors.offsets)), np.asarray(vectors.flatten())
    starts = np.cumsum(sizes) - sizes
    return {int(n): (ids[sizes == n], values[starts[sizes == n][:, None] + np.arange(n)]) for n in np.unique(sizes)}


def _searcher(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for block in _blocks(batches):
            for size, (ids, rows) in _by_length(np.asarray(block.column("vec_id")), block.column("vector")).items():
                if size not in queries.value:
                    continue
                lists = SortedLists(ids, rows)
                for own, query in zip(*queries.value[size], strict=True):
                    before = best.get(own)
                    floor = before[1][-1] if before and len(before[1]) == k else -np.inf
                    names, scores = lists.best(query, own, k, floor)
                    if before:
                        names, scores = np.concatenate([before[0], names]), np.concatenate([before[1], scores])
                        order = np.lexsort((names, -scores))[:k]
                        names, scores = names[order], scores[order]
                    best[own] = names, scores
        if best:
            counts = [len(x) for x, _ in best.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(list(best), np.int64), counts)), pa.array(np.concatenate([x for x, _ in best.values()]).astype(np.int64)),
                pa.array(np.concatenate([s for _, s in best.values()]).astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined to blocks of ``VECTOR_BLOCK`` rows or a little more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= VECTOR_BLOCK:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)
