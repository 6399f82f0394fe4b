"""Quality classifier: gradient-boosted trees over histograms of document statistics.

Trees are complete and kept as flat arrays, so that a batch of documents goes
down all of them by numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.llm.examples import labelled_texts, with_scores
from aerisk.llm.tables import column, map_batches
from aerisk.llm.words import SPACE, word_hashes

#: Labelled documents that the trees are fitted on.
EXAMPLES = 20_000

#: Kinds of bytes whose shares describe a text.
KINDS = {
    "capital": bytes(range(0x41, 0x5B)), "digit": b"0123456789", "stop": b".,;:?'\"()-", "shout": b"!", "bar": b"|",
    "sign": b"#$%&*+/<=>@[\\]^_`{}~", "newline": b"\n", "space": b" \t\r\v\f", "multibyte": bytes(range(0x80, 0x100)),
}
_KIND = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[list(_bytes)] = _number
STATISTICS = ("log_bytes", "log_words", "bytes_per_word", "distinct_words", "repeated_words", "distinct_pairs", *KINDS)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for an empty one."""
    words, bounds = word_hashes(data, offsets, SPACE)
    kind = _KIND[data]
    out = np.zeros((len(offsets) - 1, len(STATISTICS)))
    for row, (a, b, first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        size, count = b - a, last - first
        if size:
            out[row, -len(KINDS) :] = np.bincount(kind[a:b], minlength=len(KINDS) + 1)[1:] / size
        if count:
            own = words[first:last]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            ordered, ordered_pairs = np.sort(own), np.sort(pairs)
            out[row, :6] = (
                np.log1p(size), np.log1p(count), size / count, (1 + np.count_nonzero(ordered[1:] != ordered[:-1])) / count,
                np.count_nonzero(own[1:] == own[:-1]) / count, (1 + np.count_nonzero(ordered_pairs[1:] != ordered_pairs[:-1])) / count)
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: split feature and bin by tree and node, values by tree and leaf."""

    edges: list[np.ndarray]
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, j], "left") for j, e in enumerate(self.edges)], 1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        bins, every = self.bins(rows), np.arange(len(rows))
        total = np.full(len(rows), self.base)
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (bins[every, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.probability(statistics(data, offsets))


def fit_trees(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              smooth: float = 2.0, least: float = 1.0) -> BoostedTrees:
    """Boosting on the logistic loss. A leaf needs a curvature of ``least``. Without both labels all scores are the labels' rate."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0) for j in range(rows.shape[1])]
    inner, base = (1 << depth) - 1, float(np.log(prior / (1 - prior)))
    model = BoostedTrees(edges, np.zeros((0, inner), np.int64), np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return model
    binned, total = model.bins(rows), np.full(len(rows), base)
    features, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, bins)  # by default all rows go left
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            best = np.full(count, 1e-6)
            for j in range(rows.shape[1]):
                cell = (node - first) * (bins + 1) + binned[:, j]
                g, h = (np.bincount(cell, w, count * (bins + 1)).reshape(count, -1).cumsum(1) for w in (slope, curve))
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + smooth) + right_g**2 / (right_h + smooth) - g[:, -1:] ** 2 / (h[:, -1:] + smooth)
                gain[(h < least) | (right_h < least)] = 0
                at = gain.argmax(1)
                top = gain[np.arange(count), at]
                better = np.flatnonzero(top > best)
                best[better], feature[first + better], limit[first + better] = top[better], j, at[better]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[node]] > limit[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        value = rate * g / (h + smooth)
        total += value[node - inner]
        features.append(feature)
        limits.append(limit)
        values.append(value)
    return BoostedTrees(edges, np.array(features), np.array(limits), np.array(values), base)


def fit_quality(docs: DataFrame, labels: DataFrame, *, limit: int = EXAMPLES, doc_id: str = "doc_id", text: str = "text") -> BoostedTrees:
    """Trees fitted on at most ``limit`` labelled documents; only their statistics reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from aerisk.llm.words import text_blocks

        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                rows = statistics(data, offsets)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["id", "label", "row"])

    examples = labelled_texts(docs, labels, limit, doc_id=doc_id, text=text)
    found = map_batches(examples.select(F.col("id").cast("string"), "label", "text"), measure, "id string, label int, row array<double>")
    found = sorted(found.toArrow().to_pylist(), key=lambda x: (x["id"], x["row"]))
    return fit_trees(np.array([x["row"] for x in found]).reshape(-1, len(STATISTICS)), np.array([x["label"] for x in found], float))


def quality_scores(docs: DataFrame, labels: DataFrame, *, limit: int = EXAMPLES, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a whole text is labelled 1 in ``labels`` (doc_id, label).

    ``keep`` names the columns to return with it (``doc_id`` unless given). The
    score depends on the text alone; a null text counts as empty. Without any
    labels all scores are equal.
    """
    return with_scores(docs, fit_quality(docs, labels, limit=limit, doc_id=doc_id, text=text), keep or [doc_id], text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, with their own columns."""
    model = fit_quality(docs, labels, doc_id=doc_id, text=text)
    rows = docs.select(F.struct(*[column(docs, c) for c in docs.columns]).alias("document"), column(docs, text).alias("text"))
    return with_scores(rows, model, ["document"], "text").where(F.col("score") >= least).select("document.*")
