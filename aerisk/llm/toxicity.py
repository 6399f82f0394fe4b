"""Toxicity: logistic regression over hashed word n-grams, learned by FTRL-proximal.

Each weight has a learning rate of its own, and an L1 penalty keeps most of
them at zero, so the model is a short list of hashes and weights that every
executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.llm.examples import labelled_texts, with_scores
from aerisk.llm.tables import map_batches
from aerisk.llm.words import NOT_ALPHANUMERIC, HashSet, sequence_hashes, text_blocks, word_hashes

#: Labelled documents that the weights are learned from.
EXAMPLES = 8_000
#: (words, step) of the features: single words, pairs, and pairs around one skipped word.
GRAMS = ((1, 1), (2, 1), (2, 2))


def gram_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(32-bit hashes, text of each) of every n-gram, one kind after the other."""
    words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    for count, step in GRAMS:
        hashes = sequence_hashes(words, count, step) >> np.uint64(32)
        reach = (count - 1) * step
        inside = text[: len(hashes)] == text[reach : reach + len(hashes)]
        yield hashes[inside], text[: len(hashes)][inside]


@dataclass(frozen=True)
class SparseWeights:
    """Nonzero weights by feature hash; a feature counts once a text."""

    features: HashSet
    weights: np.ndarray
    base: float

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        pairs = []
        for hashes, text in gram_hashes(data, offsets):
            at, rank = self.features.find(hashes)
            pairs.append(text[at] * len(self.weights) + rank)
        pairs = np.unique(np.concatenate(pairs))
        width = max(1, len(self.weights))
        total = self.base + np.bincount(pairs // width, self.weights[pairs % width] if len(pairs) else None, len(offsets) - 1)
        return 1 / (1 + np.exp(-total))


def learn_weights(features: list[np.ndarray], labels: np.ndarray, *, passes: int = 20, rate: float = 1.0, smooth: float = 1.0,
                  l1: float = 2.0, l2: float = 0.1, least: int = 3) -> SparseWeights:
    """FTRL-proximal over the distinct feature hashes of each text; features of fewer than ``least`` texts are left out."""
    known, count = np.unique(np.concatenate([*features, np.zeros(0, np.uint64)]), return_counts=True)
    known = HashSet(known[count >= least])
    rows = [known.find(f)[1] for f in features]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    base = start = float(np.log(prior / (1 - prior)))
    z, n = np.zeros(len(known.values)), np.zeros(len(known.values))
    seen = 0.0

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for row, label in zip(rows, labels, strict=True):
            own_z, own_n = z[row], n[row]
            own = weight(own_z, own_n)
            slope = 1 / (1 + np.exp(-(base + own.sum()))) - label
            square = slope * slope
            z[row] = own_z + slope - (np.sqrt(own_n + square) - np.sqrt(own_n)) / rate * own
            n[row] = own_n + square
            seen += square
            base -= rate / (smooth + np.sqrt(seen)) * slope
    final = weight(z, n)
    if not len(labels):
        base = start
    used = final != 0
    return SparseWeights(HashSet(known.values[used]), final[used], base)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, limit: int = EXAMPLES, doc_id: str = "doc_id", text: str = "text") -> SparseWeights:
    """Weights learned from at most ``limit`` labelled documents, in the order of a hash of their ids."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                grams = [np.concatenate(x) for x in zip(*gram_hashes(data, offsets), strict=True)]
                pairs = np.unique((grams[1].astype(np.uint64) << np.uint64(32)) | grams[0])
                bounds = np.searchsorted(pairs >> np.uint64(32), np.arange(last - first + 1))
                own = [pairs[a:b].astype(np.uint32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("turn"), part.column("label"), pa.array(own, pa.binary())], ["turn", "label", "features"])

    examples = labelled_texts(docs, labels, limit, doc_id=doc_id, text=text).select(F.xxhash64("id", F.lit(7)).alias("turn"), "label", "text")
    found = map_batches(examples, features, "turn long, label int, features binary").toArrow()
    found = found.take(pa.compute.sort_indices(found, [("turn", "ascending"), ("features", "ascending")]))
    rows = [np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) for x in found.column("features")]
    return learn_weights(rows, np.array(found.column("label").to_pylist(), float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, limit: int = EXAMPLES, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a whole text is labelled 1 in ``labels`` (doc_id, label).

    ``keep`` names the columns to return with it (``doc_id`` unless given). The
    score depends on the text alone; a null text counts as empty. Without any
    labels all scores are 0.5.
    """
    return with_scores(docs, learn_toxicity(docs, labels, limit=limit, doc_id=doc_id, text=text), keep or [doc_id], text)
