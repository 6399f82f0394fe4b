"""What the text classifiers share: a bounded labelled sample to learn from, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.llm.tables import column, map_batches
from aerisk.llm.words import text_blocks


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(label, text) of at most ``limit`` labelled documents, picked by a hash of their ids.

    ``labels``: (doc_id, label); labels other than 0 and 1 are ignored, and 1
    wins where rows disagree. The picked ids are few enough to broadcast.
    """
    known = labels.toDF("id", "label").where("label in (0, 1) and id is not null").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.select(column(docs, doc_id).alias("id"), column(docs, text).alias("text")).join(F.broadcast(picked), "id").select("id", "label", "text")


def with_scores(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], keep: list[str], text: str) -> DataFrame:
    """The columns ``keep`` and ``score``, given by a function of the bytes and offsets of whole texts."""
    rows = docs.select(*[column(docs, c) for c in dict.fromkeys([*keep, text])])
    rule = docs.sparkSession.sparkContext.broadcast(score)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(text)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(rule.value(data, offsets), pa.float64())], [*keep, "score"])

    return map_batches(rows, apply, T.StructType([*(rows.schema[c] for c in keep), T.StructField("score", T.DoubleType())]))
