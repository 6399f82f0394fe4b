"""From raw documents to packed training sequences: filter, clean, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, folder of tables) and works on all documents
that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.llm import minhash, packing, quality, site_lines, winnowing
from aerisk.llm.tables import Workspace, read_table

#: Documents that score lower are dropped.
LEAST_QUALITY = 0.5
END_ID = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labels and documents."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    return quality.drop_low_quality(docs, labels, LEAST_QUALITY)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents of a source share, and documents of which nothing is left."""
    cleaned = site_lines.drop_site_lines(docs.withColumn("__filled", F.col("text").rlike(r"\S")))
    return cleaned.where(~F.coalesce(F.col("__filled") & ~F.col("text").rlike(r"\S"), F.lit(False))).drop("__filled")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with the folder's benchmark."""
    return winnowing.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and lay it out in sequences of at most 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each returns is written and read again by the next."""
    work = Workspace(spark, "corpus")
    docs, before = read_table(spark, folder, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, folder), f"stage{number}")
        if before is not None:
            work.drop(before)
        before = f"stage{number}"
    return docs
