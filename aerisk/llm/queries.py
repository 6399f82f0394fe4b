"""The text jobs over a folder of tables: each reads whole tables and returns an operator's result in plain columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.llm import host_reputation, packing, phrases, quality, ranked_search, repeats, secret_scan, site_lines, toxicity, vector_search, warc, winnowing
from aerisk.llm.host_reputation import Rule
from aerisk.llm.tables import Workspace, read_table

#: The id that ends a document in packed sequences.
END_ID = 2
URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def _remainder(doc_id: str, modulus: int) -> Column:
    """Splits documents into parts that don't depend on anything but their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by its host's reputation."""
    pages = read_table(spark, folder, "pages")
    outcomes = host_reputation.page_outcomes(pages, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    labels = read_table(spark, folder, "labels").where(_remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that over a hundredth of their source's documents share, but for one copy of each."""
    return site_lines.drop_site_lines(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages say of each: size, digest, and which page holds the same payload."""
    path = Workspace(spark, "warc").path("pages")
    warc.write_archive(read_table(spark, folder, "pages"), path)

    def page(name: str) -> Column:
        return F.substring(name, len(warc.RECORD_ID) + 1, 20).try_cast("bigint")

    return warc.read_archive(spark, path, data=False).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    by_form = F.filter("secrets", lambda span: span["kind"] != secret_scan.TOKEN.kind)

    def place(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(form.kind) for form in secret_scan.FORMS], F.sha2(F.array_join(F.transform(by_form, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document also stand in a benchmark item, ten or more in a row."""
    found = winnowing.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words",
        F.aggregate("leaks", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("leaked_items"), ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the labels is held out."""
    labels = read_table(spark, folder, "labels").where(_remainder("doc_id", 4) != 2).select("doc_id", "quality")
    scores = quality.quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens; ids are given by their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer, end_id=END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five other embeddings closest to every fiftieth one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language, of two to five words."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes or more that stand elsewhere too."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), keep=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    found = ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
