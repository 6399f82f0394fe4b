"""The location manifest: one sorted CSV file written by the batch job, read by the producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.sources.sinks import write_single_csv

def manifest_order() -> list:
    return [F.col("patient_count").desc(), F.col("location_id").asc()]


class EmptyManifestError(ValueError):
    """No manifest row passed the filters."""


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one header CSV file in manifest order."""
    write_single_csv(manifest, path, manifest_order())


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """The manifest CSV with every column as text."""
    text_schema = ", ".join(f"`{n}` STRING" for n in schemas.MANIFEST.fieldNames())
    return spark.read.option("header", True).schema(text_schema).csv(path)


def filter_manifest(text_rows: DataFrame, min_patient_count: int = 1) -> DataFrame:
    """Rows with a non-empty id and at least ``min_patient_count`` patients (blank counts 0)."""
    count = F.coalesce(F.nullif(F.trim(F.col("patient_count")), F.lit("")).try_cast("long"), F.lit(0))
    kept = text_rows.filter(F.col("location_id").isNotNull() & (F.col("location_id") != ""))
    kept = kept.withColumn("patient_count", count).filter(F.col("patient_count") >= min_patient_count)
    return kept.select(
        "location_id", "city", "state", "zip",
        F.col("lat").try_cast("double").alias("lat"), F.col("lon").try_cast("double").alias("lon"),
        "patient_count",
    )


def read_manifest(spark: SparkSession, path: str, min_patient_count: int = 1) -> DataFrame:
    """The producer's location list; an error when no location is kept."""
    kept = filter_manifest(read_manifest_text(spark, path), min_patient_count)
    if kept.isEmpty():
        raise EmptyManifestError(f"no manifest row at {path} has patient_count >= {min_patient_count}")
    return kept
