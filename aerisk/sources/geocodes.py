"""Geocodes of locations: kept as a table, which may start from a cache in one JSON object keyed by location id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk import schemas
from aerisk.sources.latest_table import LatestTable

CACHE_MAP = T.MapType(T.StringType(), schemas.GEOCODE_ENTRY)


def geocodes_from_json(cache: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per cached location; missing or null fields are NULL."""
    parsed = cache.select(F.explode(F.from_json(F.col(value_col), CACHE_MAP)).alias("location_id", "g"))
    return parsed.select(
        "location_id", F.col("g.latitude").alias("latitude"), F.col("g.longitude").alias("longitude"),
        F.col("g.timezone").alias("timezone"), F.col("g.resolved_name").alias("resolved_name"),
    )


def read_geocodes(spark: SparkSession, path: str | None) -> DataFrame:
    """The cache file at ``path`` (one JSON object); a missing file gives no rows."""
    if path is None or not _exists(spark, path):
        return spark.createDataFrame([], schemas.GEOCODE)
    text = spark.read.option("wholetext", True).text(path)
    return geocodes_from_json(text)


def geocode_table(spark: SparkSession, path: str) -> LatestTable:
    """The kept geocodes, one row for each location; a merge of new ones writes only the buckets they fall into."""
    return LatestTable(spark, path, schemas.GEOCODE, "location_id", ())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
