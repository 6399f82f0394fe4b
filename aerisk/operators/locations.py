"""Location tables: dimension, manifest, risk per location and state, town coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.functions.numeric import exact_mean, mean_at_least
from aerisk.functions.text import title_case
from aerisk.rules import FinalWeights


def _representative(*cols: str):
    """Aggregate picking the row with the lowest patient_id, ties by zip, lat, lon; NULLs last."""
    ordered = []
    for i, c in enumerate(("patient_id", "zip", "lat", "lon")):
        ordered += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_k{i}")]
    return F.min(F.struct(*ordered, *[F.col(c).alias(c) for c in cols])).alias("_rep")


def dim_location(features: DataFrame) -> DataFrame:
    """One row per location with a city: representative city, state, zip and coordinates."""
    picked = features.filter(F.col("city").isNotNull()).groupBy("location_id").agg(
        _representative("city", "state", "zip", "lat", "lon")
    )
    return picked.select("location_id", *[F.col(f"_rep.{c}").alias(c) for c in ("city", "state", "zip", "lat", "lon")])


def location_manifest(rows: DataFrame) -> DataFrame:
    """Per (location_id, city, state): a representative zip and coordinates and the row count."""
    grouped = rows.filter(F.col("location_id").isNotNull()).groupBy("location_id", "city", "state").agg(
        _representative("zip", "lat", "lon"), F.count(F.lit(1)).alias("patient_count")
    )
    return grouped.select(
        "location_id", "city", "state", *[F.col(f"_rep.{c}").alias(c) for c in ("zip", "lat", "lon")],
        "patient_count",
    ).orderBy(F.col("patient_count").desc(), F.col("location_id").asc())


def location_risk(current: DataFrame, dim: DataFrame, w: FinalWeights = FinalWeights()) -> DataFrame:
    """Per location: current patients, exact mean score (2 dp), level counts, band of the mean.

    The dimension has one row per location, so AQE broadcasts it once its
    measured size is known; the current scores are never collected.
    """
    located = dim.filter(F.col("city").isNotNull() & F.col("state").isNotNull()).select("location_id", "city", "state")
    joined = current.select("location_id", "final_risk_score", "final_risk_level").join(located, "location_id")
    lvl = F.col("final_risk_level")
    agg = joined.groupBy("location_id", "city", "state").agg(
        exact_mean("final_risk_score", 2).alias("avg_risk_score"),
        F.when(mean_at_least("final_risk_score", w.high_at), "high")
        .when(mean_at_least("final_risk_score", w.medium_at), "medium")
        .otherwise("low").alias("dominant_risk"),
        F.count(F.lit(1)).alias("patient_count"),
        F.count_if(lvl == "high").alias("high_count"),
        F.count_if(lvl == "medium").alias("medium_count"),
        F.count_if(lvl == "low").alias("low_count"),
    )
    return agg.orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("location_id").asc())


def state_risk(location_risk_df: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded location means (2 dp), total patients, location count."""
    return location_risk_df.agg(
        exact_mean("avg_risk_score", 2).alias("state_avg_risk_score"),
        F.coalesce(F.sum("patient_count"), F.lit(0)).cast("long").alias("total_patients"),
        F.count(F.lit(1)).alias("location_count"),
    )


def high_risk_towns(location_risk_df: DataFrame) -> DataFrame:
    """Locations with any high-risk patient, most high-risk patients first; no limit."""
    return location_risk_df.filter(F.col("high_count") > 0).select(
        "location_id", "city", "state", "high_count", "patient_count", "avg_risk_score"
    ).orderBy(F.col("high_count").desc(), F.col("avg_risk_score").desc_nulls_last(), F.col("location_id").asc())


def active_locations(dim: DataFrame, current: DataFrame) -> DataFrame:
    """Dimension rows with a city and at least one current score, by city."""
    seen = current.select("location_id").filter(F.col("location_id").isNotNull())
    return dim.filter(F.col("city").isNotNull()).select("location_id", "city").join(
        seen, "location_id", "left_semi"
    ).orderBy("city", "location_id")


COVERAGE_FIELDS = ("location_id", "avg_risk_score", "dominant_risk", "patient_count", "high_count",
                   "medium_count", "low_count")


def town_coverage(towns: DataFrame, location_risk_df: DataFrame) -> DataFrame:
    """Every listed town with its location risk row (matched on title-cased city) or no data."""
    keyed = location_risk_df.withColumn("_town", title_case(F.trim(F.col("city")))).filter(F.col("_town").isNotNull())
    best = keyed.groupBy("_town").agg(
        F.min(F.struct((-F.col("patient_count")).alias("_neg"), *[F.col(c) for c in COVERAGE_FIELDS])).alias("_m")
    )
    matched = towns.select(F.col("city").alias("town")).join(
        best, F.col("town") == F.col("_town"), "left"
    )
    return matched.select(
        "town",
        F.col("_m").isNotNull().alias("has_data"),
        *[F.col(f"_m.{c}").alias(c) for c in COVERAGE_FIELDS],
    )
