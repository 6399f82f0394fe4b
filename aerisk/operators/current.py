"""Latest score per patient, as of now or strictly before a cut-off.

The latest row is chosen with ``max(struct(order keys..., row))`` in a grouped
aggregate rather than a ``row_number`` window: the aggregate combines map-side,
so each task ships at most one row per patient to the shuffle, and a patient
with a huge share of the score rows does not land whole in one task. Struct
ordering puts NULL below any value, which is "descending, NULLs last".
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions.dates import ts_literal
from aerisk.sources.latest_table import LatestTable

ORDER_KEYS = ("event_time", "kafka_timestamp", "event_id", "final_risk_score")


def latest_per(df: DataFrame, key: str | list[str], order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """One row per ``key``: the row first by ``order`` descending, NULLs last."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + tuple(rest)]).select(*df.columns)


def latest_events(events: DataFrame, *within: Column) -> DataFrame:
    """Each location's newest events (also for each value of ``within``), ties included.

    All patients of a location share its events, so their latest scores come
    from these rows alone, and older events needn't be joined to patients.
    """
    newest = Window.partitionBy("location_id", *within).orderBy(
        *[F.col(c).desc_nulls_last() for c in ("event_time", "kafka_timestamp", "event_id")])
    return events.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score row per patient, however old."""
    return latest_per(scores.select(*schemas.SCORES.fieldNames()), "patient_id")


def newest_events(events: DataFrame, count: int) -> DataFrame:
    """The first ``count`` events by time, broker time and id, and all that equal one of them in these."""
    keys = [F.col(c).alias(f"_{c}") for c in ORDER_KEYS[:3]]
    newest = events.select(*keys).orderBy(*[F.col(f"_{c}").desc_nulls_last() for c in ORDER_KEYS[:3]]).limit(count)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_KEYS[:3]])
    return events.join(F.broadcast(newest), same, "left_semi")


def current_score_table(spark: SparkSession, path: str, patients: int = 0) -> LatestTable:
    """The table of current scores, kept between cycles, with a bucket for each half million ``patients``."""
    return LatestTable(spark, path, schemas.SCORES, "patient_id", ORDER_KEYS, buckets=1 + patients // 500_000)


def score_changes(table: LatestTable) -> DataFrame:
    """Per merge and patient whose current score it added or changed: the score after and before."""
    return table.changes().select(
        "merge", "patient_id", "row.event_time", "row.final_risk_score", "row.final_risk_level",
        F.col("before.event_time").alias("old_event_time"), F.col("before.final_risk_score").alias("old_score"),
        F.col("before.final_risk_level").alias("old_level"))


def scores_as_of(scores: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each patient's latest score row with ``event_time`` strictly before ``cutoff``."""
    before = scores.filter(F.col("event_time") < ts_literal(cutoff))
    return current_scores(before)


CURRENT_PATIENT_COLUMNS = (
    "patient_id", "location_id", "final_risk_level", "final_risk_score", "weather_risk_score", "aqi", "pm25",
    "ozone", "event_time", "age", "gender", "city", "state", "has_asthma", "has_copd", "uses_oxygen",
    "ehr_risk_score", "ehr_risk_level",
)


def current_patients(current: DataFrame, features: DataFrame) -> DataFrame:
    """Current scores with the patient's feature attributes (one row per feature row)."""
    attrs = features.select(
        "patient_id", "age", "gender", "city", "state", "has_asthma", "has_copd", "uses_oxygen",
        "ehr_risk_score", "ehr_risk_level",
    )
    score = current.select(
        "patient_id", "location_id", "final_risk_level", "final_risk_score", "weather_risk_score", "aqi",
        "pm25", "ozone", "event_time",
    )
    return score.join(attrs, "patient_id").select(*CURRENT_PATIENT_COLUMNS)
