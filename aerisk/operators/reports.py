"""Reports over the score table: pollutant trends, violations, exposure, transitions.

Readings are averaged over score rows (one per patient and event), so a
reading weighs by the size of the cohort it reached. These reports also take
readings with their number of patients instead, which are far fewer. Windows are
``event_time >= now - span`` with no upper bound. When the score table is
partitioned by ``event_date`` the window also prunes date partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.functions.dates import date_literal, hour_bucket, ts_literal
from aerisk.functions.numeric import exact_mean, mean_above
from aerisk.operators.current import current_scores, latest_per
from aerisk.operators.scoring import score_rows
from aerisk.rules import AQI_UNHEALTHY, OZONE_GUIDELINE, PM25_GUIDELINE

def score_order() -> tuple:
    """Newest score rows first: event time, broker time, event id, score; NULLs last."""
    return (
        F.col("event_time").desc_nulls_last(),
        F.col("kafka_timestamp").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        F.col("final_risk_score").desc_nulls_last(),
    )


def trailing_window(df: DataFrame, now: dt.datetime, hours: float, ts_col: str = "event_time") -> DataFrame:
    """Rows with ``ts >= now - hours`` (NULL excluded, no upper bound)."""
    cutoff = now - dt.timedelta(hours=hours)
    out = df.filter(F.col(ts_col) >= ts_literal(cutoff))
    if "event_date" in df.columns and ts_col == "event_time":
        out = out.filter(F.col("event_date") >= date_literal(cutoff.date()))
    return out


def pollutant_trend(scores: DataFrame, now: dt.datetime, location_id: str | None = None, hours: float = 24) -> DataFrame:
    """Hourly exact means: PM2.5 and ozone to 2 dp, AQI to 1 dp; empty hours absent."""
    rows = trailing_window(scores, now, hours)
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == F.lit(location_id))
    patients = F.col("patients") if "patients" in rows.columns else None
    return rows.groupBy(hour_bucket(F.col("event_time")).alias("hour")).agg(
        exact_mean("pm25", 2, patients).alias("avg_pm25"),
        exact_mean("ozone", 2, patients).alias("avg_ozone"),
        exact_mean("aqi", 1, patients).alias("avg_aqi"),
    ).orderBy("hour")


def location_exceedances(scores: DataFrame, now: dt.datetime, hours: float = 24) -> DataFrame:
    """Per location seen in the window: whether its exact means exceed each guideline."""
    return trailing_window(scores, now, hours).groupBy("location_id").agg(
        mean_above("pm25", PM25_GUIDELINE).alias("_pm25"),
        mean_above("ozone", OZONE_GUIDELINE).alias("_ozone"),
        mean_above("aqi", AQI_UNHEALTHY).alias("_aqi"),
    )


def threshold_violations(scores: DataFrame, now: dt.datetime, hours: float = 24) -> DataFrame:
    """One row: locations seen in the window and how many exceed each guideline on average."""
    per = location_exceedances(scores, now, hours)
    return per.agg(
        F.count(F.lit(1)).alias("total_locations"),
        F.count_if(F.col("_pm25")).alias("pm25_over_who"),
        F.count_if(F.col("_ozone")).alias("ozone_over_epa"),
        F.count_if(F.col("_aqi")).alias("aqi_unhealthy"),
    )


def violation_severity(violations: DataFrame) -> DataFrame:
    """Share of locations over each guideline with a severity band; no rows without locations."""
    long = violations.filter(F.col("total_locations") > 0).select(
        "total_locations",
        F.expr("stack(3, 'PM2.5', pm25_over_who, 'Ozone', ozone_over_epa, 'AQI', aqi_unhealthy) as (pollutant, locations)"),
    )
    share = F.col("locations").cast("double") / F.col("total_locations").cast("double")
    return long.select(
        "pollutant",
        F.col("locations").cast("long").alias("locations"),
        share.alias("share"),
        F.when(share >= 0.5, "high").when(share >= 0.2, "medium").otherwise("low").alias("severity"),
    )


def weather_by_location(scores: DataFrame, now: dt.datetime, hours: float = 24) -> DataFrame:
    """Per location over the window: exact means (1 dp), max AQI and score-row count."""
    return trailing_window(scores, now, hours).groupBy("location_id").agg(
        exact_mean("aqi", 1).alias("avg_aqi"),  # all readings of a location weigh the same
        F.max("aqi").alias("max_aqi"),
        exact_mean("pm25", 1).alias("avg_pm25"),
        exact_mean("ozone", 1).alias("avg_ozone"),
        exact_mean("temperature_c", 1).alias("avg_temp_c"),
        exact_mean("humidity", 1).alias("avg_humidity"),
        score_rows(scores).alias("events"),
    ).orderBy(F.col("avg_aqi").desc_nulls_last(), F.col("location_id").asc())


def worst_air_locations(weather: DataFrame, limit: int = 15) -> DataFrame:
    """The first ``limit`` rows of :func:`weather_by_location` in its order."""
    return weather.orderBy(F.col("avg_aqi").desc_nulls_last(), F.col("location_id").asc()).limit(limit)


def exposure_ranking(scores: DataFrame, current: DataFrame, now: dt.datetime, limit: int = 15,
                     hours: float = 24) -> DataFrame:
    """Locations by rounded mean AQI x current patients there, highest first."""
    air = trailing_window(scores, now, hours).groupBy("location_id").agg(
        exact_mean("aqi", 1).alias("avg_aqi"), exact_mean("pm25", 1).alias("avg_pm25")
    )
    people = current.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.countDistinct("patient_id").alias("patient_count")
    )
    joined = air.join(people, "location_id").filter(F.col("patient_count") > 0)
    exposure = F.round(F.col("avg_aqi").cast("decimal(20,1)") * F.col("patient_count"), 1).cast("double")
    return joined.select(
        "location_id", "avg_aqi", "avg_pm25", "patient_count", exposure.alias("exposure_score")
    ).orderBy(F.col("exposure_score").desc_nulls_last(), F.col("location_id").asc()).limit(limit)


def _figures(report: DataFrame, name: str) -> DataFrame:
    """A report in long form: one row per row and numeric column, NULLs included."""
    label = next((c for c in ("pollutant", "final_risk_level") if c in report.columns), None)
    keys = {"hour": "timestamp", "location_id": "string"}
    ids = [(F.col(k) if k in report.columns else F.lit(None).cast(t)).alias(k) for k, t in keys.items()]
    numbers = [c for c in report.columns if c not in (*keys, label, "severity")]
    tagged = report.select(F.lit(name).alias("report"), *ids, (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
                           *[F.col(c).cast("double").alias(c) for c in numbers])
    return tagged.unpivot(["report", "hour", "location_id", "label"], numbers, "measure", "value")


def daily_figures(scores: DataFrame, now: dt.datetime) -> DataFrame:
    """All figures of the 24-hour reports as (report, hour, location_id, label, measure, value) rows."""
    violations = threshold_violations(scores, now)
    weather = weather_by_location(scores, now)
    reports = {
        "pollutant_trend": pollutant_trend(scores, now),
        "hourly_risk_trend": hourly_risk_trend(scores, now),
        "threshold_violations": violations,
        "violation_severity": violation_severity(violations),
        "weather_by_location": weather,
        "worst_air_locations": worst_air_locations(weather),
        "exposure_ranking": exposure_ranking(scores, current_scores(scores), now),
    }
    return reduce(DataFrame.unionByName, [_figures(report, name) for name, report in reports.items()])


def recent_events(scores: DataFrame, limit: int = 200) -> DataFrame:
    """Newest score rows for the live feed (no patient id)."""
    return scores.orderBy(*score_order()).limit(limit).select(
        "event_time", "kafka_timestamp", "location_id", "aqi", "pm25", "ozone", "temperature_c",
        "weather_risk_score", "final_risk_score", "final_risk_level",
    )


def risk_distribution(current: DataFrame) -> DataFrame:
    """Current patients per final level, absent levels as 0, plus a total."""
    lvl = F.col("final_risk_level")
    counts = current.agg(
        F.count_if(lvl == "high").alias("high"),
        F.count_if(lvl == "medium").alias("medium"),
        F.count_if(lvl == "low").alias("low"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        F.expr("stack(4, 'high', high, 'medium', medium, 'low', low, 'total', total) as (final_risk_level, patients)")
    ).select("final_risk_level", F.col("patients").cast("long"))


def risk_transitions(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Patient counts per (from_level, to_level); no earlier score gives 'new'."""
    before = earlier.select("patient_id", F.col("final_risk_level").alias("_from"))
    joined = current.select("patient_id", F.col("final_risk_level").alias("to_level")).join(before, "patient_id", "left")
    return joined.groupBy(F.coalesce(F.col("_from"), F.lit("new")).alias("from_level"), "to_level").agg(
        F.count(F.lit(1)).alias("patient_count")
    )


def movement_summary(transitions: DataFrame) -> DataFrame:
    """Newly high (from anything else, 'new' included), improved (left high), stable high."""
    f, t, n = F.col("from_level"), F.col("to_level"), F.col("patient_count")
    return transitions.agg(
        F.coalesce(F.sum(F.when((t == "high") & (f != "high"), n)), F.lit(0)).cast("long").alias("newly_high"),
        F.coalesce(F.sum(F.when((f == "high") & (t != "high"), n)), F.lit(0)).cast("long").alias("improved"),
        F.coalesce(F.sum(F.when((f == "high") & (t == "high"), n)), F.lit(0)).cast("long").alias("stable_high"),
    )


def risk_velocity(current: DataFrame, earlier: DataFrame, limit: int = 15) -> DataFrame:
    """Largest score rises since the earlier snapshot; zero and negative changes stay."""
    before = earlier.select("patient_id", F.col("final_risk_score").alias("_prev"))
    joined = current.select("patient_id", "location_id", "final_risk_level", "final_risk_score").join(
        before, "patient_id"
    )
    return joined.select(
        "patient_id",
        "location_id",
        F.col("final_risk_level").alias("now_level"),
        F.round("final_risk_score", 2).alias("now_score"),
        F.round("_prev", 2).alias("prev_score"),
        F.round(F.col("final_risk_score") - F.col("_prev"), 2).alias("delta_score"),
    ).orderBy(F.col("delta_score").desc_nulls_last(), F.col("patient_id").asc()).limit(limit)


def hourly_risk_trend(scores: DataFrame, now: dt.datetime, hours: float = 24) -> DataFrame:
    """Distinct patients per (hour, level), from each patient's last row in each hour.

    Where ``scores`` has a column ``people``, a row stands for that many patients.
    """
    grouped = [c for c in scores.columns if c == "people"]
    rows = trailing_window(scores, now, hours).select(
        hour_bucket(F.col("event_time")).alias("hour"), "patient_id", "event_time", "kafka_timestamp",
        "event_id", "final_risk_score", "final_risk_level", *grouped,
    )
    last = latest_per(rows, ["hour", "patient_id"])
    patients = F.sum("people") if grouped else F.count("patient_id")
    return last.groupBy("hour", "final_risk_level").agg(patients.alias("patients")).filter(
        F.col("patients") > 0
    ).orderBy("hour", "final_risk_level")


def condition_group() -> F.Column:
    a, c = F.col("has_asthma") == 1, F.col("has_copd") == 1
    return F.when(a & c, "Asthma + COPD").when(a, "Asthma").when(c, "COPD").otherwise("Neither")


def risk_by_condition(current_patients_df: DataFrame) -> DataFrame:
    """Patients and exact mean score (2 dp) per condition group and final level."""
    return current_patients_df.groupBy(condition_group().alias("condition"), "final_risk_level").agg(
        F.count(F.lit(1)).alias("patient_count"), exact_mean("final_risk_score", 2).alias("avg_score")
    ).orderBy("condition", "final_risk_level")


def condition_level_matrix(by_condition: DataFrame) -> DataFrame:
    """Condition group x level counts, zero-filled."""
    lvl, n = F.col("final_risk_level"), F.col("patient_count")
    return by_condition.groupBy("condition").agg(
        *[F.coalesce(F.sum(F.when(lvl == k, n)), F.lit(0)).cast("long").alias(k) for k in ("high", "medium", "low")]
    ).orderBy("condition")
