"""Alerts with a cooldown, the append-only log and the digest reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions.dates import ts_literal
from aerisk.functions.numeric import exact_mean
from aerisk.operators.reports import trailing_window

def as_alert_log(df: DataFrame) -> DataFrame:
    """The 14 alert columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ALERTS.fields])


def new_alerts(current: DataFrame, features: DataFrame, alert_log: DataFrame, now: dt.datetime,
               cooldown_hours: float = 24) -> DataFrame:
    """Patients currently 'high' with no alert at or after ``now - cooldown``, stamped ``now``.

    The cooldown is an anti-join against the log itself (the log is the
    state), so a NULL patient id in the log suppresses nothing.
    """
    recent = alert_log.filter(
        (F.col("alert_time") >= ts_literal(now - dt.timedelta(hours=cooldown_hours))) & F.col("patient_id").isNotNull()
    ).select("patient_id")
    high = current.filter(F.col("final_risk_level") == "high").select(
        "patient_id", "event_time", "location_id", "final_risk_score", "weather_risk_score", "aqi", "pm25", "ozone"
    )
    attrs = features.select("patient_id", "ehr_risk_score", "age", "has_asthma", "has_copd", "uses_oxygen")
    fresh = high.join(attrs, "patient_id").join(recent, "patient_id", "left_anti")
    return as_alert_log(fresh.withColumn("alert_time", ts_literal(now)))


def append_alerts(alert_log: DataFrame, new: DataFrame) -> DataFrame:
    """The log after a cycle: every earlier row unchanged, then the new alerts."""
    return as_alert_log(alert_log).unionByName(as_alert_log(new))


def digest_window(alerts: DataFrame, now: dt.datetime, minutes: float = 15) -> DataFrame:
    return trailing_window(alerts, now, minutes / 60.0, ts_col="alert_time")


def new_alert_count(alerts: DataFrame, now: dt.datetime, minutes: float = 15) -> DataFrame:
    """Alerts in the digest window; zero means no digest."""
    return digest_window(alerts, now, minutes).agg(F.count(F.lit(1)).alias("new_alerts"))


def alert_top_locations(alerts: DataFrame, now: dt.datetime, minutes: float = 15, limit: int = 5) -> DataFrame:
    """Locations with the most alerts in the window, with mean score (1 dp) and mean AQI (0 dp)."""
    return digest_window(alerts, now, minutes).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("patients"),
        exact_mean("final_risk_score", 1).alias("avg_score"),
        exact_mean("aqi", 0).alias("avg_aqi"),
    ).orderBy(F.col("patients").desc(), F.col("location_id").asc_nulls_last()).limit(limit)


WORST_COLUMNS = ("patient_id", "location_id", "final_risk_score", "ehr_risk_score", "weather_risk_score", "aqi",
                 "age", "has_asthma", "has_copd", "uses_oxygen")


def worst_alerts(alerts: DataFrame, now: dt.datetime, minutes: float = 15, limit: int = 5) -> DataFrame:
    """Highest-scoring alerts in the digest window."""
    return digest_window(alerts, now, minutes).orderBy(
        F.col("final_risk_score").desc_nulls_last(), F.col("patient_id").asc_nulls_last(),
        F.col("location_id").asc_nulls_last(),
    ).limit(limit).select(*WORST_COLUMNS)


RECENT_COLUMNS = ("alert_time", "patient_id", "location_id", "age", "has_asthma", "has_copd", "uses_oxygen",
                  "ehr_risk_score", "weather_risk_score", "final_risk_score", "aqi", "pm25", "ozone")


def recent_alerts(alerts: DataFrame, limit: int = 500) -> DataFrame:
    """The newest alerts on record."""
    return alerts.orderBy(
        F.col("alert_time").desc_nulls_last(), F.col("patient_id").asc_nulls_last(),
        F.col("location_id").asc_nulls_last(), F.col("final_risk_score").desc_nulls_last(),
    ).limit(limit).select(*RECENT_COLUMNS)


def alert_summary(recent: DataFrame) -> DataFrame:
    """Among the latest alerts: how many, with asthma, on oxygen."""
    return recent.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("has_asthma") == 1).alias("with_asthma"),
        F.count_if(F.col("uses_oxygen") == 1).alias("on_oxygen"),
    )


def condition_tags() -> F.Column:
    parts = [
        F.when(F.coalesce(F.col(c), F.lit(0)) != 0, F.lit(tag))
        for c, tag in (("has_asthma", "asthma"), ("has_copd", "COPD"), ("uses_oxygen", "O2"))
    ]
    joined = F.concat_ws("+", *parts)
    return F.when(joined == "", F.lit("none")).otherwise(joined)


def condition_labels(alerts: DataFrame) -> DataFrame:
    """Short condition tags per alert ('asthma+COPD+O2', 'none')."""
    return alerts.select("patient_id", "alert_time", "location_id", "final_risk_score", condition_tags().alias("tags"))


def alert_digest(alerts: DataFrame, now: dt.datetime, minutes: float = 15, limit: int = 5) -> DataFrame:
    """One (subject, body) row summarising the window's alerts; no row when there are none.

    The three parts are each bounded (a count, the top locations, the worst
    alerts), tagged and gathered in one small aggregate.
    """
    window = digest_window(alerts, now, minutes)
    count_part = window.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("count").alias("part"), F.col("n"), F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("line")
    )
    tops = alert_top_locations(alerts, now, minutes, limit)
    top_lines = tops.select(
        F.lit("location").alias("part"), F.lit(None).cast("long").alias("n"),
        F.row_number().over(_ordered_window(F.col("patients").desc(), F.col("location_id").asc_nulls_last())).alias("pos"),
        F.format_string(
            "%s: %d alerts, avg score %s, avg AQI %s",
            F.coalesce(F.col("location_id"), F.lit("unknown")), F.col("patients"),
            F.coalesce(F.format_string("%.1f", F.col("avg_score")), F.lit("n/a")),
            F.coalesce(F.format_string("%.0f", F.col("avg_aqi")), F.lit("n/a")),
        ).alias("line"),
    )
    worst = worst_alerts(alerts, now, minutes, limit)
    worst_lines = worst.select(
        F.lit("worst").alias("part"), F.lit(None).cast("long").alias("n"),
        F.row_number().over(_ordered_window(F.col("final_risk_score").desc_nulls_last(),
                                            F.col("patient_id").asc_nulls_last())).alias("pos"),
        F.format_string(
            "%s at %s: score %s (EHR %s, weather %s, AQI %s) [%s]",
            F.coalesce(F.col("patient_id"), F.lit("unknown")), F.coalesce(F.col("location_id"), F.lit("unknown")),
            F.format_string("%.1f", F.col("final_risk_score")), F.col("ehr_risk_score").cast("string"),
            F.col("weather_risk_score").cast("string"), F.coalesce(F.col("aqi").cast("string"), F.lit("n/a")),
            condition_tags(),
        ).alias("line"),
    )
    parts = count_part.unionByName(top_lines).unionByName(worst_lines)
    gathered = parts.agg(
        F.max(F.when(F.col("part") == "count", F.col("n"))).alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("part") == "location", F.struct("pos", "line")))).alias("locs"),
        F.sort_array(F.collect_list(F.when(F.col("part") == "worst", F.struct("pos", "line")))).alias("worst"),
    ).filter(F.col("n") > 0)
    subject = F.format_string("Respiratory risk: %d new high-risk alerts in the last %d minutes", F.col("n"),
                              F.lit(int(minutes)))
    body = F.concat_ws(
        "\n",
        subject,
        F.lit(""),
        F.lit("Top locations:"),
        F.array_join(F.transform("locs", lambda x: F.concat(F.lit("  - "), x["line"])), "\n"),
        F.lit(""),
        F.lit("Highest scores:"),
        F.array_join(F.transform("worst", lambda x: F.concat(F.lit("  - "), x["line"])), "\n"),
    )
    return gathered.select(subject.alias("subject"), body.alias("body"))


def _ordered_window(*order):
    from pyspark.sql import Window

    # The inputs are limited to a handful of rows, so one window partition is bounded.
    return Window.partitionBy(F.lit(0)).orderBy(*order)
