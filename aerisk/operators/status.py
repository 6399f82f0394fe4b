"""Status rows: table counts, latest times, freshness and display times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk.functions.dates import display_time, ts_literal
from aerisk.operators.scoring import score_rows

SCORE_TABLE = "respiratory_risk_scores"
FEATURE_TABLE = "patient_respiratory_features"
ALERT_TABLE = "respiratory_alerts"


def table_row_counts(scores: DataFrame, features: DataFrame, alerts: DataFrame) -> DataFrame:
    """(table_name, total_rows) for the score, feature and alert tables."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(score_rows(df).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")

    return one(scores, SCORE_TABLE).unionByName(one(features, FEATURE_TABLE)).unionByName(one(alerts, ALERT_TABLE))


def status_metrics(scores: DataFrame, features: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: score rows, latest event, feature rows, alert rows, latest alert.

    Three global aggregates are tagged, unioned and folded into one row.
    """
    null_ts = F.lit(None).cast("timestamp")
    parts = (
        scores.agg(score_rows(scores).alias("n"), F.max("event_time").alias("t")).withColumn("k", F.lit("s"))
        .unionByName(features.agg(F.count(F.lit(1)).alias("n")).withColumn("t", null_ts).withColumn("k", F.lit("f")))
        .unionByName(alerts.agg(F.count(F.lit(1)).alias("n"), F.max("alert_time").alias("t")).withColumn("k", F.lit("a")))
    )
    k = F.col("k")
    return parts.agg(
        F.max(F.when(k == "s", F.col("n"))).alias("total_events"),
        F.max(F.when(k == "s", F.col("t"))).alias("latest_event"),
        F.max(F.when(k == "f", F.col("n"))).alias("total_patients"),
        F.max(F.when(k == "a", F.col("n"))).alias("total_alerts"),
        F.max(F.when(k == "a", F.col("t"))).alias("latest_alert"),
    )


def _minutes_since(ts: str, now: dt.datetime) -> F.Column:
    micros = F.unix_micros(ts_literal(now)) - F.unix_micros(F.col(ts))
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def stream_freshness(metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """Minutes since the latest event and alert, a colour and a short label."""
    em = _minutes_since("latest_event", now)
    am = _minutes_since("latest_alert", now)
    return metrics.select(
        em.alias("event_minutes"),
        F.when(em.isNull(), "gray").when(em < 10, "green").when(em < 60, "amber").otherwise("red").alias("event_status"),
        F.when(em.isNull(), "no events")
        .when(em < 60, F.format_string("%dm ago", em))
        .otherwise(F.format_string("%dh ago", F.floor(em / 60).cast("long"))).alias("event_label"),
        am.alias("alert_minutes"),
        F.when(am.isNull(), "gray").when(am < 60, "amber").otherwise("gray").alias("alert_status"),
    )


def display_times(metrics: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Latest event and alert times in local time: long and short ('... CT', 'n/a') forms."""
    out = []
    for c in ("latest_event", "latest_alert"):
        long_text = display_time(F.col(c), zone, "yyyy-MM-dd HH:mm:ss")
        short_text = F.coalesce(F.concat(display_time(F.col(c), zone, "yyyy-MM-dd HH:mm"), F.lit(" CT")), F.lit("n/a"))
        out += [long_text.alias(f"{c}_long"), short_text.alias(f"{c}_short")]
    return metrics.select(*out)
