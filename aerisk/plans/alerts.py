"""Alert cycle reports and status rows at a report clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.functions.dates import ts_literal
from aerisk.operators import alerts as alert_ops
from aerisk.operators import status as status_ops
from aerisk.operators.backfill import Schedule, replacing_events
from aerisk.operators.backfill import backfill_alerts as find_missed
from aerisk.plans.context import DEFAULT_NOW, Tables
from aerisk.plans.duckdb_sql import NOW, REPORT_CTES, exact_mean_sql, with_ctes
from aerisk.session import scratch_dir
from aerisk.sources.sinks import write_snapshot

#: The covered month, less the first day, whose alerts the log may lack.
MARCH = Schedule(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), DEFAULT_NOW)


def new_alerts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Tables.over(spark, root).new_alerts()


def append_alerts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Tables.over(spark, root).alerts_after()


def rebuild_alert_log(t: Tables, schedule: Schedule, path: str) -> DataFrame:
    """Write the log with the schedule's alerts in place of those since its start; returns the written log."""
    before = t.raw("alert_log").where(F.col("alert_time") < ts_literal(schedule.start))
    scores = t.class_scores(replacing_events(t.events(), schedule))
    write_snapshot(alert_ops.append_alerts(before, find_missed(scores, t.classes(), t.features(), before, schedule)), path)
    return t.spark.read.parquet(path)


def backfill_alerts(spark: SparkSession, root: str | Tables, schedule: Schedule = MARCH) -> DataFrame:
    """Rebuild the alert history of a period, as if every scheduled cycle had run; returns the period's alerts."""
    log = rebuild_alert_log(Tables.over(spark, root), schedule, scratch_dir(spark, "alert-log") + "/respiratory_alerts")
    return log.where(F.col("alert_time") >= ts_literal(schedule.start))


def new_alert_count(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return alert_ops.new_alert_count(t.alerts_after(), t.now)


def alert_top_locations(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return alert_ops.alert_top_locations(t.alerts_after(), t.now)


def worst_alerts(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return alert_ops.worst_alerts(t.alerts_after(), t.now)


def recent_alerts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return alert_ops.recent_alerts(Tables.over(spark, root).alerts_after())


def alert_summary(spark: SparkSession, root: str | Tables) -> DataFrame:
    return alert_ops.alert_summary(alert_ops.recent_alerts(Tables.over(spark, root).alerts_after()))


def condition_labels(spark: SparkSession, root: str | Tables) -> DataFrame:
    return alert_ops.condition_labels(Tables.over(spark, root).alerts_after())


def alert_digest(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The digest message of this cycle's window, or no row when nothing is new."""
    t = Tables.over(spark, root)
    return alert_ops.alert_digest(t.alerts_after(), t.now)


def table_row_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return status_ops.table_row_counts(t.readings(), t.features(), t.alerts_after())


def status_metrics(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return status_ops.status_metrics(t.readings(), t.features(), t.alerts_after())


def stream_freshness(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return status_ops.stream_freshness(status_metrics(spark, t), t.now)


def display_times(spark: SparkSession, root: str | Tables) -> DataFrame:
    return status_ops.display_times(status_metrics(spark, root))

# DuckDB statements of the same results, used by the tests as independent checks.
NEW_ALERTS_SQL = with_ctes(REPORT_CTES, "SELECT * FROM fresh")
APPEND_ALERTS_SQL = with_ctes(REPORT_CTES, "SELECT * FROM log_after")
NEW_ALERT_COUNT_SQL = with_ctes(REPORT_CTES, f"""
SELECT CAST(count(*) AS BIGINT) AS new_alerts FROM log_after WHERE alert_time >= {NOW} - INTERVAL 15 MINUTE
""")
CONDITION_LABELS_SQL = with_ctes(REPORT_CTES, """
SELECT patient_id, alert_time, location_id, final_risk_score,
  coalesce(NULLIF(concat_ws('+', CASE WHEN coalesce(has_asthma, 0) <> 0 THEN 'asthma' END,
    CASE WHEN coalesce(has_copd, 0) <> 0 THEN 'COPD' END, CASE WHEN coalesce(uses_oxygen, 0) <> 0 THEN 'O2' END), ''),
    'none') AS tags
FROM log_after
""")
TABLE_ROW_COUNTS_SQL = with_ctes(REPORT_CTES, """
SELECT 'respiratory_risk_scores' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM scores_l
UNION ALL SELECT 'patient_respiratory_features', CAST(count(*) AS BIGINT) FROM features
UNION ALL SELECT 'respiratory_alerts', CAST(count(*) AS BIGINT) FROM log_after
""")
STATUS_METRICS_SQL = with_ctes(REPORT_CTES, """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM scores_l) AS total_events, (SELECT max(event_time) FROM scores_l)
    AS latest_event, (SELECT CAST(count(*) AS BIGINT) FROM features) AS total_patients,
  (SELECT CAST(count(*) AS BIGINT) FROM log_after) AS total_alerts, (SELECT max(alert_time) FROM log_after)
    AS latest_alert
""")
ALERT_TOP_LOCATIONS_SQL = with_ctes(REPORT_CTES, f"""
SELECT location_id, CAST(count(*) AS BIGINT) AS patients, {exact_mean_sql('final_risk_score', 1)} AS avg_score,
  {exact_mean_sql('aqi', 0)} AS avg_aqi
FROM digest_window GROUP BY location_id ORDER BY patients DESC, location_id ASC NULLS LAST LIMIT 5
""")
WORST_ALERTS_SQL = with_ctes(REPORT_CTES, """
SELECT patient_id, location_id, final_risk_score, ehr_risk_score, weather_risk_score, aqi, age, has_asthma, has_copd,
  uses_oxygen
FROM digest_window ORDER BY final_risk_score DESC NULLS LAST, patient_id ASC NULLS LAST, location_id ASC NULLS LAST
LIMIT 5
""")
RECENT_ALERTS_SQL = with_ctes(REPORT_CTES, """
SELECT alert_time, patient_id, location_id, age, has_asthma, has_copd, uses_oxygen, ehr_risk_score, weather_risk_score,
  final_risk_score, aqi, pm25, ozone
FROM log_after ORDER BY alert_time DESC NULLS LAST, patient_id ASC NULLS LAST, location_id ASC NULLS LAST,
  final_risk_score DESC NULLS LAST LIMIT 500
""")
ALERT_SUMMARY_SQL = with_ctes(REPORT_CTES, """
SELECT CAST(count(*) AS BIGINT) AS alerts, CAST(count(*) FILTER (WHERE has_asthma = 1) AS BIGINT) AS with_asthma,
  CAST(count(*) FILTER (WHERE uses_oxygen = 1) AS BIGINT) AS on_oxygen
FROM (SELECT * FROM log_after ORDER BY alert_time DESC NULLS LAST, patient_id ASC NULLS LAST,
  location_id ASC NULLS LAST, final_risk_score DESC NULLS LAST LIMIT 500)
""")
STREAM_FRESHNESS_SQL = with_ctes(REPORT_CTES, f"""
SELECT em AS event_minutes,
  CASE WHEN em IS NULL THEN 'gray' WHEN em < 10 THEN 'green' WHEN em < 60 THEN 'amber' ELSE 'red' END AS event_status,
  CASE WHEN em IS NULL THEN 'no events' WHEN em < 60 THEN CAST(em AS VARCHAR) || 'm ago'
    ELSE CAST(CAST(floor(em / 60) AS BIGINT) AS VARCHAR) || 'h ago' END AS event_label,
  am AS alert_minutes, CASE WHEN am IS NOT NULL AND am < 60 THEN 'amber' ELSE 'gray' END AS alert_status
FROM (SELECT CAST(floor((epoch_us({NOW}) - epoch_us(latest_event)) / 60000000.0) AS BIGINT) AS em,
  CAST(floor((epoch_us({NOW}) - epoch_us(latest_alert)) / 60000000.0) AS BIGINT) AS am FROM status)
""")
DISPLAY_TIMES_SQL = with_ctes(REPORT_CTES, """
SELECT strftime(timezone('America/Chicago', latest_event AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS latest_event_long,
  coalesce(strftime(timezone('America/Chicago', latest_event AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M') || ' CT', 'n/a')
    AS latest_event_short,
  strftime(timezone('America/Chicago', latest_alert AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS latest_alert_long,
  coalesce(strftime(timezone('America/Chicago', latest_alert AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M') || ' CT', 'n/a')
    AS latest_alert_short
FROM status
""")
REFRESH_CYCLE_SQL = NEW_ALERTS_SQL
