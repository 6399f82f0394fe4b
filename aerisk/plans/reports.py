"""Population and location reports over the score table at a report clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerisk.operators import reports as report_ops
from aerisk.operators.episodes import high_risk_episodes as find_episodes
from aerisk.plans.context import Tables
from aerisk.plans.duckdb_sql import REPORT_CTES, SCORE_CTES, exact_mean_sql, mean_above_sql, with_ctes
from aerisk.session import scratch_dir
from aerisk.streaming.score_stream import read_scores, with_event_date


def pollutant_trend(spark: SparkSession, root: str | Tables, location_id: str | None = None) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.pollutant_trend(t.readings(), t.now, location_id)


def threshold_violations(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.threshold_violations(t.readings(), t.now)


def violation_severity(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.violation_severity(report_ops.threshold_violations(t.readings(), t.now))


def weather_by_location(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.weather_by_location(t.readings(), t.now)


def worst_air_locations(spark: SparkSession, root: str | Tables, limit: int = 15) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.worst_air_locations(report_ops.weather_by_location(t.readings(), t.now), limit)


def exposure_ranking(spark: SparkSession, root: str | Tables, limit: int = 15) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.exposure_ranking(t.readings(), t.current(), t.now, limit)


def recent_events(spark: SparkSession, root: str | Tables, limit: int = 200) -> DataFrame:
    return report_ops.recent_events(Tables.over(spark, root).newest_scores(limit), limit)


def risk_distribution(spark: SparkSession, root: str | Tables) -> DataFrame:
    return report_ops.risk_distribution(Tables.over(spark, root).current())


def risk_transitions(spark: SparkSession, root: str | Tables, hours: float = 24) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.risk_transitions(t.current(), t.scores_as_of(hours))


def movement_summary(spark: SparkSession, root: str | Tables, hours: float = 24) -> DataFrame:
    return report_ops.movement_summary(risk_transitions(spark, root, hours))


def risk_velocity(spark: SparkSession, root: str | Tables, hours: float = 6, limit: int = 15) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.risk_velocity(t.current(), t.scores_as_of(hours), limit)


def hourly_risk_trend(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return report_ops.hourly_risk_trend(t.last_scores_of_hours(), t.now)


def risk_by_condition(spark: SparkSession, root: str | Tables) -> DataFrame:
    return report_ops.risk_by_condition(Tables.over(spark, root).current_patients())


def condition_level_matrix(spark: SparkSession, root: str | Tables) -> DataFrame:
    return report_ops.condition_level_matrix(risk_by_condition(spark, root))


def high_risk_episodes(spark: SparkSession, root: str | Tables) -> DataFrame:
    """How long patients stay at high risk: each unbroken run of high scores."""
    return Tables.over(spark, root).by_patient(find_episodes)


def scores_partitioned_reports(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Store the score table by event date and take the air and risk reports of the last 24 hours from it."""
    t = Tables.over(spark, root)
    path = scratch_dir(spark, "scores-by-date") + "/risk_scores"
    with_event_date(t.scores()).write.partitionBy("event_date").parquet(path)
    return report_ops.daily_figures(read_scores(spark, path), t.now)


# DuckDB statements of the same results, used by the tests as independent checks.
RISK_DISTRIBUTION_SQL = with_ctes(SCORE_CTES, """
SELECT lvl AS final_risk_level, CAST(coalesce(n, 0) AS BIGINT) AS patients FROM
  (VALUES ('high'), ('medium'), ('low')) AS l(lvl)
  LEFT JOIN (SELECT final_risk_level, count(*) AS n FROM current_s GROUP BY 1) c ON c.final_risk_level = l.lvl
UNION ALL SELECT 'total', CAST(count(*) AS BIGINT) FROM current_s
""")
POLLUTANT_TREND_SQL = with_ctes(REPORT_CTES, f"""
SELECT date_trunc('hour', event_time) AS hour, {exact_mean_sql('pm25', 2)} AS avg_pm25,
  {exact_mean_sql('ozone', 2)} AS avg_ozone, {exact_mean_sql('aqi', 1)} AS avg_aqi
FROM window_24 GROUP BY 1
""")
THRESHOLD_VIOLATIONS_SQL = with_ctes(REPORT_CTES, f"""
SELECT CAST(count(*) AS BIGINT) AS total_locations, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS pm25_over_who,
  CAST(count(*) FILTER (WHERE o) AS BIGINT) AS ozone_over_epa, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS aqi_unhealthy
FROM (SELECT location_id, {mean_above_sql('pm25', 15)} AS p, {mean_above_sql('ozone', 70)} AS o,
  {mean_above_sql('aqi', 100)} AS a FROM window_24 GROUP BY location_id)
""")
WEATHER_BY_LOCATION_SQL = with_ctes(REPORT_CTES, f"""
SELECT location_id, {exact_mean_sql('aqi', 1)} AS avg_aqi, max(aqi) AS max_aqi, {exact_mean_sql('pm25', 1)} AS avg_pm25,
  {exact_mean_sql('ozone', 1)} AS avg_ozone, {exact_mean_sql('temperature_c', 1)} AS avg_temp_c,
  {exact_mean_sql('humidity', 1)} AS avg_humidity, CAST(count(*) AS BIGINT) AS events
FROM window_24 GROUP BY location_id
""")
RISK_TRANSITIONS_SQL = with_ctes(REPORT_CTES, """
SELECT coalesce(p.final_risk_level, 'new') AS from_level, c.final_risk_level AS to_level,
  CAST(count(*) AS BIGINT) AS patient_count
FROM current_s c LEFT JOIN prev_24 p ON c.patient_id = p.patient_id GROUP BY 1, 2
""")
MOVEMENT_SUMMARY_SQL = with_ctes(REPORT_CTES, """
SELECT CAST(count(*) FILTER (WHERE c.final_risk_level = 'high' AND coalesce(p.final_risk_level, 'new') <> 'high')
    AS BIGINT) AS newly_high,
  CAST(count(*) FILTER (WHERE p.final_risk_level = 'high' AND c.final_risk_level <> 'high') AS BIGINT) AS improved,
  CAST(count(*) FILTER (WHERE p.final_risk_level = 'high' AND c.final_risk_level = 'high') AS BIGINT) AS stable_high
FROM current_s c LEFT JOIN prev_24 p ON c.patient_id = p.patient_id
""")
HOURLY_RISK_TREND_SQL = with_ctes(REPORT_CTES, """
SELECT hour, final_risk_level, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, patient_id ORDER BY event_time DESC NULLS LAST,
    kafka_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, final_risk_score DESC NULLS LAST) AS rn
  FROM (SELECT *, date_trunc('hour', event_time) AS hour FROM window_24))
WHERE rn = 1 GROUP BY 1, 2
""")
RISK_BY_CONDITION_SQL = with_ctes(REPORT_CTES, f"""
SELECT CASE WHEN has_asthma = 1 AND has_copd = 1 THEN 'Asthma + COPD' WHEN has_asthma = 1 THEN 'Asthma'
    WHEN has_copd = 1 THEN 'COPD' ELSE 'Neither' END AS condition, final_risk_level,
  CAST(count(*) AS BIGINT) AS patient_count, {exact_mean_sql('final_risk_score', 2)} AS avg_score
FROM cp GROUP BY 1, 2
""")
VIOLATION_SEVERITY_SQL = with_ctes(REPORT_CTES, """
SELECT pollutant, locations, share,
  CASE WHEN share >= 0.5 THEN 'high' WHEN share >= 0.2 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT pollutant, locations, CAST(locations AS DOUBLE) / total_locations AS share FROM (
    SELECT 'PM2.5' AS pollutant, pm25_over_who AS locations, total_locations FROM violations
    UNION ALL SELECT 'Ozone', ozone_over_epa, total_locations FROM violations
    UNION ALL SELECT 'AQI', aqi_unhealthy, total_locations FROM violations)
  WHERE total_locations > 0)
""")
WORST_AIR_LOCATIONS_SQL = with_ctes(REPORT_CTES, """
SELECT * FROM weather_loc ORDER BY avg_aqi DESC NULLS LAST, location_id LIMIT 15
""")
EXPOSURE_RANKING_SQL = with_ctes(REPORT_CTES, f"""
SELECT location_id, avg_aqi, avg_pm25, patient_count,
  CAST(round(CAST(avg_aqi AS DECIMAL(20, 1)) * patient_count, 1) AS DOUBLE) AS exposure_score
FROM (SELECT location_id, {exact_mean_sql('aqi', 1)} AS avg_aqi, {exact_mean_sql('pm25', 1)} AS avg_pm25
      FROM window_24 GROUP BY location_id)
JOIN (SELECT location_id, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count FROM current_s
      WHERE location_id IS NOT NULL GROUP BY location_id) USING (location_id)
WHERE patient_count > 0
ORDER BY exposure_score DESC NULLS LAST, location_id LIMIT 15
""")
RECENT_EVENTS_SQL = with_ctes(REPORT_CTES, """
SELECT event_time, kafka_timestamp, location_id, aqi, pm25, ozone, temperature_c, weather_risk_score, final_risk_score,
  final_risk_level
FROM scores_l ORDER BY event_time DESC NULLS LAST, kafka_timestamp DESC NULLS LAST, event_id DESC NULLS LAST,
  final_risk_score DESC NULLS LAST LIMIT 200
""")
RISK_VELOCITY_SQL = with_ctes(REPORT_CTES, """
SELECT c.patient_id, c.location_id, c.final_risk_level AS now_level, round(c.final_risk_score, 2) AS now_score,
  round(p.final_risk_score, 2) AS prev_score, round(c.final_risk_score - p.final_risk_score, 2) AS delta_score
FROM current_s c JOIN prev_6 p ON c.patient_id = p.patient_id
ORDER BY delta_score DESC NULLS LAST, c.patient_id LIMIT 15
""")
CONDITION_LEVEL_MATRIX_SQL = with_ctes(REPORT_CTES, """
SELECT condition, CAST(coalesce(sum(patient_count) FILTER (WHERE final_risk_level = 'high'), 0) AS BIGINT) AS high,
  CAST(coalesce(sum(patient_count) FILTER (WHERE final_risk_level = 'medium'), 0) AS BIGINT) AS medium,
  CAST(coalesce(sum(patient_count) FILTER (WHERE final_risk_level = 'low'), 0) AS BIGINT) AS low
FROM by_condition GROUP BY condition
""")
HIGH_RISK_EPISODES_SQL = with_ctes(SCORE_CTES, """
, readings AS (SELECT patient_id, event_time, max(final_risk_score) AS score FROM scores_l
  WHERE event_time IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, lead(event_time) OVER w AS next_time, count(*) FILTER (WHERE score < 18) OVER w AS lows
  FROM readings WINDOW w AS (PARTITION BY patient_id ORDER BY event_time))
SELECT patient_id, min(event_time) AS started_at, max(event_time) AS last_high_at,
  CASE WHEN count(*) FILTER (WHERE next_time IS NULL) = 0 THEN max(next_time) END AS ended_at,
  count(*) AS readings, max(score) AS peak_score
FROM ranked WHERE score >= 18 GROUP BY patient_id, lows
""")
