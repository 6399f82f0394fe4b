"""Patient lists, search and the patient detail views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerisk.operators import patient_reports as views
from aerisk.plans.context import Tables
from aerisk.plans.duckdb_sql import HISTORY_COLUMNS, LIST_COLUMNS, PATIENT_ORDER, REPORT_CTES, with_ctes

ALL_LEVELS = ("high", "medium", "low")


def list_patients(spark: SparkSession, root: str | Tables, levels: Sequence[str] = ("high",), city: str | None = "All",
                  limit: int = 1000) -> DataFrame:
    return views.list_patients(Tables.over(spark, root).current_patients(), levels, city, limit)


def search_patients(spark: SparkSession, root: str | Tables, text: str = " AB1 ", limit: int = 50) -> DataFrame:
    return views.search_patients(Tables.over(spark, root).current_patients(), text, limit)


def city_options(spark: SparkSession, root: str | Tables) -> DataFrame:
    return views.city_options(views.list_patients(Tables.over(spark, root).current_patients(), ALL_LEVELS, "All", 1000))


def _history(t: Tables, patient_id: str | None, limit: int) -> DataFrame:
    if patient_id is None:
        row = views.busiest_patient(t.rows_per_patient()).first()
        patient_id = row["patient_id"] if row else ""
    return views.patient_history(t.scores(), patient_id, limit)


def patient_history(spark: SparkSession, root: str | Tables, patient_id: str | None = None, limit: int = 200) -> DataFrame:
    """One patient's newest score rows (default: the patient with the most score rows)."""
    return _history(Tables.over(spark, root), patient_id, limit)


def patient_trend(spark: SparkSession, root: str | Tables, patient_id: str | None = None, limit: int = 200,
                  days: int = 7) -> DataFrame:
    t = Tables.over(spark, root)
    return views.patient_trend(_history(t, patient_id, limit), t.now, days)


def top_drivers(spark: SparkSession, root: str | Tables, k: int = 2) -> DataFrame:
    return views.top_drivers(Tables.over(spark, root).current(), k)


def patient_verdicts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return views.patient_verdicts(Tables.over(spark, root).current())


def patient_guidance(spark: SparkSession, root: str | Tables) -> DataFrame:
    return views.patient_guidance(Tables.over(spark, root).current())


def patient_profiles(spark: SparkSession, root: str | Tables) -> DataFrame:
    return views.patient_profiles(Tables.over(spark, root).current_patients())

# DuckDB statements of the same results, used by the tests as independent checks.
LIST_PATIENTS_SQL = with_ctes(REPORT_CTES, f"""
SELECT {LIST_COLUMNS} FROM cp WHERE final_risk_level IN ('high') ORDER BY {PATIENT_ORDER} LIMIT 1000
""")
SEARCH_PATIENTS_SQL = with_ctes(REPORT_CTES, f"""
SELECT {LIST_COLUMNS} FROM cp WHERE patient_id ILIKE '%AB1%' ORDER BY {PATIENT_ORDER} LIMIT 50
""")
CITY_OPTIONS_SQL = with_ctes(REPORT_CTES, f"""
SELECT DISTINCT city FROM (SELECT city FROM cp WHERE final_risk_level IN ('high', 'medium', 'low')
  ORDER BY {PATIENT_ORDER} LIMIT 1000) WHERE city IS NOT NULL
""")
PATIENT_HISTORY_SQL = with_ctes(REPORT_CTES, f"SELECT {HISTORY_COLUMNS} FROM history")
PATIENT_TREND_SQL = with_ctes(REPORT_CTES, f"""
SELECT {HISTORY_COLUMNS} FROM history
WHERE event_time >= TIMESTAMP '2026-03-24 00:00:00'
  OR NOT EXISTS (SELECT 1 FROM history WHERE event_time >= TIMESTAMP '2026-03-24 00:00:00')
""")
TOP_DRIVERS_SQL = with_ctes(REPORT_CTES, "SELECT * FROM drivers")
PATIENT_GUIDANCE_SQL = with_ctes(REPORT_CTES, """
SELECT patient_id,
  CASE final_risk_level WHEN 'high' THEN 'Stay indoors when ' || d || ' is elevated; avoid outdoor exertion 12–4pm.'
    WHEN 'medium' THEN 'Limit prolonged outdoor activity while ' || d || ' is elevated.'
    WHEN 'low' THEN 'Conditions are favorable today — usual activity is fine.' END AS action_1,
  CASE final_risk_level WHEN 'high' THEN 'Have your rescue inhaler accessible at all times.'
    WHEN 'medium' THEN 'Take controller medications as prescribed.'
    WHEN 'low' THEN 'Continue your normal medication routine.' END AS action_2,
  CASE final_risk_level
    WHEN 'high' THEN 'Contact your provider if symptoms worsen (shortness of breath, wheezing, chest tightness).'
    WHEN 'medium' THEN 'Monitor symptoms — escalate if they worsen tonight.'
    WHEN 'low' THEN 'Re-check this dashboard tomorrow morning.' END AS action_3
FROM (SELECT c.patient_id, c.final_risk_level, coalesce(d.driver, 'air quality') AS d
      FROM current_s c LEFT JOIN drivers d ON c.patient_id = d.patient_id AND d.rank = 1)
""")
PATIENT_PROFILES_SQL = with_ctes(REPORT_CTES, """
SELECT patient_id, patient_id || ' | ' || coalesce(city, 'None') || ' | ' || final_risk_level AS label,
  CAST(trunc(final_risk_score) AS BIGINT) AS final_score,
  upper(final_risk_level[1]) || final_risk_level[2:] AS level_title, ehr_risk_score AS ehr_score,
  weather_risk_score AS weather_score, coalesce(CAST(age AS VARCHAR), 'n/a') AS age_text,
  CASE WHEN has_asthma = 1 AND has_copd = 1 THEN 'Asthma, COPD' WHEN has_asthma = 1 THEN 'Asthma'
    WHEN has_copd = 1 THEN 'COPD' ELSE 'None' END AS diagnoses,
  CASE WHEN uses_oxygen = 1 THEN 'Yes' ELSE 'No' END AS oxygen
FROM cp
""")
PATIENT_VERDICTS_SQL = with_ctes(REPORT_CTES, """
SELECT c.patient_id, 'Today your risk is ' || upper(c.final_risk_level) || '.' || CASE WHEN d.driver IS NULL THEN ''
  ELSE ' ' || d.driver || ' ' || CASE d.severity WHEN 'high' THEN 'is high' WHEN 'medium' THEN 'is elevated'
    ELSE 'is within normal range' END || ' (' || printf('%.1f', round(d.value, 1)) || ' '
    || CASE d.driver WHEN 'PM2.5' THEN 'µg/m³' WHEN 'Ozone' THEN 'ppb' ELSE '' END || ').' END AS verdict
FROM current_s c LEFT JOIN drivers d ON c.patient_id = d.patient_id AND d.rank = 1
""")
