"""Patient-level views: lists, search, history, drivers, verdicts, guidance and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerisk.functions.dates import ts_literal
from aerisk.operators.reports import score_order
from aerisk.rules import DRIVERS, GUIDANCE, SEVERITY_PHRASES, Driver

LIST_COLUMNS = (
    "patient_id", "location_id", "final_risk_level", "final_risk_score", "weather_risk_score", "aqi", "age",
    "gender", "city", "state", "has_asthma", "has_copd", "uses_oxygen", "ehr_risk_score", "ehr_risk_level",
)
HISTORY_COLUMNS = (
    "event_time", "kafka_timestamp", "aqi", "pm25", "ozone", "temperature_c", "humidity", "weather_risk_score",
    "final_risk_score", "final_risk_level",
)
def patient_order() -> tuple:
    return F.col("final_risk_score").desc_nulls_last(), F.col("patient_id").asc(), F.col("city").asc_nulls_last()


def list_patients(current_patients_df: DataFrame, levels: Sequence[str] = ("high",), city: str | None = "All",
                  limit: int = 1000) -> DataFrame:
    """Current patients at ``levels`` (and in ``city`` unless 'All'), highest score first."""
    rows = current_patients_df
    rows = rows.filter(F.col("final_risk_level").isin(list(levels))) if levels else rows.filter(F.lit(False))
    if city is not None and city != "All":
        rows = rows.filter(F.col("city") == F.lit(city))
    return rows.orderBy(*patient_order()).limit(limit).select(*LIST_COLUMNS)


def search_patients(current_patients_df: DataFrame, text: str = " AB1 ", limit: int = 50) -> DataFrame:
    """Case-insensitive id search; '%' and '_' in the text act as wildcards."""
    pattern = "%" + text.strip().replace("\\", "\\\\") + "%"
    return current_patients_df.filter(F.col("patient_id").ilike(pattern)).orderBy(*patient_order()).limit(limit).select(
        *LIST_COLUMNS
    )


def city_options(listed: DataFrame) -> DataFrame:
    """Distinct non-NULL cities of a patient list, sorted."""
    return listed.filter(F.col("city").isNotNull()).select("city").distinct().orderBy("city")


def busiest_patient(rows_per_patient: DataFrame) -> DataFrame:
    """One row of (patient_id, score_rows): the patient with the most score rows, ties to the lowest id."""
    known = rows_per_patient.filter(F.col("patient_id").isNotNull())
    return known.orderBy(F.col("score_rows").desc(), F.col("patient_id").asc()).limit(1)


def patient_history(scores: DataFrame, patient_id: str, limit: int = 200) -> DataFrame:
    """One patient's newest score rows."""
    return scores.filter(F.col("patient_id") == F.lit(patient_id)).orderBy(*score_order()).limit(limit).select(
        *HISTORY_COLUMNS
    )


def patient_trend(history: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """History rows of the last ``days``, oldest first; all rows if none is that recent.

    ``history`` is already limited, so the whole-frame window is bounded.
    """
    recent = F.col("event_time") >= ts_literal(now - dt.timedelta(days=days))
    flagged = history.withColumn("_recent", F.coalesce(recent, F.lit(False)))
    any_recent = F.max(F.col("_recent").cast("int")).over(Window.partitionBy(F.lit(0)))
    kept = flagged.withColumn("_any", any_recent).filter((F.col("_any") == 0) | F.col("_recent"))
    return kept.orderBy(F.col("event_time").asc_nulls_last()).select(*HISTORY_COLUMNS)


def _candidate(d: Driver) -> Column:
    v = F.col(d.column).cast("double")
    usable = v.isNotNull() & ~F.isnan(v)
    rank_key = (v - F.lit(d.ok)) / F.lit(max(d.bad - d.ok, 1.0))
    severity = F.when(v >= F.lit(d.bad), "high").when(v >= F.lit(d.ok), "medium").otherwise("low")
    return F.when(usable, F.struct(rank_key.alias("k"), F.lit(d.label).alias("driver"), v.alias("value"),
                                   severity.alias("severity")))


def _ranked(drivers: tuple[Driver, ...]) -> Column:
    """A row's usable readings, the one that most exceeds its guideline first."""
    return F.sort_array(F.filter(F.array(*[_candidate(d) for d in drivers]), lambda x: x.isNotNull()), asc=False)


def top_drivers(current: DataFrame, k: int = 2, drivers: tuple[Driver, ...] = DRIVERS) -> DataFrame:
    """Per current patient, the ``k`` readings that most exceed their guideline.

    Ranked per row with an array sort; no shuffle is involved.
    """
    return current.select("patient_id", F.posexplode(F.slice(_ranked(drivers), 1, k)).alias("pos", "d")).select(
        "patient_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("d.driver").alias("driver"),
        F.col("d.value").alias("value"),
        F.col("d.severity").alias("severity"),
    )


def patient_verdicts(current: DataFrame, drivers: tuple[Driver, ...] = DRIVERS) -> DataFrame:
    """A plain-language verdict: the level and how the top driver stands."""
    rows = current.withColumn("_top", F.get(_ranked(drivers), F.lit(0)))
    head = F.concat(F.lit("Today your risk is "), F.upper(F.col("final_risk_level")), F.lit("."))
    phrase = F.lit(None).cast("string")
    for sev, text in SEVERITY_PHRASES.items():
        phrase = F.when(F.col("_top.severity") == sev, F.lit(text)).otherwise(phrase)
    unit = F.lit("")
    for d in drivers:
        unit = F.when(F.col("_top.driver") == d.label, F.lit(d.unit)).otherwise(unit)
    value_text = F.format_string("%.1f", F.round(F.col("_top.value"), 1))
    tail = F.concat(F.lit(" "), F.col("_top.driver"), F.lit(" "), phrase, F.lit(" ("), value_text, F.lit(" "), unit,
                    F.lit(")."))
    verdict = F.when(F.col("_top.driver").isNull(), head).otherwise(F.concat(head, tail))
    return rows.select("patient_id", verdict.alias("verdict"))


def _fill(template: str, driver: Column) -> Column:
    if "{driver}" not in template:
        return F.lit(template)
    before, after = template.split("{driver}", 1)
    return F.concat(F.lit(before), driver, F.lit(after))


def patient_guidance(current: DataFrame, drivers: tuple[Driver, ...] = DRIVERS) -> DataFrame:
    """Three actions per current patient by final level, naming the top driver."""
    rows = current.withColumn("_top", F.get(_ranked(drivers), F.lit(0)))
    d = F.coalesce(F.col("_top.driver"), F.lit("air quality"))
    lvl = F.col("final_risk_level")
    actions = []
    for i in range(3):
        expr = None
        for level_name, texts in GUIDANCE.items():
            branch = _fill(texts[i], d)
            expr = F.when(lvl == level_name, branch) if expr is None else expr.when(lvl == level_name, branch)
        actions.append(expr.alias(f"action_{i + 1}"))
    return rows.select("patient_id", *actions)


def diagnoses_text() -> Column:
    a, c = F.col("has_asthma") == 1, F.col("has_copd") == 1
    return F.when(a & c, "Asthma, COPD").when(a, "Asthma").when(c, "COPD").otherwise("None")


def patient_profiles(current_patients_df: DataFrame) -> DataFrame:
    """Display forms for the patient card."""
    lvl = F.col("final_risk_level")
    return current_patients_df.select(
        "patient_id",
        F.concat_ws(" | ", F.col("patient_id"), F.coalesce(F.col("city"), F.lit("None")), lvl).alias("label"),
        F.col("final_risk_score").cast("long").alias("final_score"),
        F.concat(F.upper(F.substring(lvl, 1, 1)), F.substring(lvl, 2, 1 << 20)).alias("level_title"),
        F.col("ehr_risk_score").cast("long").alias("ehr_score"),
        F.col("weather_risk_score").cast("int").alias("weather_score"),
        F.coalesce(F.col("age").cast("string"), F.lit("n/a")).alias("age_text"),
        diagnoses_text().alias("diagnoses"),
        F.when(F.col("uses_oxygen") == 1, "Yes").otherwise("No").alias("oxygen"),
    )
