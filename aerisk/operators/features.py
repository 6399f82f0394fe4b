"""Per-patient respiratory features, the EHR vulnerability score and the cohort.

Each input is reduced to per-row indicator columns first. The feature build
unions the three indicator streams and aggregates them in one pass, so the
health records are shuffled once (after map-side partial aggregation, which
also absorbs a patient holding a large share of the rows) and joined to the
patients once, instead of three aggregates and three joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions import scoring
from aerisk.functions.dates import date_prefix
from aerisk.functions.numeric import percent
from aerisk.functions.text import keyword_hit_sql, upper_text
from aerisk.rules import (
    COHORT_FLAGS,
    CONDITION_FLAGS,
    ENCOUNTER_COUNTS,
    MEDICATION_FLAGS,
    EhrWeights,
    KeywordFlag,
)
from aerisk.sources.tables import column_or_null, pick_column

FLAG_COLUMNS = schemas.CONDITION_FLAG_COLUMNS + schemas.MEDICATION_FLAG_COLUMNS
COUNT_COLUMNS = schemas.ENCOUNTER_COUNT_COLUMNS

#: What the feature build reads of each table of records; of names in brackets, one is enough. STOP may be missing.
REQUIRED_COLUMNS = {
    "conditions": ("PATIENT", "DESCRIPTION", ("START", "DATE")),
    "encounters": ("PATIENT", "DESCRIPTION", "REASONDESCRIPTION", ("DATE", "START")),
    "medications": ("PATIENT", "DESCRIPTION", ("START", "DATE")),
}


def reference_date(encounters: DataFrame) -> DataFrame:
    """One row: ``as_of`` = the latest encounter date (DATE if present, else START)."""
    date_col = pick_column(encounters, "DATE", "START")
    return encounters.agg(F.max(date_prefix(F.col(date_col))).alias("as_of"))


def _recent(day: Column, as_of: Column, days: int) -> Column:
    """``as_of - day <= days``; later dates count, NULL dates never do."""
    return day >= F.date_sub(as_of, days)


def within_lookback(df: DataFrame, date_col: str, as_of: Column, days: int = 90) -> DataFrame:
    """Rows whose date (the yyyy-MM-dd at the start of ``date_col``) is at most ``days`` before ``as_of``.

    There is no upper bound: rows dated after ``as_of`` are kept. ISO dates sort
    as text, so the plain comparison drops no such row and reaches the scan,
    which skips older blocks.
    """
    at_least = F.col(date_col) >= F.date_sub(as_of, days).cast("string")
    return df.filter(at_least & _recent(date_prefix(F.col(date_col)), as_of, days))


def fill_missing_features(df: DataFrame) -> DataFrame:
    """Flags and counts absent after the left joins become 0, with their declared types."""
    return df.fillna(0, subset=[c for c in FLAG_COLUMNS + COUNT_COLUMNS if c in df.columns])


def _upper_columns(rules: tuple[KeywordFlag, ...]) -> list[Column]:
    """Each text column the rules read, upper-cased once per row as ``_U_<column>``."""
    names = sorted({r.column for r in rules})
    return [upper_text(n).alias(f"_U_{n}") for n in names]


def _hits(rules: tuple[KeywordFlag, ...], recent: str | None = None) -> list[Column]:
    out = []
    for rule in rules:
        hit = keyword_hit_sql(rule, f"_U_{rule.column}")
        if rule.recent_only and recent is not None:
            hit = f"({hit} AND coalesce(`{recent}`, false))"
        out.append(F.expr(hit).alias(rule.name))
    return out


def condition_indicators(conditions: DataFrame, as_of: Column, days: int = 90,
                         rules: tuple[KeywordFlag, ...] = CONDITION_FLAGS) -> DataFrame:
    """Per diagnosis row: the patient and one boolean per condition rule."""
    day = date_prefix(F.col(pick_column(conditions, "START", "DATE")))
    src = conditions.filter(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"),
        *_upper_columns(rules),
        _recent(day, as_of, days).alias("_recent"),
    )
    return src.select("patient_id", *_hits(rules, "_recent"))


def encounter_indicators(encounters: DataFrame, as_of: Column, days: int = 90,
                         rules: tuple[KeywordFlag, ...] = ENCOUNTER_COUNTS) -> DataFrame:
    """Per visit inside the lookback window: the patient and one boolean per counter."""
    recent = within_lookback(encounters, pick_column(encounters, "DATE", "START"), as_of, days)
    kept = recent.filter(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"),
        column_or_null(encounters, "DESCRIPTION").alias("DESCRIPTION"),
        column_or_null(encounters, "REASONDESCRIPTION").alias("REASONDESCRIPTION"),
    )
    src = kept.select("patient_id", *_upper_columns(rules))
    return src.select("patient_id", *_hits(rules))


def dated_until(df: DataFrame, as_of: Column, *date_columns: str) -> DataFrame:
    """Rows that were known at ``as_of``: dated by then, or undated."""
    day = date_prefix(F.col(pick_column(df, *date_columns)))
    return df.where(day.isNull() | (day <= as_of))


def respiratory_emergencies(encounters: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Distinct patients with an asthma admission, or an emergency for a respiratory reason, up to ``days`` after ``as_of``."""
    day = date_prefix(F.col(pick_column(encounters, "DATE", "START")))
    visits = encounter_indicators(encounters.where((day > as_of) & (day <= F.date_add(as_of, days))), as_of)
    emergency = F.col("asthma_emergency_admission_count") | (F.col("emergency_encounter_count") & F.col("respiratory_reason_count"))
    return visits.where(emergency).select("patient_id").distinct()


def emergency_rates(features: DataFrame, emergencies: DataFrame) -> DataFrame:
    """Per vulnerability score: patients, how many had an emergency, and their share. Repeated patients count once, at their highest score."""
    people = features.where("patient_id is not null").groupBy("patient_id").agg(
        F.max(F.struct("ehr_risk_score", "ehr_risk_level")).alias("risk"))
    outcome = people.join(emergencies.withColumn("had", F.lit(1)), "patient_id", "left")
    counts = outcome.groupBy("risk.ehr_risk_score", "risk.ehr_risk_level").agg(
        F.count("*").alias("patients"), F.count("had").alias("with_emergency"))
    return counts.withColumn("emergency_rate", F.col("with_emergency") / F.col("patients"))


def active_medications(meds: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Prescriptions started by ``as_of`` and not stopped before ``as_of - days``.

    A NULL or empty STOP (or no STOP column) is ongoing; a STOP that is not a
    date (such as 'ongoing') makes the row inactive, as does an unreadable START.
    """
    start = date_prefix(F.col(pick_column(meds, "START", "DATE")))
    stop_raw = column_or_null(meds, "STOP")
    stop = date_prefix(stop_raw)
    open_ended = stop_raw.isNull() | (stop_raw == F.lit(""))
    active = (start <= as_of) & (open_ended | (stop >= F.date_sub(as_of, days)))
    return meds.filter(F.col("PATIENT").isNotNull() & F.coalesce(active, F.lit(False)))


def medication_indicators(meds: DataFrame, as_of: Column, days: int = 90,
                          rules: tuple[KeywordFlag, ...] = MEDICATION_FLAGS) -> DataFrame:
    src = active_medications(meds, as_of, days).select(
        F.col("PATIENT").alias("patient_id"), column_or_null(meds, "DESCRIPTION").alias("DESCRIPTION")
    ).select("patient_id", *_upper_columns(rules))
    return src.select("patient_id", *_hits(rules))


def _flag_agg(names) -> list[Column]:
    return [F.max(F.col(n).cast("int")).alias(n) for n in names]


def _count_agg(names) -> list[Column]:
    return [F.sum(F.col(n).cast("long")).alias(n) for n in names]


def condition_features(conditions: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Six condition flags per distinct patient: four ever-present, two recent."""
    ind = condition_indicators(conditions, as_of, days)
    return ind.groupBy("patient_id").agg(*_flag_agg(schemas.CONDITION_FLAG_COLUMNS))


def encounter_features(encounters: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Five overlapping visit counts per patient with at least one recent visit."""
    ind = encounter_indicators(encounters, as_of, days)
    return ind.groupBy("patient_id").agg(*_count_agg(COUNT_COLUMNS))


def medication_features(meds: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Four medication flags per patient with an active prescription."""
    ind = medication_indicators(meds, as_of, days)
    return ind.groupBy("patient_id").agg(*_flag_agg(schemas.MEDICATION_FLAG_COLUMNS))


def health_indicators(conditions: DataFrame, encounters: DataFrame, meds: DataFrame,
                      as_of: Column, days: int = 90) -> DataFrame:
    """All 15 flags and counts per patient from one aggregation over the three sources."""
    all_cols = FLAG_COLUMNS + COUNT_COLUMNS

    def widen(df: DataFrame, present: tuple[str, ...]) -> DataFrame:
        exprs = ["patient_id"] + [
            f"CAST(`{c}` AS BIGINT) AS `{c}`" if c in present else f"0L AS `{c}`" for c in all_cols
        ]
        return df.selectExpr(*exprs)

    unioned = (
        widen(condition_indicators(conditions, as_of, days), schemas.CONDITION_FLAG_COLUMNS)
        .unionByName(widen(encounter_indicators(encounters, as_of, days), COUNT_COLUMNS))
        .unionByName(widen(medication_indicators(meds, as_of, days), schemas.MEDICATION_FLAG_COLUMNS))
    )
    return unioned.groupBy("patient_id").agg(
        *[F.max(c).cast("int").alias(c) for c in FLAG_COLUMNS],
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
    )


def score_features(df: DataFrame, as_of: Column, w: EhrWeights = EhrWeights()) -> DataFrame:
    """Add the component scores, the capped EHR score, its level and ``last_updated``."""
    parts = df.withColumns({
        "age_score": scoring.age_score("age", w),
        "condition_score": scoring.condition_score(w),
        "encounter_score": scoring.encounter_score(w),
        "medication_score": scoring.medication_score(w),
    })
    total = parts.withColumn("ehr_risk_score", scoring.ehr_risk_score(w))
    return total.withColumns({
        "ehr_risk_level": scoring.level("ehr_risk_score", w.high_at, w.medium_at),
        "last_updated": as_of.cast("date"),
    })


def patient_features(patients: DataFrame, conditions: DataFrame, encounters: DataFrame, meds: DataFrame,
                     as_of: Column, days: int = 90, w: EhrWeights = EhrWeights()) -> DataFrame:
    """One scored feature row per validated patient row (repeats stay), 33 columns."""
    ind = health_indicators(conditions, encounters, meds, as_of, days)
    filled = fill_missing_features(patients.join(ind, "patient_id", "left"))
    return score_features(filled, as_of, w).select(*schemas.FEATURES.fieldNames())


def in_cohort(flags: tuple[str, ...] = COHORT_FLAGS) -> Column:
    return F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in flags]) == 1


def respiratory_cohort(features: DataFrame, flags: tuple[str, ...] = COHORT_FLAGS) -> DataFrame:
    """Feature rows with any respiratory condition or medication flag."""
    return features.filter(in_cohort(flags))


def feature_summary(features: DataFrame) -> DataFrame:
    """One row of totals and shares (1 dp) per EHR level and for the cohort, in one pass."""
    agg = features.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("ehr_risk_level") == "high").alias("high_count"),
        F.count_if(F.col("ehr_risk_level") == "medium").alias("medium_count"),
        F.count_if(F.col("ehr_risk_level") == "low").alias("low_count"),
        F.count_if(in_cohort()).alias("cohort_count"),
    )
    t = F.col("total_patients")
    return agg.select(
        "total_patients", "high_count", "medium_count", "low_count", "cohort_count",
        *[percent(F.col(f"{k}_count"), t).alias(f"{k}_pct") for k in ("high", "medium", "low", "cohort")],
    )
