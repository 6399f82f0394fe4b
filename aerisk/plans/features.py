"""Feature and baseline jobs, and the per-source feature reports behind them."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.functions.dates import date_literal
from aerisk.operators import baseline as baseline_ops
from aerisk.operators import features as feature_ops
from aerisk.operators import patients as patient_ops
from aerisk.operators.scoring import score_groups
from aerisk.plans.context import DEFAULT_TODAY, Tables
from aerisk.plans.duckdb_sql import FEATURE_CTES, slug_sql, with_ctes, years_sql
from aerisk.session import scratch_dir
from aerisk.sources.sinks import cohort_path, groups_path, members_path, write_snapshot
from aerisk.sources.tables import path_exists, preview_table

log = logging.getLogger(__name__)


def validated_patients(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Modern patient rows cleaned, aged at the reference date, in a listed town."""
    return Tables.over(spark, root).validated_patients()


def reference_date(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The latest encounter date, used when no reference date is given."""
    return feature_ops.reference_date(Tables.over(spark, root).raw("encounters"))


def condition_features(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return feature_ops.condition_features(t.raw("conditions"), t.as_of_col, t.days)


def encounter_features(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return feature_ops.encounter_features(t.raw("encounters"), t.as_of_col, t.days)


def medication_features(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return feature_ops.medication_features(t.raw("medications"), t.as_of_col, t.days)


def respiratory_cohort(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Tables.over(spark, root).cohort()


def feature_summary(spark: SparkSession, root: str | Tables) -> DataFrame:
    return feature_ops.feature_summary(Tables.over(spark, root).features())


def backtest_ehr_risk(spark: SparkSession, root: str | Tables, as_of: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """Check the vulnerability score against what followed: emergencies within ``horizon`` days, per score.

    The scores use only records dated by ``as_of`` (default: ``horizon`` days before the latest encounter).
    """
    t = Tables.over(spark, root)
    if as_of is None and t.as_of is not None:
        as_of = t.as_of - dt.timedelta(days=horizon)
    day = date_literal(as_of) if as_of is not None else F.lit(None).cast("date")
    scored = feature_ops.patient_features(
        patient_ops.validated_patients(t.raw("patients"), t.raw("towns"), day, towns_rows=t.town_rows),
        feature_ops.dated_until(t.raw("conditions"), day, "START", "DATE"),
        feature_ops.dated_until(t.raw("encounters"), day, "DATE", "START"),
        feature_ops.dated_until(t.raw("medications"), day, "START", "DATE"), day, t.days)
    return feature_ops.emergency_rates(scored, feature_ops.respiratory_emergencies(t.raw("encounters"), day, horizon))


def legacy_feature_patients(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Legacy lines through the strict address parse and town validation."""
    t = Tables.over(spark, root)
    return patient_ops.legacy_feature_patients(t.raw("patient_lines"), t.raw("towns"), t.as_of_col)


def recover_legacy_towns(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Legacy patients for whom the list of towns gives another town than the address pattern, or one at all."""
    t = Tables.over(spark, root)
    return patient_ops.recover_legacy_towns(t.raw("patient_lines"), t.raw("towns"))


def read_legacy_patients(spark: SparkSession, root: str | Tables) -> DataFrame:
    return patient_ops.read_legacy_patients(Tables.over(spark, root).raw("patient_lines"))


def baseline_flags(spark: SparkSession, root: str | Tables) -> DataFrame:
    return baseline_ops.baseline_flags(Tables.over(spark, root).raw("conditions"))


@dataclass
class FeatureBuild:
    """Where a feature build wrote its snapshots, and its summary row."""

    feature_path: str
    cohort_path: str
    summary: dict


def run_feature_build(tables: Tables, feature_path: str) -> FeatureBuild:
    """Build the feature snapshot and its cohort, then summarise the written table.

    The summary and the cohort are read from the snapshot just written, so the
    raw records are processed once.
    """
    spark = tables.spark
    tables.check_columns()
    write_snapshot(tables.features(), feature_path)
    written = spark.read.parquet(feature_path)
    write_snapshot(feature_ops.respiratory_cohort(written), cohort_path(feature_path))
    write_groups(spark, feature_path)
    summary = feature_ops.feature_summary(written).first().asDict()
    log.info("feature build at %s: %s", feature_path, summary)
    return FeatureBuild(feature_path, cohort_path(feature_path), summary)


def write_groups(spark: SparkSession, feature_path: str) -> None:
    """Write the score groups of the cohort snapshot, after adding the members of those that are new."""
    groups, members = score_groups(spark.read.parquet(cohort_path(feature_path)))
    path = members_path(feature_path)
    if path_exists(spark, path):
        known = spark.read.schema(members.schema).parquet(path).select("score_group").distinct()
        members = members.join(known, "score_group", "left_anti")
    members.write.mode("append").parquet(path)
    write_snapshot(groups, groups_path(feature_path))


def build_patient_features(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Batch job: raw records to the feature snapshot (returned) and the cohort snapshot."""
    out = scratch_dir(spark, "features") + "/patient_features"
    build = run_feature_build(Tables.over(spark, root), out)
    return spark.read.parquet(build.feature_path)


def baseline_people(tables: Tables, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Baseline input rows from whichever patient layout the export has."""
    return tables.baseline_people(date_literal(today))


def run_baseline_build(df: DataFrame, path: str) -> int:
    """Overwrite the baseline table and report its row count."""
    write_snapshot(df, path)
    rows = df.sparkSession.read.parquet(path).count()
    log.info("baseline table at %s: %d rows", path, rows)
    return rows


def patient_baseline_frame(spark: SparkSession, root: str | Tables, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    t = Tables.over(spark, root)
    return baseline_ops.patient_baseline(baseline_people(t, today), t.raw("conditions"))


def build_patient_baseline(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Batch job: modern patients and conditions to the baseline table (returned)."""
    path = scratch_dir(spark, "baseline") + "/patient_baseline"
    run_baseline_build(patient_baseline_frame(spark, root), path)
    return spark.read.parquet(path)


def legacy_baseline_frame(spark: SparkSession, root: str | Tables, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    t = Tables.over(spark, root)
    people = baseline_ops.legacy_baseline_patients(patient_ops.read_legacy_patients(t.raw("patient_lines")),
                                                   date_literal(today))
    return baseline_ops.patient_baseline(people, t.raw("conditions"))


def build_legacy_baseline(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Batch job: legacy text lines and conditions to baseline rows (returned)."""
    path = scratch_dir(spark, "legacy-baseline") + "/patient_baseline"
    run_baseline_build(legacy_baseline_frame(spark, root), path)
    return spark.read.parquet(path)


def preview_patient_baseline(spark: SparkSession, root: str | Tables, n: int = 10) -> DataFrame:
    """The first ``n`` baseline rows by patient id, each with the table's row count.

    The count is one scalar action; the schema is the frame's own.
    """
    total, schema, first = preview_table(patient_baseline_frame(spark, root), "patient_id", n,
                                         ("birth_date", "city", "zip"))
    log.info("baseline table: %d rows, schema %s", total, schema.simpleString())
    return first.withColumn("total_rows", F.lit(total).cast("long"))

# DuckDB statements of the same results, used by the tests as independent checks.
REFERENCE_DATE_SQL = with_ctes(FEATURE_CTES, "SELECT as_of FROM ref")
VALIDATED_PATIENTS_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM vp")
CONDITION_FEATURES_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM cf")
ENCOUNTER_FEATURES_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM ef")
MEDICATION_FEATURES_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM mf")
PATIENT_FEATURES_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM features")
RESPIRATORY_COHORT_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM cohort")
FEATURE_SUMMARY_SQL = with_ctes(FEATURE_CTES, """
SELECT t AS total_patients, h AS high_count, m AS medium_count, l AS low_count, c AS cohort_count,
  CASE WHEN t > 0 THEN ((2000 * h + t) // (2 * t)) / 10.0 END AS high_pct,
  CASE WHEN t > 0 THEN ((2000 * m + t) // (2 * t)) / 10.0 END AS medium_pct,
  CASE WHEN t > 0 THEN ((2000 * l + t) // (2 * t)) / 10.0 END AS low_pct,
  CASE WHEN t > 0 THEN ((2000 * c + t) // (2 * t)) / 10.0 END AS cohort_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS t,
  CAST(count(*) FILTER (WHERE ehr_risk_level = 'high') AS BIGINT) AS h,
  CAST(count(*) FILTER (WHERE ehr_risk_level = 'medium') AS BIGINT) AS m,
  CAST(count(*) FILTER (WHERE ehr_risk_level = 'low') AS BIGINT) AS l,
  (SELECT CAST(count(*) AS BIGINT) FROM cohort) AS c FROM features)
""")
BASELINE_FLAGS_BODY = """
SELECT PATIENT AS patient_id,
  CAST(max(CAST(contains(d, 'ASTHMA') AS INTEGER)) AS INTEGER) AS has_asthma,
  CAST(max(CAST(contains(d, 'CHRONIC OBSTRUCTIVE') OR contains(d, 'COPD') OR contains(d, 'EMPHYSEMA') AS INTEGER))
    AS INTEGER) AS has_copd,
  CAST(max(CAST(contains(d, 'HEART FAILURE') AS INTEGER)) AS INTEGER) AS has_heart_failure,
  CAST(max(CAST(contains(d, 'HYPERTENSION') AS INTEGER)) AS INTEGER) AS has_hypertension
FROM (SELECT PATIENT, upper(coalesce(DESCRIPTION, '')) AS d FROM conditions WHERE PATIENT IS NOT NULL)
GROUP BY PATIENT
"""
BASELINE_FLAGS_SQL = BASELINE_FLAGS_BODY

_BASELINE_PEOPLE = """
SELECT Id AS patient_id, TRY_CAST(regexp_extract(NULLIF(BIRTHDATE, ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE)
    AS birth_date, NULLIF(GENDER, '') AS gender, NULLIF(RACE, '') AS race, NULLIF(ETHNICITY, '') AS ethnicity,
  NULLIF(CITY, '') AS city, NULLIF(STATE, '') AS state, NULLIF(COUNTY, '') AS county, NULLIF(ZIP, '') AS zip,
  TRY_CAST(NULLIF(LAT, '') AS DOUBLE) AS lat, TRY_CAST(NULLIF(LON, '') AS DOUBLE) AS lon
FROM patients
"""
_LEGACY_PEOPLE = """
SELECT p[1] AS patient_id, TRY_CAST(regexp_extract(p[2], '^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS birth_date,
  p[13] AS race, p[14] AS ethnicity, p[15] AS gender,
  regexp_extract(p[17], '^.+? ([A-Za-z .''\\-]+) ([A-Z]{2}) ([0-9]{5}) US$', 1) AS city,
  regexp_extract(p[17], '^.+? ([A-Za-z .''\\-]+) ([A-Z]{2}) ([0-9]{5}) US$', 2) AS state,
  regexp_extract(p[17], '^.+? ([A-Za-z .''\\-]+) ([A-Z]{2}) ([0-9]{5}) US$', 3) AS zip
FROM (SELECT value, string_split(value, ',') AS p FROM patient_lines)
WHERE regexp_matches(value, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12},') AND len(p) = 17
"""


def _baseline_sql(people: str) -> str:
    age = years_sql("birth_date", "DATE '2026-03-31'")
    city_slug = slug_sql("coalesce(city, 'unknown')")
    state_slug = slug_sql("coalesce(state, 'unknown')")
    loc = f"{city_slug} || '_' || {state_slug}"
    return f"""
WITH bf AS ({BASELINE_FLAGS_BODY}), people AS ({people})
SELECT patient_id, birth_date, gender, race, ethnicity, city, state, county, zip, lat, lon, age, location_id,
  has_asthma, has_copd, has_heart_failure, has_hypertension,
  CAST(round(0.05 + CASE WHEN age >= 65 THEN 0.12 ELSE 0.0 END + 0.18 * has_asthma + 0.25 * has_copd
    + 0.22 * has_heart_failure + 0.10 * has_hypertension, 3) AS DOUBLE) AS baseline_risk
FROM (SELECT p.patient_id, birth_date, gender, race, ethnicity, city, state, county, zip, lat, lon,
    {age} AS age, {loc} AS location_id,
    coalesce(has_asthma, 0) AS has_asthma, coalesce(has_copd, 0) AS has_copd,
    coalesce(has_heart_failure, 0) AS has_heart_failure, coalesce(has_hypertension, 0) AS has_hypertension
  FROM people p LEFT JOIN bf ON p.patient_id = bf.patient_id)
"""


PATIENT_BASELINE_SQL = _baseline_sql(_BASELINE_PEOPLE)
READ_LEGACY_PATIENTS_SQL = _LEGACY_PEOPLE
LEGACY_BASELINE_SQL = _baseline_sql(
    "SELECT patient_id, birth_date, gender, race, ethnicity, city, state, CAST(NULL AS VARCHAR) AS county, zip, "
    "CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon FROM (" + _LEGACY_PEOPLE + ")"
)
PREVIEW_PATIENT_BASELINE_SQL = f"""
SELECT *, (SELECT count(*) FROM ({PATIENT_BASELINE_SQL})) AS total_rows FROM ({PATIENT_BASELINE_SQL})
ORDER BY patient_id NULLS LAST, birth_date NULLS LAST, city NULLS LAST, zip NULLS LAST LIMIT 10
"""
