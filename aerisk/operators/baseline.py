"""The simple baseline risk: undated condition flags and a 0.05-0.92 weighted sum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions.dates import age_years, strict_date
from aerisk.functions.scoring import baseline_risk
from aerisk.functions.text import empty_to_null, keyword_hit_sql, location_id, upper_text
from aerisk.rules import BASELINE_FLAGS, BaselineWeights, KeywordFlag
from aerisk.sources.tables import MissingColumnError, column_or_null, pick_column, require_columns

BASELINE_FLAG_COLUMNS = tuple(r.name for r in BASELINE_FLAGS)
MODERN_COLUMNS = ("Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY", "CITY", "STATE", "COUNTY", "ZIP", "LAT", "LON")


def baseline_flags(conditions: DataFrame, rules: tuple[KeywordFlag, ...] = BASELINE_FLAGS) -> DataFrame:
    """Four undated flags per distinct patient from plain description substrings."""
    require_columns(conditions, ("PATIENT", "DESCRIPTION"), "conditions")
    upper = conditions.filter(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), upper_text("DESCRIPTION").alias("_text")
    )
    rows = upper.select("patient_id", *[F.expr(keyword_hit_sql(r, "_text")).alias(r.name) for r in rules])
    return rows.groupBy("patient_id").agg(*[F.max(F.col(r.name).cast("int")).alias(r.name) for r in rules])


def modern_baseline_patients(raw: DataFrame, today: Column) -> DataFrame:
    """Modern rows with no city validation; empty text is NULL."""
    require_columns(raw, MODERN_COLUMNS, "patients")
    birth = strict_date(empty_to_null(column_or_null(raw, "BIRTHDATE")))
    return raw.select(
        F.col(pick_column(raw, "Id", "ID")).alias("patient_id"),
        birth.alias("birth_date"),
        *[empty_to_null(column_or_null(raw, c)).alias(c.lower()) for c in
          ("GENDER", "RACE", "ETHNICITY", "CITY", "STATE", "COUNTY", "ZIP")],
        empty_to_null(column_or_null(raw, "LAT")).cast("string").try_cast("double").alias("lat"),
        empty_to_null(column_or_null(raw, "LON")).cast("string").try_cast("double").alias("lon"),
    ).withColumn("age", age_years(F.col("birth_date"), today).cast("long"))


def legacy_baseline_patients(legacy: DataFrame, today: Column) -> DataFrame:
    """Rows of :func:`aerisk.operators.patients.read_legacy_patients` in the baseline layout."""
    return legacy.select(
        "patient_id", "birth_date", "gender", "race", "ethnicity", "city", "state",
        F.lit(None).cast("string").alias("county"), "zip",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
    ).withColumn("age", age_years(F.col("birth_date"), today).cast("long"))


def patient_baseline(people: DataFrame, conditions: DataFrame, w: BaselineWeights = BaselineWeights()) -> DataFrame:
    """Baseline rows: location id (NULL parts as 'unknown'), flags joined by patient, risk."""
    flags = baseline_flags(conditions)
    joined = people.withColumn(
        "location_id", location_id(F.col("city"), F.col("state"), null_as="unknown")
    ).join(flags, "patient_id", "left")
    for c in BASELINE_FLAG_COLUMNS:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int"))
    return joined.withColumn("baseline_risk", baseline_risk("age", w)).select(*schemas.BASELINE.fieldNames())


def detect_layout(raw: DataFrame) -> str:
    """'modern' when the export has split address columns, 'legacy' for raw lines, else an error."""
    if pick_column(raw, "CITY", required=False) is not None:
        return "modern"
    if pick_column(raw, "value", required=False) is not None or pick_column(raw, "BIRTHPLACE", required=False):
        return "legacy"
    raise MissingColumnError(f"patients layout not recognised: {raw.columns}")
