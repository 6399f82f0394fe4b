"""Small hand-built raw tables for operator tests (all values are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PATIENT_COLS = "Id string, BIRTHDATE string, DEATHDATE string, RACE string, ETHNICITY string, GENDER string, " \
    "ADDRESS string, CITY string, STATE string, COUNTY string, ZIP string, LAT string, LON string"
CONDITION_COLS = "START string, STOP string, PATIENT string, CODE string, DESCRIPTION string"
ENCOUNTER_COLS = "Id string, START string, STOP string, PATIENT string, ENCOUNTERCLASS string, CODE string, " \
    "DESCRIPTION string, REASONCODE string, REASONDESCRIPTION string"
MEDICATION_COLS = "START string, STOP string, PATIENT string, CODE string, DESCRIPTION string, DISPENSES string"


def patient(pid, birth="1960-01-01", city="Harborview", state="MA", zip_code="02490", lat="41.5", lon="-72.8"):
    return (pid, birth, None, "white", "nonhispanic", "F", "1 Main St", city, state, "X County", zip_code, lat, lon)


def patients(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PATIENT_COLS)


def towns(spark: SparkSession, names=("Harborview", "Kellham", "Marlow-by-the-Lake", "Fall Brookley")) -> DataFrame:
    return spark.createDataFrame([(n, "MA") for n in names], "city string, state string")


def conditions(spark: SparkSession, rows) -> DataFrame:
    """rows: (start, patient, description)."""
    return spark.createDataFrame([(s, None, p, "1", d) for s, p, d in rows], CONDITION_COLS)


def encounters(spark: SparkSession, rows) -> DataFrame:
    """rows: (start, patient, description, reason)."""
    return spark.createDataFrame(
        [(f"e{i}", s, None, p, "emergency", "1", d, None, r) for i, (s, p, d, r) in enumerate(rows)], ENCOUNTER_COLS
    )


def medications(spark: SparkSession, rows) -> DataFrame:
    """rows: (start, stop, patient, description)."""
    return spark.createDataFrame([(s, e, p, "1", d, "1") for s, e, p, d in rows], MEDICATION_COLS)


AS_OF = dt.date(2026, 2, 28)


def days_before(n: int, as_of: dt.date = AS_OF) -> str:
    return (as_of - dt.timedelta(days=n)).isoformat()
