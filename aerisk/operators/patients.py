"""Patient rows from the modern and the legacy export: cleaning, ageing and town validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerisk.functions.dates import age_years, strict_date
from aerisk.functions.text import (
    LOOSE_ADDRESS,
    LOWER_UUID,
    STRICT_ADDRESS,
    empty_to_null,
    location_id,
    parse_address,
    word_case,
)
from aerisk.operators.joins import LOOKUP_BROADCAST_ROWS, checked_broadcast
from aerisk.sources.tables import column_or_null, pick_column, require_columns

LEGACY_FIELDS = (
    "ID", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "LAST", "SUFFIX",
    "MAIDEN", "MARITAL", "RACE", "ETHNICITY", "GENDER", "BIRTHPLACE", "ADDRESS",
)
LEGACY_CSV_SCHEMA = ", ".join(f"`f{i + 1}` STRING" for i in range(len(LEGACY_FIELDS)))

PATIENT_COLUMNS = (
    "patient_id", "age", "gender", "race", "ethnicity", "city", "state", "zip", "lat", "lon", "location_id",
)


MODERN_COLUMNS = ("Id", "BIRTHDATE", "GENDER", "RACE", "ETHNICITY", "CITY", "STATE", "ZIP", "LAT", "LON")


def is_legacy(names: Iterable[str]) -> bool:
    """Whether a table has the columns of the legacy export."""
    return {name.upper() for name in names} == set(LEGACY_FIELDS)


def check_layout(patients: DataFrame) -> None:
    """Fail unless the table has all columns of the modern or of the legacy export."""
    if pick_column(patients, "value", required=False) is None and not is_legacy(patients.columns):
        require_columns(patients, MODERN_COLUMNS, "patients")


def normalize_patients(raw: DataFrame, as_of: Column) -> DataFrame:
    """Modern rows: id, age at ``as_of``, demographics, word-cased city, numeric coordinates.

    Empty text is NULL. The id and CITY columns are required. The age is NULL unless BIRTHDATE is exactly yyyy-MM-dd.
    """
    id_col = pick_column(raw, "Id", "ID")
    birth = strict_date(empty_to_null(column_or_null(raw, "BIRTHDATE")))
    return raw.select(
        F.col(id_col).alias("patient_id"),
        age_years(birth, as_of).cast("int").alias("age"),
        empty_to_null(column_or_null(raw, "GENDER")).alias("gender"),
        empty_to_null(column_or_null(raw, "RACE")).alias("race"),
        empty_to_null(column_or_null(raw, "ETHNICITY")).alias("ethnicity"),
        word_case(empty_to_null(F.col(pick_column(raw, "CITY")))).alias("city"),
        empty_to_null(column_or_null(raw, "STATE")).alias("state"),
        empty_to_null(column_or_null(raw, "ZIP")).cast("string").alias("zip"),
        empty_to_null(column_or_null(raw, "LAT")).cast("string").try_cast("double").alias("lat"),
        empty_to_null(column_or_null(raw, "LON")).cast("string").try_cast("double").alias("lon"),
    )


def legacy_csv_fields(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Each text line parsed as one CSV record (double quotes group commas) into f1..f17."""
    parsed = F.from_csv(F.col(text_col), LEGACY_CSV_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'})
    return lines.select(parsed.alias("r")).select("r.*")


def normalize_legacy_patients(lines: DataFrame, as_of: Column) -> DataFrame:
    """Legacy lines as read by the feature build."""
    return legacy_people(legacy_csv_fields(lines), as_of)


def legacy_people(f: DataFrame, as_of: Column) -> DataFrame:
    """Legacy fields f1..f17 in the order of ``LEGACY_FIELDS``: strict address parse, NULL coordinates."""
    city, state, zip_code = parse_address(F.coalesce(F.col("f17"), F.lit("")), STRICT_ADDRESS)
    birth = strict_date(empty_to_null(F.col("f2")))
    return f.select(
        F.col("f1").alias("patient_id"),
        age_years(birth, as_of).cast("int").alias("age"),
        empty_to_null(F.col("f15")).alias("gender"),
        empty_to_null(F.col("f13")).alias("race"),
        empty_to_null(F.col("f14")).alias("ethnicity"),
        word_case(city).alias("city"),
        state.alias("state"),
        zip_code.alias("zip"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
    )


def validate_cities(patients: DataFrame, towns: DataFrame, state: str = "MA", towns_rows: int | None = None) -> DataFrame:
    """Rows whose state is exactly ``state`` and whose (word-cased) city is a listed town.

    The gazetteer is a fixed lookup list, broadcast after a row-count check
    (``towns_rows`` when the caller already knows it); repeated patient rows
    stay repeated.
    """
    gazetteer = towns.select(F.col("city").alias("_town"), F.col("state").alias("_town_state")).distinct()
    if towns_rows is None:
        side = checked_broadcast(gazetteer)
    else:
        side = F.broadcast(gazetteer) if towns_rows <= LOOKUP_BROADCAST_ROWS else gazetteer
    kept = patients.filter(F.col("state") == F.lit(state)).join(
        side,
        (F.col("city") == F.col("_town")) & (F.col("state") == F.col("_town_state")),
        "left_semi",
    )
    return kept.withColumn("location_id", location_id(F.col("city"), F.col("state"))).select(*PATIENT_COLUMNS)


def validated_patients(raw: DataFrame, towns: DataFrame, as_of: Column, towns_rows: int | None = None) -> DataFrame:
    """Modern export rows cleaned, aged at ``as_of`` and kept when they live in a listed town."""
    return validate_cities(normalize_patients(raw, as_of), towns, towns_rows=towns_rows)


def legacy_feature_patients(lines: DataFrame, towns: DataFrame, as_of: Column) -> DataFrame:
    """Legacy lines through the strict address parse and the same town validation."""
    return validate_cities(normalize_legacy_patients(lines, as_of), towns)


def with_listed_town(people: DataFrame, address: str, towns: DataFrame, state: str = "MA") -> DataFrame:
    """Adds ``listed_town``: the longest town of the list that ends an address before its state, ZIP and country; else NULL.

    Letter case doesn't matter, and something must stand before the town. There
    is a join for each number of words that town names have, so no address is
    compared with the whole list.
    """
    listed = towns.where(F.col("state") == state).groupBy(F.lower("city").alias("_name")).agg(F.min("city").alias("_listed"))
    listed = listed.withColumn("_size", F.size(F.split("_name", " ")))
    sizes = sorted((r["_size"] for r in listed.select("_size").distinct().collect()), reverse=True)
    before = F.lower(F.regexp_extract(F.col(address), f"(?s)^(.*) {state} [0-9]{{5}} US$", 1))
    found = people.withColumn("_words", F.split(before, " "))
    for size in sizes:
        names = checked_broadcast(listed.where(F.col("_size") == size).select(F.col("_name").alias(f"_name{size}"), F.col("_listed").alias(f"_listed{size}")))
        ends = F.size("_words") - size  # words before the town
        street = F.array_join(F.slice("_words", F.lit(1), F.greatest(ends, F.lit(0))), " ")
        tail = F.when((ends > 0) & (street != ""), F.array_join(F.slice("_words", F.greatest(ends, F.lit(0)) + 1, F.lit(size)), " "))
        found = found.withColumn("_tail", tail).join(names, F.col("_tail") == F.col(f"_name{size}"), "left").drop("_tail", f"_name{size}")
    longest = F.coalesce(*[F.col(f"_listed{size}") for size in sizes], F.lit(None).cast("string"))
    return found.withColumn("listed_town", longest).drop("_words", *[f"_listed{size}" for size in sizes])


def recover_legacy_towns(lines: DataFrame, towns: DataFrame, state: str = "MA") -> DataFrame:
    """Legacy patients whom the address pattern loses or puts in another town than the list of towns does."""
    fields = legacy_csv_fields(lines).select(F.col("f1").alias("patient_id"), F.col("f17").alias("address"))
    city, parsed_state, _ = parse_address(F.coalesce("address", F.lit("")), STRICT_ADDRESS)
    parsed = with_listed_town(fields, "address", towns, state).where("listed_town is not null").withColumn(
        "_parsed", F.when(parsed_state == state, word_case(city)))
    valid = checked_broadcast(towns.where(F.col("state") == state).select(F.col("city").alias("old_city")).distinct())
    joined = parsed.join(valid, F.col("_parsed") == F.col("old_city"), "left").where(~F.col("listed_town").eqNullSafe(F.col("old_city")))
    return joined.select("patient_id", "address", "old_city", F.col("listed_town").alias("city"), location_id(F.col("listed_town"), F.lit(state)).alias("location_id"))


def legacy_lines(raw: DataFrame) -> DataFrame:
    """Legacy rows as text lines (``value``), also where the export has split them into named columns."""
    if pick_column(raw, "value", required=False):
        return raw
    fields = [F.coalesce(F.col(pick_column(raw, name)), F.lit("")) for name in LEGACY_FIELDS]
    return raw.select(F.concat_ws(",", *fields).alias("value"))


def read_legacy_patients(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Salvage well-formed legacy lines and parse their loose address.

    Keeps lines that open with a lower-case UUID and a comma and split at every
    comma (no quoting) into exactly 17 fields. The loose address pattern lets
    the city run swallow the street words before it.
    """
    v = F.col(text_col)
    parts = F.split(v, ",", -1)
    kept = lines.filter(v.rlike(LOWER_UUID) & (F.size(parts) == len(LEGACY_FIELDS))).select(parts.alias("p"))

    def field(i: int) -> Column:
        return F.col("p")[i - 1]

    city, state, zip_code = parse_address(field(17), LOOSE_ADDRESS)
    return kept.select(
        field(1).alias("patient_id"),
        strict_date(field(2)).alias("birth_date"),
        field(13).alias("race"),
        field(14).alias("ethnicity"),
        field(15).alias("gender"),
        city.alias("city"),
        state.alias("state"),
        zip_code.alias("zip"),
    )
