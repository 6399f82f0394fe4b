"""Inputs as they come: tables in many files, late files, odd numbers, texts and time zones."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from aerisk.functions.dates import local_to_utc
from aerisk.functions.numeric import exact_mean, mean_above
from aerisk.operators.events import decode_events
from aerisk.operators.observations import geocode_queries, pick_geocode
from aerisk.operators.patient_reports import LIST_COLUMNS, search_patients
from aerisk.operators.patients import legacy_csv_fields, normalize_patients
from aerisk.plans.context import Tables
from aerisk.sources.tables import MissingColumnError


@pytest.mark.parametrize("values, mean", [
    ([1.0, 3e12], 1500000000000.5), ([3e12], 3e12), ([1.0, math.inf], math.inf), ([1e300], 1e300), ([-1.005], -1.01), ([1.0049999999], 1.0),
    ([None], None), ([0.125, None], 0.13)])
def test_means_take_every_value(spark, values, mean):
    assert spark.createDataFrame([(v,) for v in values], "v double").agg(exact_mean("v", 2)).first()[0] == mean


def test_a_mean_just_above_the_threshold(spark):
    df = spark.createDataFrame([(15.0000001, 15.0, math.inf)], "a double, b double, c double")
    assert tuple(df.agg(*(mean_above(c, 15) for c in "abc")).first()) == (True, False, True)


def test_reference_date_follows_new_files_in_subfolders(spark, tmp_path):
    for day in ("2026-01-01", "2026-02-02"):
        visit = spark.createDataFrame([("p", day)], "PATIENT string, START string")
        visit.write.mode("append").parquet(str(tmp_path / "encounters.parquet" / "part=1"))
        assert Tables(spark, str(tmp_path)).as_of == dt.date.fromisoformat(day)


def test_times_without_a_date_are_null(spark):
    rows = [('{"location_id": "a", "event_time": "12:30"}',), ('{"location_id": "b", "event_time": "2026-03-01T12:30:00Z"}',)]
    df = spark.createDataFrame(rows, "value string").withColumn("timestamp", F.current_timestamp())
    assert {r.location_id: r.event_time is None for r in decode_events(df).collect()} == {"a": True, "b": False}


def test_unknown_zones_give_null(spark):
    df = spark.createDataFrame([("2026-03-01T12:00", "Mars/Base"), ("2026-03-01T12:00", "UTC")], "t string, z string")
    got = df.select(local_to_utc(F.col("t"), F.col("z")).alias("at")).collect()
    assert got[0]["at"] is None and got[1]["at"] is not None


def test_towns_that_share_an_id_are_geocoded_once(spark):
    manifest = spark.createDataFrame([("x", "A", "MA", "\t02490 "), ("x", "B", "MA", None)], "location_id string, city string, state string, zip string")
    assert [r["query"] for r in geocode_queries(manifest).collect()] == ["02490", "B, MA"]
    answers = [("x", dt.datetime(2026, 3, 1), 1, '{"results": [{"name": "A", "latitude": 1.0, "longitude": 2.0, "postcodes": ["02490"]}]}')]
    assert pick_geocode(manifest, spark.createDataFrame(answers, "location_id string, fetched_at timestamp, request_id long, body string")).count() == 1


def test_quotes_and_backslashes(spark):
    line = spark.createDataFrame([('id,"say ""hi"", there","ends with \\",x',)], "value string")
    assert tuple(legacy_csv_fields(line).first())[:4] == ("id", 'say "hi", there', "ends with \\", "x")
    people = spark.createDataFrame([("a\\b",), ("ab",)], "patient_id string")
    people = people.withColumns({c: F.lit(None).cast("double") for c in LIST_COLUMNS if c != "patient_id"})
    assert [r.patient_id for r in search_patients(people, "A\\B").collect()] == ["a\\b"]


def test_a_missing_city_column_is_an_error(spark):
    with pytest.raises(MissingColumnError):
        normalize_patients(spark.createDataFrame([("p", "1960-01-01")], "Id string, BIRTHDATE string"), F.lit(dt.date(2026, 1, 1)))
