"""Scalar expressions: bands, scores, exact rounding, text and dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerisk.functions import scoring
from aerisk.functions.dates import age_years, date_prefix, hour_bucket, local_to_utc, strict_date
from aerisk.functions.numeric import exact_mean, percent, round_ratio
from aerisk.functions.text import LOOSE_ADDRESS, STRICT_ADDRESS, location_id, parse_address, title_case, word_case


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("age,expected", [(49, 0), (50, 1), (65, 2), (75, 3), (None, 0)])
def test_age_score(spark, age, expected):
    assert one(spark, scoring.age_score, age, "int") == expected


@pytest.mark.parametrize("aqi,expected", [(50, 0), (51, 1), (300, 5), (301, 6), (None, 0)])
def test_aqi_band(spark, aqi, expected):
    assert one(spark, scoring.aqi_score, aqi, "int") == expected


@pytest.mark.parametrize("h,expected", [(24.9, 1), (25.0, 0), (70.0, 0), (85.0, 1), (85.1, 2), (None, 0)])
def test_humidity_band(spark, h, expected):
    assert one(spark, scoring.humidity_score, h, "double") == expected


@pytest.mark.parametrize("t,expected", [(-10.1, 2), (-10.0, 1), (0.0, 0), (32.0, 0), (38.0, 1), (38.1, 2)])
def test_temperature_band(spark, t, expected):
    assert one(spark, scoring.temperature_score, t, "double") == expected


def test_nan_takes_top_band(spark):
    assert one(spark, scoring.pm25_score, float("nan"), "double") == 6
    assert one(spark, scoring.ozone_score, float("nan"), "double") == 5


# Worked examples: (ehr, asthma, copd, readings, weather, final, level)
GOLDEN = [
    (0, 0, 0, {}, 0, 0.0, "low"),
    (0, 0, 0, {"pm25": 260.0, "humidity": 90.0}, 8, 8.0, "medium"),
    (12, 0, 1, {}, 0, 12.0, "medium"),
    (12, 0, 1, {"pm25": 260.0, "humidity": 90.0}, 8, 30.8, "high"),
    (5, 1, 0, {"pm25": 40.0, "ozone": 110.0}, 6, 15.5, "medium"),
    (25, 1, 1, {"aqi": 301, "ozone": 201.0, "humidity": 86.0, "temperature_c": 39.0}, 15, 63.0, "high"),
]


@pytest.mark.parametrize("ehr,asthma,copd,readings,weather,final,lvl", GOLDEN)
def test_final_score_golden(spark, ehr, asthma, copd, readings, weather, final, lvl):
    from aerisk.operators.events import with_weather_scores

    row = {"aqi": None, "pm25": None, "ozone": None, "humidity": None, "temperature_c": None, **readings}
    df = spark.createDataFrame(
        [(row["aqi"], row["pm25"], row["ozone"], row["humidity"], row["temperature_c"], ehr, asthma, copd)],
        "aqi int, pm25 double, ozone double, humidity double, temperature_c double, ehr long, asthma int, copd int",
    )
    scored = with_weather_scores(df).withColumn(
        "final", scoring.final_risk_score("ehr", "weather_risk_score", "ozone_score", "particulate_score", "asthma", "copd")
    ).withColumn("lvl", scoring.level("final", 18.0, 8.0)).first()
    assert scored["weather_risk_score"] == weather
    assert scored["final"] == pytest.approx(final)
    assert scored["lvl"] == lvl


def test_exact_mean_half_away(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (None,)], "v double")
    assert df.agg(exact_mean("v", 2).alias("m")).first()["m"] == 1.01  # 1.005 -> 1.01
    neg = spark.createDataFrame([(-1.0,), (-1.01,)], "v double")
    assert neg.agg(exact_mean("v", 2).alias("m")).first()["m"] == -1.01
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(exact_mean("v", 2).alias("m")).first()["m"] is None
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    m = nan.agg(exact_mean("v", 2).alias("m")).first()["m"]
    assert m != m


def test_exact_mean_float_sum_noise(spark):
    # 0.1 + 0.2 sums to 0.30000000000000004 in floating point; the exact mean is 0.15 -> 0.2
    df = spark.createDataFrame([(0.1,), (0.2,)], "v double")
    assert df.agg(exact_mean("v", 1).alias("m")).first()["m"] == 0.2


def test_percent_and_ratio(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (2, 3)], "c long, t long")
    got = [r["p"] for r in df.select(percent(F.col("c"), F.col("t")).alias("p")).collect()]
    assert got == [12.5, None, 66.7]
    got = df.select(round_ratio(F.col("c") * 5, F.col("t"), 0).alias("r")).first()["r"]
    assert got == 1.0  # 5/8 = 0.625 -> 1


def test_word_case_and_title_case(spark):
    rows = spark.createDataFrame(
        [("HARBORVIEW",), ("harborview ",), ("Marlow-by-the-Lake",), ("o'dell crossing",), ("",)], "c string"
    )
    out = rows.select(word_case(F.col("c")).alias("w"), title_case(F.col("c")).alias("t")).collect()
    assert [r["w"] for r in out] == ["Harborview", "Harborview ", "Marlow-by-the-lake", "O'dell Crossing", ""]
    assert [r["t"] for r in out] == ["Harborview", "Harborview ", "Marlow-By-The-Lake", "O'Dell Crossing", ""]


def test_location_id(spark):
    df = spark.createDataFrame([("North Dunmere", "MA"), (None, None), ("", "")], "c string, s string")
    got = [r["l"] for r in df.select(location_id(F.col("c"), F.col("s"), null_as="unknown").alias("l")).collect()]
    assert got == ["north_dunmere_ma", "unknown_unknown", "_"]


@pytest.mark.parametrize(
    "address,strict,loose",
    [
        ("123 Fletcher Isle New Bedford MA 02742 US", "New Bedford", "Fletcher Isle New Bedford"),
        ("9 Elm Fall Hingham MA 02043 US", "Fall Hingham", "Elm Fall Hingham"),
        ("5 Main St Mount Washington MA 01258 US", "Washington", "Main St Mount Washington"),
        ("7 Shore Rd Manchester-by-the-Sea MA 01944 US", "", "Shore Rd Manchester-by-the-Sea"),
        ("Boston MA 02101 US", "", ""),
    ],
)
def test_address_parsing(spark, address, strict, loose):
    df = spark.createDataFrame([(address,)], "a string")
    s_city = parse_address(F.col("a"), STRICT_ADDRESS)[0]
    l_city = parse_address(F.col("a"), LOOSE_ADDRESS)[0]
    row = df.select(s_city.alias("s"), l_city.alias("l")).first()
    assert (row["s"], row["l"]) == (strict, loose)


def test_dates(spark):
    df = spark.createDataFrame(
        [("2020-02-29", "2026-02-24T17:22:07Z"), ("02/29/2020", "2026/02/24"), ("unknown", None)], "b string, s string"
    )
    out = df.select(strict_date(F.col("b")).alias("b"), date_prefix(F.col("s")).alias("s")).collect()
    assert out[0]["b"] == dt.date(2020, 2, 29) and out[0]["s"] == dt.date(2026, 2, 24)
    assert out[1]["b"] is None and out[1]["s"] is None
    assert out[2]["b"] is None and out[2]["s"] is None


@pytest.mark.parametrize(
    "birth,as_of,years",
    [("2000-02-29", "2001-02-28", 1), ("2000-03-31", "2001-03-30", 0), ("2000-01-30", "2001-01-31", 1),
     ("1950-06-15", "2026-06-14", 75), ("1950-06-15", "2026-06-15", 76)],
)
def test_age_years(spark, birth, as_of, years):
    df = spark.createDataFrame([(dt.date.fromisoformat(birth), dt.date.fromisoformat(as_of))], "b date, a date")
    assert df.select(age_years(F.col("b"), F.col("a")).alias("y")).first()["y"] == years


def test_hour_bucket_and_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 13, 59, 59),)], "t timestamp")
    assert df.select(hour_bucket(F.col("t")).alias("h")).first()["h"] == dt.datetime(2026, 3, 1, 13, 0)
    local = spark.createDataFrame(
        [("2026-03-08T02:30", "America/New_York"), ("2026-11-01T01:30", "America/New_York"), ("2026-03-01T00:20", "UTC")],
        "t string, z string",
    ).select(local_to_utc(F.col("t"), F.col("z")).alias("u")).collect()
    # A skipped hour moves forward; a repeated hour takes the earlier (daylight) offset.
    assert local[0]["u"] == dt.datetime(2026, 3, 8, 7, 30)
    assert local[1]["u"] == dt.datetime(2026, 11, 1, 5, 30)
    assert local[2]["u"] == dt.datetime(2026, 3, 1, 0, 20)


def test_time_expressions_ignore_session_zone(spark):
    from aerisk.functions.dates import display_time, utc_date

    df = spark.createDataFrame([("2026-03-08T02:30", "America/New_York"), ("2026-11-01T01:30", "America/New_York")],
                               "t string, z string").select(local_to_utc(F.col("t"), F.col("z")).alias("u"))
    def shown(d):
        return d.select(
            F.unix_micros("u").alias("m"), display_time(F.col("u"), "America/Chicago", "yyyy-MM-dd HH:mm").alias("d"),
            utc_date(F.col("u")).alias("day"),
        ).collect()
    before = shown(df)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = shown(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert [r["d"] for r in before] == ["2026-03-08 01:30", "2026-11-01 00:30"]
    assert [r["day"] for r in before] == [dt.date(2026, 3, 8), dt.date(2026, 11, 1)]


@pytest.mark.parametrize("readings, mean", [
    ([(2.675, 3), (-1.25, 1), (None, 7)], 1.69),
    ([(0.125, 40_000_000)], 0.13),
    ([(-0.005, 1_000_000)], -0.01),
    ([(3e12, 2), (1.5, 2)], 1500000000000.75),
    ([(float("inf"), 2), (1.0, 1)], float("inf")),
    ([(None, 4)], None),
])
def test_a_weight_repeats_a_value(spark, readings, mean):
    assert spark.createDataFrame(readings, "x double, n long").agg(exact_mean("x", 2, F.col("n"))).first()[0] == mean
