"""Record intake, high-risk episodes, the vulnerability backtest, and reports from dated scores (all rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions.dates import date_literal
from aerisk.operators import current, events, features
from aerisk.operators.episodes import high_risk_episodes
from aerisk.plans import reports
from tests import rows

DAY = dt.datetime(2026, 3, 1)


def hour(n):
    return DAY + dt.timedelta(hours=n)


def test_episodes_join_high_readings_across_pauses_and_end_at_the_next_lower_one(spark):
    readings = [("a", 1, 20.0), ("a", 1, 3.0), ("a", 30, 25.0), ("a", 31, 17.9), ("a", 32, 18.0), ("b", 2, 5.0), ("c", None, 30.0)]
    scores = spark.createDataFrame([(p, None if h is None else hour(h), s) for p, h, s in readings],
                                   "patient_id string, event_time timestamp, final_risk_score double")
    found = sorted(tuple(r) for r in high_risk_episodes(scores).collect())
    assert found == [("a", hour(1), hour(30), hour(31), 2, 25.0), ("a", hour(32), hour(32), None, 1, 18.0)]


def test_records_are_kept_with_the_first_fault(spark):
    timed = '"event_time": "2026-03-01T10:00:00Z"'
    values = {
        "unreadable": ['{"location_id": "x_ma"', '[1]', '', '{"location_id": "x_ma", %s} more' % timed],
        "no_location": ["{}", '{"location_id": null}'],
        "no_patients": ['{"location_id": "y_ma", %s}' % timed],
        "no_time": ['{"location_id": "x_ma"}', '{"location_id": "x_ma", "event_time": "12:30"}'],
        None: ['{"location_id": "x_ma", "pm25": NaN, "aqi": "bad", %s}' % timed],
    }
    listed = [(reason, value) for reason, some in values.items() for value in some]
    records = spark.createDataFrame([(None, v.encode(), "t", 0, i, DAY, 0) for i, (_, v) in enumerate(listed)], schemas.RECORD)
    known = spark.createDataFrame([("x_ma",)], "location_id string")
    found = {r["offset"]: r["reason"] for r in events.faulty_records(records, known).collect()}
    assert found == {i: reason for i, (reason, _) in enumerate(listed) if reason}
    assert events.decode_events(records).count() == 4  # x_ma without a fault or without a time, and y_ma


def test_emergency_rates_use_later_visits_as_outcomes_only(spark):
    as_of = date_literal(rows.AS_OF)
    visits = rows.encounters(spark, [
        (rows.days_before(-1), "a", "Emergency room admission", "Acute bronchitis"),
        (rows.days_before(-90), "b", "Emergency hospital admission for asthma", None),
        (rows.days_before(-91), "c", "Emergency hospital admission for asthma", None),  # too late
        (rows.days_before(0), "d", "Emergency hospital admission for asthma", None),  # before the outcome window
        (rows.days_before(-2), "d", "Emergency room admission", "Fracture"),
    ])
    assert features.dated_until(visits, as_of, "START").count() == 1
    outcome = features.respiratory_emergencies(visits, as_of, 90)
    assert sorted(r[0] for r in outcome.collect()) == ["a", "b"]
    people = spark.createDataFrame([("a", 3, "low"), ("a", 9, "medium"), ("b", 3, "low"), ("c", 3, "low"), (None, 3, "low")],
                                   "patient_id string, ehr_risk_score long, ehr_risk_level string")
    rates = {r[0]: tuple(r)[1:] for r in features.emergency_rates(people, outcome).collect()}
    assert rates == {9: ("medium", 1, 1, 1.0), 3: ("low", 2, 1, 0.5)}


def test_reports_from_scores_stored_by_date_equal_the_direct_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    figures = reports.scores_partitioned_reports(spark, folder).cache()
    weather = reports.weather_by_location(spark, folder).select("location_id", F.col("events").cast("double")).collect()
    stored = figures.where("report = 'weather_by_location' and measure = 'events'").select("location_id", "value").collect()
    assert sorted(map(tuple, weather)) == sorted(map(tuple, stored))
    trend = reports.hourly_risk_trend(spark, folder).select("hour", "final_risk_level", F.col("patients").cast("double")).collect()
    stored = figures.where("report = 'hourly_risk_trend'").select("hour", "label", "value").collect()
    assert sorted(map(tuple, trend)) == sorted(map(tuple, stored))
    figures.unpersist()
