"""Backfilled alerts against a plain simulation of every cycle."""

import datetime as dt
import os

from aerisk import schemas
from aerisk.operators.backfill import Schedule, backfill_alerts
from aerisk.operators.current import ORDER_KEYS
from aerisk.plans.alerts import MARCH, rebuild_alert_log
from aerisk.plans.context import Tables


def simulated(scores, features, log, schedule):
    """(patient, alert time, event time, score) of each alert, cycle by cycle."""
    def order(row):
        return [(row[k] is not None, row[k]) if row[k] is not None else (False,) for k in ORDER_KEYS]

    def utc(t):
        return t.replace(tzinfo=None)

    waiting = sorted((r.asDict() for r in scores if r["kafka_timestamp"] and r["patient_id"]), key=lambda r: r["kafka_timestamp"])
    latest = {}
    for r in log:
        if r["alert_time"] and r["alert_time"] < utc(schedule.start):
            latest[r["patient_id"]] = max(r["alert_time"], latest.get(r["patient_id"], r["alert_time"]))
    current, alerts, now = {}, [], utc(schedule.start)
    while now <= utc(schedule.end):
        while waiting and waiting[0]["kafka_timestamp"] <= now:
            row = waiting.pop(0)
            held = current.get(row["patient_id"])
            if held is None or order(row) > order(held):
                current[row["patient_id"]] = row
        for patient, row in current.items():
            if row["final_risk_level"] == "high" and not (patient in latest and latest[patient] >= now - schedule.cooldown):
                latest[patient] = now
                alerts += [(patient, now, row["event_time"], row["final_risk_score"])] * features.count(patient)
        now += schedule.step
    return alerts


def test_backfill_equals_every_cycle(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    path = str(tmp_path / "log")
    log = rebuild_alert_log(t, MARCH, path)
    assert log.columns == schemas.ALERTS.fieldNames()
    rows = [(r["patient_id"], r["alert_time"], r["event_time"], r["final_risk_score"]) for r in log.collect()]
    got = [r for r in rows if r[1] >= MARCH.start.replace(tzinfo=None)]
    people = [r["patient_id"] for r in t.features().select("patient_id").collect()]
    want = simulated(t.scores().collect(), people, t.raw("alert_log").collect(), MARCH)
    assert sorted(got, key=repr) == sorted(want, key=repr) and want

    again = Tables(spark, t.root)
    again.raw = lambda table: spark.read.parquet(path) if table == "alert_log" else Tables.raw(again, table)
    repeated = rebuild_alert_log(again, MARCH, str(tmp_path / "again"))
    assert sorted(map(repr, repeated.collect())) == sorted(map(repr, log.collect()))


def test_a_patient_who_stays_high_is_alerted_after_each_cooldown():
    assert MARCH.pause * MARCH.step == dt.timedelta(hours=24, minutes=10)


def test_patients_who_score_alike_are_settled_together(spark):
    """One score row stands for three made-up patients; one of them had an alert an hour before the period."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schedule = Schedule(start, start + dt.timedelta(hours=24))
    scores = spark.createDataFrame([{
        "patient_id": "alike", "location_id": "a_ma", "event_id": "e", "event_time": start, "kafka_timestamp": start,
        "final_risk_score": 20.0, "final_risk_level": "high", "weather_risk_score": 9}], schemas.SCORES)
    members = spark.createDataFrame([("alike", p) for p in ("p1", "p2", "p3")], "score_class string, patient_id string")
    people = members.selectExpr("patient_id", "5L as ehr_risk_score", "60 as age", "1 as has_asthma", "0 as has_copd", "0 as uses_oxygen")
    log = spark.createDataFrame([{"patient_id": "p2", "alert_time": start - dt.timedelta(hours=1)}], schemas.ALERTS)
    found = backfill_alerts(scores, members, people, log, schedule).select("patient_id", "alert_time").collect()
    first, later = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 23, 10)
    assert sorted(map(tuple, found)) == [("p1", first), ("p2", later), ("p3", first)]
