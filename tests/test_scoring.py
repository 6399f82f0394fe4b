"""Event decoding, fan-out scoring (both join strategies) and latest-row selection."""

import datetime as dt
import json

from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.operators import current as co
from aerisk.operators.events import decode_events, encode_events, weather_risk_scores
from aerisk.operators.scoring import score_events

T0 = dt.datetime(2026, 3, 30, 12, 0)


def event(loc, when="2026-03-30T12:00:00Z", eid=None, **readings):
    body = {"event_id": eid or f"{loc}-1", "event_time": when, "location_id": loc, "city": "C", "state": "MA",
            "zip": "01000", "lat": 1.0, "lon": 2.0, "source": "provider-a", **readings}
    return json.dumps(body)


def records(spark, values, ts=T0):
    rows = [(None if v is None else v.encode(), "environment_raw", 0, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def test_decode_dirty_records(spark):
    vals = [
        event("a_ma", aqi=42.5, pm25=10.0),
        event("b_ma", when="03/02/2026 08:38", pm25=float("nan")),
        event("c_ma", when="2026-03-01T05:08:00-04:00", aqi=51),
        '{"event_id": "x", "location_id": "d_ma", "pm25": 1',  # truncated JSON, made up for the test
        "not json at all",
        event(None),
        json.dumps({"location_id": "e_ma", "extra": 1}),
    ]
    decoded = decode_events(records(spark, vals))
    assert decoded.schema.simpleString() == schemas.DECODED_EVENT.simpleString()
    got = {r["location_id"]: r for r in decoded.collect()}
    assert set(got) == {"a_ma", "b_ma", "c_ma", "e_ma"}
    assert got["a_ma"]["aqi"] is None and got["a_ma"]["pm25"] == 10.0
    assert got["b_ma"]["event_time"] is None and got["b_ma"]["pm25"] != got["b_ma"]["pm25"]
    assert got["c_ma"]["event_time"] == dt.datetime(2026, 3, 1, 9, 8)
    assert got["c_ma"]["kafka_timestamp"] == T0
    w = {r["location_id"]: r for r in weather_risk_scores(decode_events(records(spark, vals))).collect()}
    assert w["b_ma"]["pm25_score"] == 6 and w["a_ma"]["aqi_score"] == 0


def cohort(spark, rows):
    """rows: (patient, location, ehr, asthma, copd, emphysema)."""
    return spark.createDataFrame(
        [(p, l, e, a, c, m, 0) for p, l, e, a, c, m in rows],
        "patient_id string, location_id string, ehr_risk_score long, has_asthma int, has_copd int, "
        "has_emphysema int, has_chronic_bronchitis int",
    )


def test_fan_out_strategies_agree(spark):
    hot = [(f"h{i}", "hot_ma", i % 26, i % 2, (i // 2) % 2, 0) for i in range(120)]
    cold = [("c1", "cold_ma", 12, 0, 1, 0), ("c1", "cold_ma", 12, 0, 1, 0), ("n1", None, 5, 1, 0, 0)]
    co_df = cohort(spark, hot + cold)
    vals = [event("hot_ma", eid="hot_ma-1", pm25=260.0, humidity=90.0),
            event("hot_ma", eid="hot_ma-2", ozone=110.0, pm25=40.0),
            event("cold_ma", eid="cold_ma-1", pm25=260.0, humidity=90.0),
            event("cold_ma", eid="cold_ma-1", pm25=260.0, humidity=90.0),
            event("none_ma", eid="none_ma-1", aqi=301)]
    ev = decode_events(records(spark, vals))
    broadcast = score_events(ev, co_df, cohort_rows=co_df.count())
    salted = score_events(ev, co_df, cohort_rows=None, bucket_rows=7)
    cols = schemas.SCORES.fieldNames()
    b = sorted(tuple(r) for r in broadcast.select(*cols).collect())
    s = sorted(tuple(r) for r in salted.select(*cols).collect())
    assert b == s
    assert len(b) == 2 * 120 + 2 * 2  # repeats on both sides multiply; unmatched events vanish
    c1 = [r for r in broadcast.collect() if r["patient_id"] == "c1"][0]
    assert c1["final_risk_score"] == 30.8 and c1["final_risk_level"] == "high"
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()


def score_rows(spark, rows):
    """rows: (patient, event_time, kafka_ts, event_id, final, level)."""
    full = [(eid, et, kt, "loc_ma", None, None, None, None, None, None, None, None, p, 1, fs, lv)
            for p, et, kt, eid, fs, lv in rows]
    return spark.createDataFrame(full, schemas.SCORES)


def test_current_scores_order(spark):
    t = dt.datetime(2026, 3, 30, 10)
    rows = [
        ("p1", t, t, "e1", 5.0, "low"),
        ("p1", t + dt.timedelta(hours=1), t, "e2", 9.0, "medium"),
        ("p1", None, t + dt.timedelta(days=2), "e3", 30.0, "high"),
        ("p2", t, t, "a", 5.0, "low"),
        ("p2", t, t + dt.timedelta(seconds=1), "a", 6.0, "low"),
        ("p3", t, t, "b", 20.0, "high"),
        ("p3", t, t, "b", 21.0, "high"),
        ("p3", t, None, "z", 1.0, "low"),
    ]
    cur = {r["patient_id"]: r for r in co.current_scores(score_rows(spark, rows)).collect()}
    assert cur["p1"]["event_id"] == "e2"
    assert cur["p2"]["final_risk_score"] == 6.0
    assert cur["p3"]["final_risk_score"] == 21.0
    before = {r["patient_id"]: r for r in co.scores_as_of(score_rows(spark, rows), t + dt.timedelta(hours=1)).collect()}
    assert before["p1"]["event_id"] == "e1" and "p2" in before


def test_encode_round_trip(spark):
    vals = [event("a_ma", when="2026-03-01T05:08:00-04:00", aqi=51, pm25=None, ozone=float("nan"), humidity=0.1)]
    ev = decode_events(records(spark, vals)).drop("kafka_timestamp")
    enc = encode_events(ev)
    assert json.loads(enc.first()["value"].decode())["pm25"] is None
    back = decode_events(enc.withColumn("timestamp", F.lit(None).cast("timestamp"))).drop("kafka_timestamp")
    a, b = ev.first().asDict(), back.first().asDict()
    assert a.keys() == b.keys()
    for k in a:
        if isinstance(a[k], float) and a[k] != a[k]:
            assert b[k] != b[k]
        else:
            assert a[k] == b[k], k
    assert enc.first()["key"] == b"a_ma"


def test_event_broadcast_strategy_agrees(spark):
    co_df = cohort(spark, [(f"h{i}", "hot_ma", i % 26, i % 2, 0, 1) for i in range(50)] + [("c1", "cold_ma", 3, 1, 0, 0)])
    vals = [event("hot_ma", eid="hot_ma-1", pm25=60.0), event("cold_ma", eid="cold_ma-1", ozone=130.0),
            event("gone_ma", eid="gone_ma-1", aqi=200)]
    ev = decode_events(records(spark, vals))
    by_cohort = score_events(ev, co_df, cohort_rows=51)
    by_events = score_events(ev, co_df, event_rows=3)
    assert sorted(map(tuple, by_cohort.collect())) == sorted(map(tuple, by_events.collect()))
    plan = by_events._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan


def test_classes_stand_in_for_their_patients(spark):
    """Patients who share scores are scored once; those with several rows on their own."""
    import datetime as dt

    from aerisk.operators.current import newest_events
    from aerisk.operators.episodes import high_risk_episodes
    from aerisk.schemas import DECODED_EVENT
    from aerisk.operators.scoring import class_cohort, score_events, with_score_class

    people = [(f"p{i}", "a", i % 3 * 12, i % 2, 0, 0, 0) for i in range(30)] + [("twice", "a", 25, 1, 1, 0, 0), ("twice", "b", 0, 0, 0, 0, 0), (None, "b", 25, 1, 0, 1, 0)]
    cohort = spark.createDataFrame(people, "patient_id string, location_id string, ehr_risk_score long, has_asthma int, has_copd int, has_emphysema int, has_chronic_bronchitis int")
    at = dt.datetime(2026, 3, 1)
    rows = [{"event_id": str(i), "location_id": "ab"[i % 2], "event_time": at + dt.timedelta(hours=i), "kafka_timestamp": at, "aqi": [20, 180, 320][i % 3], "pm25": float(i * 9)} for i in range(12)]
    events = spark.createDataFrame([tuple(r.get(f.name) for f in DECODED_EVENT.fields) for r in rows], DECODED_EVENT)
    members = with_score_class(cohort)
    assert class_cohort(members).count() == 6 + 2 + 1
    found = high_risk_episodes(score_events(events, class_cohort(members), cohort_rows=9)).withColumnRenamed("patient_id", "score_class")
    expanded = members.select("score_class", "patient_id").distinct().join(found, "score_class").drop("score_class")
    want = high_risk_episodes(score_events(events, cohort, cohort_rows=33)).select(*expanded.columns)
    assert sorted(map(repr, expanded.collect())) == sorted(map(repr, want.collect())) != []
    assert newest_events(events.union(events), 3).count() == 4  # both copies of the last one
