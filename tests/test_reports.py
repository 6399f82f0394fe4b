"""Reports, transitions, alerts and status rows on hand-built score and alert rows."""

import datetime as dt

from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.operators import alerts as ao
from aerisk.operators import current as co
from aerisk.operators import locations as lo
from aerisk.operators import patient_reports as pr
from aerisk.operators import reports as ro
from aerisk.operators import status as so

NOW = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
N = dt.datetime(2026, 3, 31)


def scores(spark, rows):
    """rows: (patient, location, event_time, final, level, aqi, pm25, ozone)."""
    full = [(f"{l}-{i}", et, et, l, 10.0, pm, None, oz, None, aq, 50.0, 1.0, p, 3, fs, lv)
            for i, (p, l, et, fs, lv, aq, pm, oz) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SCORES)


def test_transitions_and_velocity(spark):
    rows = [
        ("p1", "a_ma", N - dt.timedelta(hours=30), 10.0, "medium", 50, 10.0, 20.0),
        ("p1", "a_ma", N - dt.timedelta(hours=1), 20.0, "high", 50, 10.0, 20.0),
        ("p2", "a_ma", N - dt.timedelta(hours=24), 20.0, "high", 50, 10.0, 20.0),  # exactly 24 h old: 'new'
        ("p3", "b_ma", N - dt.timedelta(hours=48), 19.0, "high", 50, 10.0, 20.0),
        ("p3", "b_ma", N - dt.timedelta(hours=2), 7.5, "low", 50, 10.0, 20.0),
    ]
    s = scores(spark, rows)
    cur = co.current_scores(s)
    tr = {(r["from_level"], r["to_level"]): r["patient_count"]
          for r in ro.risk_transitions(cur, co.scores_as_of(s, NOW - dt.timedelta(hours=24))).collect()}
    assert tr == {("medium", "high"): 1, ("new", "high"): 1, ("high", "low"): 1}
    assert sum(tr.values()) == cur.count()
    mv = ro.movement_summary(ro.risk_transitions(cur, co.scores_as_of(s, NOW - dt.timedelta(hours=24)))).first()
    assert (mv["newly_high"], mv["improved"], mv["stable_high"]) == (2, 1, 0)
    vel = ro.risk_velocity(cur, co.scores_as_of(s, NOW - dt.timedelta(hours=6))).collect()
    assert [(r["patient_id"], r["delta_score"]) for r in vel] == [("p1", 10.0), ("p2", 0.0), ("p3", -11.5)]


def test_window_reports(spark):
    rows = [
        ("p1", "a_ma", N - dt.timedelta(hours=1, minutes=30), 10.0, "medium", 101, 15.0, 70.0),
        ("p2", "a_ma", N - dt.timedelta(hours=1, minutes=10), 30.0, "high", 100, 15.02, 70.0),
        ("p1", "a_ma", N - dt.timedelta(hours=1, minutes=5), 12.0, "medium", None, None, None),
        ("p3", "b_ma", N - dt.timedelta(hours=25), 5.0, "low", 300, 300.0, 300.0),
        ("p4", "c_ma", N + dt.timedelta(hours=5), 5.0, "low", 10, 1.0, 1.0),
    ]
    s = scores(spark, rows)
    trend = ro.pollutant_trend(s, NOW).collect()
    assert [r["hour"] for r in trend] == [dt.datetime(2026, 3, 30, 22), dt.datetime(2026, 3, 31, 5)]
    assert trend[0]["avg_aqi"] == 100.5 and trend[0]["avg_pm25"] == 15.01
    v = ro.threshold_violations(s, NOW).first()
    assert (v["total_locations"], v["pm25_over_who"], v["ozone_over_epa"], v["aqi_unhealthy"]) == (2, 1, 0, 1)
    sev = {r["pollutant"]: (r["share"], r["severity"]) for r in ro.violation_severity(ro.threshold_violations(s, NOW)).collect()}
    assert sev == {"PM2.5": (0.5, "high"), "Ozone": (0.0, "low"), "AQI": (0.5, "high")}
    w = ro.weather_by_location(s, NOW).collect()
    assert [r["location_id"] for r in w] == ["a_ma", "c_ma"] and w[0]["events"] == 3 and w[0]["max_aqi"] == 101
    hourly = {(r["hour"], r["final_risk_level"]): r["patients"] for r in ro.hourly_risk_trend(s, NOW).collect()}
    assert hourly == {(dt.datetime(2026, 3, 30, 22), "medium"): 1, (dt.datetime(2026, 3, 30, 22), "high"): 1,
                      (dt.datetime(2026, 3, 31, 5), "low"): 1}
    empty = ro.threshold_violations(s.filter(F.lit(False)), NOW).first()
    assert tuple(empty) == (0, 0, 0, 0)
    assert ro.violation_severity(ro.threshold_violations(s.filter(F.lit(False)), NOW)).count() == 0


def features(spark, rows):
    """rows: (patient, location, city, asthma, copd, oxygen, ehr)."""
    base = {f.name: None for f in schemas.FEATURES.fields}
    out = []
    for p, l, c, a, cp, o, e in rows:
        r = dict(base, patient_id=p, location_id=l, city=c, state="MA", zip="01000", age=70, has_asthma=a,
                 has_copd=cp, uses_oxygen=o, ehr_risk_score=e, ehr_risk_level="high")
        out.append(tuple(r[f.name] for f in schemas.FEATURES.fields))
    return spark.createDataFrame(out, schemas.FEATURES)


def alert_log(spark, rows):
    """rows: (patient, alert_time, location, final, aqi)."""
    full = [(p, t, t, l, f, 10, 3, a, 1.0, 1.0, 70, 1, 0, 1) for p, t, l, f, a in rows]
    return spark.createDataFrame(full, schemas.ALERTS)


def test_alert_cooldown(spark):
    s = scores(spark, [(p, "a_ma", N - dt.timedelta(hours=3), 25.0, "high", 120, 40.0, 80.0)
                       for p in ("p1", "p2", "p3", "p4")] + [("p5", "a_ma", N, 5.0, "low", 1, 1.0, 1.0)])
    f = features(spark, [("p1", "a_ma", "A", 1, 0, 1, 12), ("p2", "a_ma", "A", 0, 1, 0, 12),
                         ("p3", "a_ma", "A", 0, 0, 0, 12), ("p4", "a_ma", "A", 0, 0, 0, 12),
                         ("p4", "a_ma", "A", 0, 0, 0, 12), ("p5", "a_ma", "A", 0, 0, 0, 1)])
    log = alert_log(spark, [("p1", N - dt.timedelta(hours=24), "a_ma", 20.0, 100),
                            ("p2", N - dt.timedelta(hours=24, seconds=1), "a_ma", 20.0, 100),
                            (None, N - dt.timedelta(hours=1), "a_ma", 20.0, None)])
    new = ao.new_alerts(co.current_scores(s), f, log, NOW)
    got = sorted(r["patient_id"] for r in new.collect())
    assert got == ["p2", "p3", "p4", "p4"]
    assert all(r["alert_time"] == N for r in new.collect())
    after = ao.append_alerts(log, new)
    assert after.count() == 7
    assert ao.new_alert_count(after, NOW).first()["new_alerts"] == 4
    top = ao.alert_top_locations(after, NOW).collect()
    assert [(r["location_id"], r["patients"], r["avg_score"], r["avg_aqi"]) for r in top] == [("a_ma", 4, 25.0, 120.0)]
    again = ao.new_alerts(co.current_scores(s), f, after, NOW)
    assert again.count() == 0
    tags = {r["patient_id"]: r["tags"] for r in ao.condition_labels(after).collect() if r["patient_id"]}
    assert tags["p1"] == "asthma+O2"
    digest = ao.alert_digest(after, NOW).collect()
    assert len(digest) == 1 and "4 new" in digest[0]["subject"]
    assert ao.alert_digest(log, NOW).count() == 0
    status = so.status_metrics(s, f, after).first()
    assert (status["total_events"], status["total_patients"], status["total_alerts"]) == (5, 6, 7)
    fresh = so.stream_freshness(so.status_metrics(s, f, after), NOW).first()
    assert (fresh["event_minutes"], fresh["event_status"], fresh["event_label"]) == (0, "green", "0m ago")
    disp = so.display_times(so.status_metrics(s, f, after)).first()
    assert disp["latest_event_short"] == "2026-03-30 19:00 CT"


def test_location_tables(spark):
    f = features(spark, [("p2", "a_ma", "Harborview", 1, 1, 0, 10), ("p1", "a_ma", "Harborview", 0, 0, 0, 5),
                         ("p3", "b_ma", None, 0, 0, 0, 5), ("p4", "c_ma", "marlow-by-the-lake", 0, 0, 0, 5)])
    dim = {r["location_id"]: r for r in lo.dim_location(f).collect()}
    assert set(dim) == {"a_ma", "c_ma"}
    s = scores(spark, [("p1", "a_ma", N, 18.0, "high", 1, 1.0, 1.0), ("p2", "a_ma", N, 17.99, "medium", 1, 1.0, 1.0),
                       ("p4", "c_ma", N, 8.0, "medium", 1, 1.0, 1.0)])
    lr = {r["location_id"]: r for r in lo.location_risk(co.current_scores(s), lo.dim_location(f)).collect()}
    assert lr["a_ma"]["avg_risk_score"] == 18.0 and lr["a_ma"]["dominant_risk"] == "medium"
    assert lr["a_ma"]["high_count"] == 1 and lr["a_ma"]["patient_count"] == 2
    st = lo.state_risk(lo.location_risk(co.current_scores(s), lo.dim_location(f))).first()
    assert (st["state_avg_risk_score"], st["total_patients"], st["location_count"]) == (13.0, 3, 2)
    towns = spark.createDataFrame([("Harborview", "MA"), ("Marlow-by-the-Lake", "MA"), ("Nowhere", "MA")],
                                  "city string, state string")
    cov = {r["town"]: r for r in lo.town_coverage(towns, lo.location_risk(co.current_scores(s), lo.dim_location(f))).collect()}
    assert cov["Harborview"]["has_data"] and cov["Harborview"]["location_id"] == "a_ma"
    assert not cov["Marlow-by-the-Lake"]["has_data"] and not cov["Nowhere"]["has_data"]
    man = lo.location_manifest(f).collect()
    assert [(r["location_id"], r["patient_count"], r["zip"]) for r in man][0] == ("a_ma", 2, "01000")


def test_patient_views(spark):
    s = scores(spark, [("p1", "a_ma", N, 30.0, "high", 100, 35.0, 70.0), ("p2", "a_ma", N, 5.0, "low", None, None, None),
                       ("p3", "a_ma", N, 10.0, "medium", 49, float("nan"), 10.0)])
    cur = co.current_scores(s)
    drivers = pr.top_drivers(cur).collect()
    p1 = [(r["rank"], r["driver"], r["severity"]) for r in drivers if r["patient_id"] == "p1"]
    assert p1 == [(1, "PM2.5", "high"), (2, "Ozone", "high")]
    assert not [r for r in drivers if r["patient_id"] == "p2"]
    verdicts = {r["patient_id"]: r["verdict"] for r in pr.patient_verdicts(cur).collect()}
    assert verdicts["p1"] == "Today your risk is HIGH. PM2.5 is high (35.0 µg/m³)."
    assert verdicts["p2"] == "Today your risk is LOW."
    guide = {r["patient_id"]: r for r in pr.patient_guidance(cur).collect()}
    assert guide["p1"]["action_1"].startswith("Stay indoors when PM2.5 is elevated")
    assert guide["p3"]["action_1"] == "Limit prolonged outdoor activity while AQI is elevated."
