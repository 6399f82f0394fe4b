"""Producer-side operators on hand-built manifests, geocoder answers and provider payloads (all invented)."""

import datetime as dt
import json

import pytest

from aerisk import schemas
from aerisk.operators import observations as obs
from aerisk.plans.producer import extend_geocodes
from aerisk.sources.geocodes import geocode_table, geocodes_from_json, read_geocodes
from aerisk.sources.manifest import EmptyManifestError, read_manifest, write_manifest


def manifest(spark, rows):
    """rows: (location_id, city, state, zip, count)."""
    return spark.createDataFrame([(l, c, s, z, 1.0, 2.0, n) for l, c, s, z, n in rows], schemas.MANIFEST)


def test_manifest_round_trip_and_filter(spark, tmp_path):
    m = manifest(spark, [("a_ma", "A", "MA", "01000", 5), ("b_ma", None, "MA", None, 1200), ("c_ma", "C", "MA", "", 0)])
    path = str(tmp_path / "manifest")
    write_manifest(m, path)
    got = read_manifest(spark, path).collect()
    assert [r["location_id"] for r in got] == ["b_ma", "a_ma"]
    assert read_manifest(spark, path, 1000).count() == 1
    with pytest.raises(EmptyManifestError):
        read_manifest(spark, path, 5000)


def test_sample_locations(spark):
    m = manifest(spark, [(f"l{i}_ma", f"L{i}", "MA", "01000", i) for i in range(40)])
    a = [r["location_id"] for r in obs.sample_locations(m, 10, 42, 0).collect()]
    b = [r["location_id"] for r in obs.sample_locations(m, 10, 42, 0).collect()]
    c = [r["location_id"] for r in obs.sample_locations(m, 10, 42, 1).collect()]
    assert a == b and len(set(a)) == 10 and set(a) != set(c)
    assert obs.sample_locations(m, 100).count() == 40


def test_geocode_queries(spark):
    m = manifest(spark, [("a_ma", "A", "MA", " 01000 ", 1), ("b_ma", "B", "MA", None, 1), ("c_ma", "C", None, "", 1),
                         ("d_ma", None, None, None, 1)])
    got = {r["location_id"]: r["query"] for r in obs.geocode_queries(m).collect()}
    assert got == {"a_ma": "01000", "b_ma": "B, MA", "c_ma": "C", "d_ma": "d_ma"}


def answers(spark, rows):
    """rows: (request_id, location_id, fetched_at, body dict or text)."""
    out = [(rid, loc, "q", at, b if isinstance(b, str) else json.dumps(b)) for rid, loc, at, b in rows]
    return spark.createDataFrame(out, "request_id long, location_id string, query string, fetched_at timestamp, body string")


def test_pick_and_refresh_geocode(spark):
    t = dt.datetime(2026, 2, 28, 18)
    cand = lambda name, tz, codes: {"name": name, "latitude": 1.0, "longitude": 2.0, "timezone": tz, "postcodes": codes}
    resp = answers(spark, [
        (1, "a_ma", t, {"results": [cand("A", "America/New_York", ["09999"]), cand("A Center", None, ["01000"])]}),
        (2, "b_ma", t, {"results": [cand("B", "", None)]}),
        (3, "c_ma", t, {}),
        (4, "d_ma", t, {"results": [cand("D old", "UTC", [])]}),
        (5, "d_ma", t + dt.timedelta(hours=1), {"results": [cand("D new", "America/Chicago", [])]}),
        (6, "e_ma", t, "not json"),
    ])
    m = manifest(spark, [("a_ma", "A", "MA", "01000", 1), ("b_ma", "B", "MA", "01000", 1), ("c_ma", "C", "MA", "", 1),
                         ("d_ma", "D", "MA", "", 1), ("e_ma", "E", "MA", "", 1)])
    got = {r["location_id"]: r for r in obs.pick_geocode(m, resp).collect()}
    assert set(got) == {"a_ma", "b_ma", "d_ma"}
    assert got["a_ma"]["resolved_name"] == "A Center" and got["a_ma"]["timezone"] == "UTC"
    assert got["b_ma"]["resolved_name"] == "B" and got["b_ma"]["timezone"] == "UTC"
    assert got["d_ma"]["resolved_name"] == "D new"
    cache = spark.createDataFrame([(json.dumps({"a_ma": {"latitude": 9.0, "longitude": 9.0, "timezone": "X",
                                                         "resolved_name": "cached"}, "z_ma": None}),)], "value string")
    cached = geocodes_from_json(cache)
    refreshed = {r["location_id"]: r for r in obs.refresh_geocodes(cached, m, resp).collect()}
    assert refreshed["a_ma"]["resolved_name"] == "cached"
    assert set(refreshed) == {"a_ma", "z_ma", "b_ma", "d_ma"}
    assert refreshed["z_ma"]["latitude"] is None


def payloads(spark, rows):
    """rows: (request_id, location_id, poll, api, polled_at, fetched_at, body dict)."""
    out = [(r, l, p, a, pa, fa, json.dumps(b)) for r, l, p, a, pa, fa, b in rows]
    return spark.createDataFrame(out, "request_id long, location_id string, poll long, api string, "
                                      "polled_at timestamp, fetched_at timestamp, body string")


def test_normalize_observations(spark):
    p0 = dt.datetime(2026, 3, 8, 7, 30)
    f0 = p0 + dt.timedelta(seconds=4)
    weather = {"timezone": "America/New_York", "current": {"time": "2026-03-08T02:30", "temperature_2m": 3.5,
                                                           "relative_humidity_2m": 61, "wind_speed_10m": 10.0}}
    air = {"current": {"time": "2026-03-08T02:30", "pm2_5": 12.5, "pm10": 20.0, "ozone": 40.0, "nitrogen_dioxide": 5.0,
                       "us_aqi": 42}}
    rows = [
        (1, "a_ma", 1, "weather", p0, f0, weather), (2, "a_ma", 1, "air_quality", p0, f0 + dt.timedelta(seconds=1), air),
        (3, "a_ma", 2, "weather", p0, f0, {"current": {"temperature_2m": 1.0}}),
        (4, "a_ma", 2, "air_quality", p0, f0, {"current": {"pm2_5": 1.0}}),
        (5, "a_ma", 3, "weather", p0, f0, weather),
        (6, "a_ma", 4, "weather", p0, f0, weather), (7, "a_ma", 4, "air_quality", p0, f0, {"error": True}),
        (8, "x_ma", 1, "weather", p0, f0, weather), (9, "x_ma", 1, "air_quality", p0, f0, air),
    ]
    m = manifest(spark, [("a_ma", "A", "MA", "", 1)])
    geo = spark.createDataFrame([("a_ma", 4.0, 5.0, "America/New_York", "A")], schemas.GEOCODE)
    got = {r["event_id"]: r for r in obs.normalize_observations(payloads(spark, rows), m, geo).collect()}
    assert len(got) == 2
    first = got[f"a_ma-{int((f0 + dt.timedelta(seconds=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}"]
    assert first["event_time"] == dt.datetime(2026, 3, 8, 7, 30)  # skipped local hour moves forward
    assert (first["aqi"], first["pm25"], first["humidity"], first["zip"], first["lat"]) == (42, 12.5, 61.0, None, 4.0)
    other = [r for k, r in got.items() if r is not first][0]
    assert other["event_time"] == p0 and other["temperature_c"] == 1.0


def test_towns_that_share_an_id_give_one_event(spark):
    at = dt.datetime(2026, 3, 8, 7, 30)
    rows = [(1, "x_ma", 1, "weather", at, at, {"current": {"temperature_2m": 1.0}}), (2, "x_ma", 1, "air_quality", at, at, {"current": {"pm2_5": 1.0}})]
    m = manifest(spark, [("x_ma", "X", "MA", "", 1), ("x_ma", "X.", "MA", "01000", 1)])
    geo = spark.createDataFrame([("x_ma", 4.0, 5.0, None, "X")], schemas.GEOCODE)
    assert [(r.city, r.zip) for r in obs.normalize_observations(payloads(spark, rows), m, geo).collect()] == [("X.", "01000")]


def test_normalize_matches_brute_force(spark, data_dir):
    """Payload merging against a plain-Python restatement over the sample tables."""
    import os
    from zoneinfo import ZoneInfo

    from aerisk.plans import producer
    from aerisk.plans.context import Tables

    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    manifest = producer.read_manifest(spark, root)
    geocodes = producer._refreshed(t, manifest)
    got = obs.normalize_observations(t.raw("provider_payloads"), manifest, geocodes)

    utc = dt.timezone.utc
    latest = {}
    for r in t.raw("provider_payloads").collect():
        key = (r["location_id"], r["poll"], r["api"])
        if key not in latest or (r["fetched_at"], r["request_id"]) > (latest[key]["fetched_at"], latest[key]["request_id"]):
            latest[key] = r
    places = {}
    for m in manifest.collect():
        places.setdefault(m["location_id"], []).append(m)
    geo = {g["location_id"]: g for g in geocodes.collect()}

    def body(r):
        try:
            b = json.loads(r["body"])
        except ValueError:
            return None
        return None if not isinstance(b, dict) or b.get("error") is True else b

    def num(v, integral=False):
        if isinstance(v, bool) or v is None:
            return None
        if integral:
            return v if isinstance(v, int) else None
        return float(v) if isinstance(v, (int, float)) else None

    want = []
    for (loc, poll, api), w in latest.items():
        if api != "weather" or (loc, poll, "air_quality") not in latest:
            continue
        a = latest[(loc, poll, "air_quality")]
        wb, ab = body(w), body(a)
        if wb is None or ab is None or loc not in places or loc not in geo:
            continue
        wc, ac = wb.get("current") or {}, ab.get("current") or {}
        zone = geo[loc]["timezone"] or "UTC"
        text = wc.get("time") or ac.get("time")
        try:
            wall = dt.datetime.fromisoformat(text)
            when = wall.replace(tzinfo=ZoneInfo(zone)).astimezone(utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            when = w["polled_at"]
        fetched = max(w["fetched_at"], a["fetched_at"])
        millis = int(fetched.replace(tzinfo=utc).timestamp() * 1_000_000) // 1000
        for place in places[loc]:
            want.append((f"{loc}-{millis}", when, loc, place["city"] or None, num(wc.get("temperature_2m")),
                         num(ac.get("pm2_5")), num(ac.get("us_aqi"), True), num(wc.get("relative_humidity_2m")),
                         geo[loc]["latitude"]))
    cols = ["event_id", "event_time", "location_id", "city", "temperature_c", "pm25", "aqi", "humidity", "lat"]
    have = sorted((tuple(r) for r in got.select(*cols).collect()), key=repr)
    assert len(have) > 0
    assert have == sorted(want, key=repr)


def test_encode_decode_round_trip_on_sample(spark, data_dir):
    """Every normalized event survives encoding to broker records and decoding back, field for field."""
    import os

    from pyspark.sql import functions as F

    from aerisk.operators.events import decode_events, encode_events
    from aerisk.plans import producer

    events = producer.normalize_observations(spark, os.path.join(data_dir, "sf0.01"))
    records = encode_events(events).withColumn("timestamp", F.lit(None).cast("timestamp"))
    back = decode_events(records).drop("kafka_timestamp")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)


def test_kept_geocodes_gain_new_locations_only(spark, tmp_path):
    candidate = {"results": [{"name": "found", "latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "postcodes": []}]}
    answers = spark.createDataFrame(
        [(i, loc, dt.datetime(2026, 3, 1), json.dumps(candidate)) for i, loc in enumerate(["a_ma", "b_ma", "c_ma"])],
        "request_id long, location_id string, fetched_at timestamp, body string")
    (tmp_path / "cache.json").write_text(json.dumps({"a_ma": {"latitude": 9.0, "longitude": 9.0, "timezone": "X", "resolved_name": "cached"}, "z_ma": None}))
    table = geocode_table(spark, str(tmp_path / "geocodes"))
    table.merge(read_geocodes(spark, str(tmp_path / "cache.json")), "cache")
    towns = [("a_ma", "A", "MA", "", 1), ("b_ma", "B", "MA", "", 1)]
    for merge_id in ("first", "first", "again"):
        got = {r["location_id"]: r["resolved_name"] for r in extend_geocodes(table, manifest(spark, towns), answers, merge_id).collect()}
        assert got == {"a_ma": "cached", "b_ma": "found", "z_ma": None}
    got = extend_geocodes(table, manifest(spark, [*towns, ("c_ma", "C", "MA", "", 1)]), answers, "more")
    assert got.count() == 4
    assert [r["location_id"] for r in table.changes().where("merge = 'more'").collect()] == ["c_ma"]
