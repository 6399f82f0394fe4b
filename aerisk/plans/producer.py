"""The producer side: manifest, sampling, geocoding, payload merging and publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.operators import events as event_ops
from aerisk.operators import locations as location_ops
from aerisk.operators import observations as obs
from aerisk.plans.context import Tables
from aerisk.plans.duckdb_sql import REPORT_CTES, with_ctes
from aerisk.session import scratch_dir
from aerisk.sources import manifest as manifest_src
from aerisk.sources.geocodes import geocode_table, geocodes_from_json
from aerisk.sources.latest_table import LatestTable
from aerisk.streaming import publish


def _manifest(t: Tables, min_patient_count: int = 1) -> DataFrame:
    """Build the manifest file from the features and read it back as the producer does."""
    path = scratch_dir(t.spark, "manifest") + "/location_manifest"
    manifest_src.write_manifest(location_ops.location_manifest(t.features()), path)
    return manifest_src.read_manifest(t.spark, path, min_patient_count)


def read_manifest(spark: SparkSession, root: str | Tables, min_patient_count: int = 1) -> DataFrame:
    return _manifest(Tables.over(spark, root), min_patient_count)


def sample_locations(spark: SparkSession, root: str | Tables, n: int = 25, seed: int = 42, poll: int = 0) -> DataFrame:
    return obs.sample_locations(_manifest(Tables.over(spark, root)), n, seed, poll)


def read_geocodes(spark: SparkSession, root: str | Tables) -> DataFrame:
    return geocodes_from_json(Tables.over(spark, root).raw("geocode_cache"))


def geocode_queries(spark: SparkSession, root: str | Tables) -> DataFrame:
    return obs.geocode_queries(_manifest(Tables.over(spark, root)))


def pick_geocode(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return obs.pick_geocode(_manifest(t), t.raw("geocode_responses"))


def _refreshed(t: Tables, manifest: DataFrame) -> DataFrame:
    return obs.refresh_geocodes(geocodes_from_json(t.raw("geocode_cache")), manifest, t.raw("geocode_responses"))


def refresh_geocodes(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The kept geocodes after a start from the cache and an extension by the manifest's new locations."""
    t = Tables.over(spark, root)
    table = geocode_table(spark, scratch_dir(spark, "geocodes") + "/geocodes")
    table.merge(geocodes_from_json(t.raw("geocode_cache")), "cache")
    return extend_geocodes(table, _manifest(t), t.raw("geocode_responses"), "responses")


def extend_geocodes(table: LatestTable, manifest: DataFrame, responses: DataFrame, merge_id: str) -> DataFrame:
    """Add the manifest's locations that the table lacks and the geocoder knows; return the table."""
    table.merge(obs.new_geocodes(table.read(), manifest, responses), merge_id)
    return table.read()


def publish_responses(t: Tables, manifest: DataFrame, geocodes: LatestTable, first_poll: int | None = None, **target) -> DataFrame:
    """Merge landed provider responses to events, from ``first_poll`` on, and publish them; returns the records.

    Geocodes that are missing are added to the kept table first. ``target``
    goes to ``aerisk.streaming.publish.publish_events``.
    """
    known = extend_geocodes(geocodes, manifest, t.raw("geocode_responses"), uuid.uuid4().hex)
    payloads = t.raw("provider_payloads")
    if first_poll is not None:
        payloads = payloads.where(F.col("poll") >= first_poll)
    return publish.publish_events(event_ops.encode_events(obs.normalize_observations(payloads, manifest, known)), **target)


def normalize_observations(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    manifest = _manifest(t)
    return obs.normalize_observations(t.raw("provider_payloads"), manifest, _refreshed(t, manifest))


def encode_events(spark: SparkSession, root: str | Tables) -> DataFrame:
    return event_ops.encode_events(normalize_observations(spark, root)).select("key", "value")


def publish_events(spark: SparkSession, root: str | Tables, dry_run: bool = False) -> DataFrame:
    """Publish to the environment topic as broker-shaped files; returns what was written."""
    encoded = event_ops.encode_events(normalize_observations(spark, root))
    path = scratch_dir(spark, "topic") + "/environment_raw"
    publish.publish_events(encoded, path=path, dry_run=dry_run)
    if dry_run:
        return encoded.select("key", "value")
    return spark.read.parquet(path).select("key", "value")

# DuckDB statements of the same results, used by the tests as independent checks.
READ_MANIFEST_SQL = with_ctes(REPORT_CTES, "SELECT * FROM manifest WHERE patient_count >= 1")
GEOCODE_QUERIES_SQL = with_ctes(REPORT_CTES, """
SELECT location_id, city, state,
  CASE WHEN coalesce(trim(zip), '') <> '' THEN trim(zip)
    WHEN coalesce(trim(city), '') <> '' AND coalesce(trim(state), '') <> '' THEN trim(city) || ', ' || trim(state)
    WHEN coalesce(trim(city), '') <> '' THEN trim(city) ELSE location_id END AS query
FROM manifest
""")
READ_GEOCODES_SQL = """
SELECT e.key AS location_id, CAST(json_extract(e.value, '$.latitude') AS DOUBLE) AS latitude,
  CAST(json_extract(e.value, '$.longitude') AS DOUBLE) AS longitude,
  json_extract_string(e.value, '$.timezone') AS timezone, json_extract_string(e.value, '$.resolved_name') AS resolved_name
FROM geocode_cache, json_each(geocode_cache.value) AS e
"""
PICK_GEOCODE_SQL = with_ctes(REPORT_CTES, """
SELECT location_id, c.latitude AS latitude, c.longitude AS longitude,
  CASE WHEN c.timezone IS NULL OR c.timezone = '' THEN 'UTC' ELSE c.timezone END AS timezone, c.name AS resolved_name
FROM (
  SELECT m.location_id,
    CASE WHEN z <> '' AND len(list_filter(cands, lambda x: coalesce(list_contains(x.postcodes, z), false))) > 0
      THEN list_filter(cands, lambda x: coalesce(list_contains(x.postcodes, z), false))[1] ELSE cands[1] END AS c
  FROM (SELECT location_id, coalesce(trim(zip), '') AS z FROM manifest) m
  JOIN (
    SELECT location_id, coalesce(CASE WHEN json_valid(body) THEN from_json(body,
      '{"results": [{"name": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE", "timezone": "VARCHAR",
        "postcodes": ["VARCHAR"]}]}').results END, []) AS cands
    FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, request_id DESC) AS rn
          FROM geocode_responses) WHERE rn = 1
  ) r ON m.location_id = r.location_id
) WHERE c IS NOT NULL
""")
