"""Location dimension, manifests and location-level risk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerisk.operators import locations as location_ops
from aerisk.plans.context import Tables
from aerisk.plans.duckdb_sql import REPORT_CTES, SCORE_CTES, with_ctes
from aerisk.plans.features import PATIENT_BASELINE_SQL, patient_baseline_frame
from aerisk.session import scratch_dir
from aerisk.sources.manifest import filter_manifest, manifest_order, read_manifest_text, write_manifest

log = logging.getLogger(__name__)


def dim_location(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Tables.over(spark, root).dim_location()


def location_risk(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Tables.over(spark, root).location_risk()


def state_risk(spark: SparkSession, root: str | Tables) -> DataFrame:
    return location_ops.state_risk(Tables.over(spark, root).location_risk())


def high_risk_towns(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Which towns have the most high-risk patients right now (no limit)."""
    return location_ops.high_risk_towns(Tables.over(spark, root).location_risk())


def active_locations(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return location_ops.active_locations(t.dim_location(), t.current())


def town_coverage(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = Tables.over(spark, root)
    return location_ops.town_coverage(t.raw("towns"), t.location_risk())


def write_and_read_manifest(spark: SparkSession, manifest: DataFrame, purpose: str) -> tuple[str, DataFrame]:
    """Write the manifest as one sorted CSV file, report its size, and read it back typed."""
    path = scratch_dir(spark, purpose) + "/location_manifest"
    write_manifest(manifest, path)
    back = filter_manifest(read_manifest_text(spark, path), min_patient_count=0)
    log.info("manifest at %s: %d locations", path, back.count())
    return path, back.orderBy(*manifest_order())


def build_location_manifest(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Batch job: the per-location manifest from the feature rows, as one sorted CSV file."""
    manifest = location_ops.location_manifest(Tables.over(spark, root).features())
    return write_and_read_manifest(spark, manifest, "manifest")[1]


def baseline_location_manifest(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The manifest built from the baseline rows, covering unvalidated towns."""
    manifest = location_ops.location_manifest(patient_baseline_frame(spark, root))
    return write_and_read_manifest(spark, manifest, "baseline-manifest")[1]

# DuckDB statements of the same results, used by the tests as independent checks.
DIM_LOCATION_SQL = with_ctes(SCORE_CTES, "SELECT * FROM dim")
LOCATION_RISK_SQL = with_ctes(SCORE_CTES, "SELECT * FROM loc_risk")
HIGH_RISK_TOWNS_SQL = with_ctes(SCORE_CTES, """
SELECT location_id, city, state, high_count, patient_count, avg_risk_score FROM loc_risk WHERE high_count > 0
ORDER BY high_count DESC, avg_risk_score DESC, location_id
""")
STATE_RISK_SQL = with_ctes(SCORE_CTES, """
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sign(s) * ((2 * abs(s) * 100 + n * 1000000) // (2 * n * 1000000))
    AS DOUBLE) / 100.0 END AS state_avg_risk_score,
  CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS total_patients, CAST(count(*) AS BIGINT) AS location_count
FROM loc_risk, (SELECT sum(CAST(round(avg_risk_score * 1000000) AS BIGINT)) AS s, count(avg_risk_score) AS n
  FROM loc_risk) AS agg
GROUP BY s, n
""")
ACTIVE_LOCATIONS_SQL = with_ctes(SCORE_CTES, """
SELECT location_id, city FROM dim WHERE city IS NOT NULL AND location_id IN (SELECT location_id FROM current_s)
""")
LOCATION_MANIFEST_SQL = with_ctes(REPORT_CTES, "SELECT * FROM manifest")
BASELINE_LOCATION_MANIFEST_SQL = f"""
SELECT location_id, city, state, zip, lat, lon, patient_count FROM (
  SELECT location_id, city, state, zip, lat, lon,
    CAST(count(*) OVER (PARTITION BY location_id, city, state) AS BIGINT) AS patient_count,
    row_number() OVER (PARTITION BY location_id, city, state ORDER BY patient_id NULLS LAST, zip NULLS LAST,
      lat NULLS LAST, lon NULLS LAST) AS rn
  FROM ({PATIENT_BASELINE_SQL}) WHERE location_id IS NOT NULL) WHERE rn = 1
"""
_TITLE = (
    "coalesce(list_aggregate(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
    "regexp_matches({s}[i - 1], '^\\p{{L}}$') THEN upper({s}[i]) ELSE lower({s}[i]) END), 'string_agg', ''), '')"
)
TOWN_COVERAGE_SQL = with_ctes(REPORT_CTES, f"""
SELECT towns.city AS town, best.location_id IS NOT NULL AS has_data, best.location_id, best.avg_risk_score,
  best.dominant_risk, best.patient_count, best.high_count, best.medium_count, best.low_count
FROM towns LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY t ORDER BY patient_count DESC, location_id) AS rn
    FROM (SELECT *, {_TITLE.format(s="trim(city)")} AS t FROM loc_risk WHERE city IS NOT NULL)) WHERE rn = 1
) AS best ON best.t = towns.city
""")
