"""From the manifest to environment events: sampling, geocoding and payload merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions.dates import local_to_utc
from aerisk.functions.text import empty_to_null, event_id


def sample_locations(manifest: DataFrame, n: int = 25, seed: int = 42, poll: int = 0) -> DataFrame:
    """``min(n, rows)`` manifest rows drawn without replacement, reproducible per (seed, poll).

    Ordering by a seeded hash is a uniform random permutation; the top ``n``
    is a bounded top-k, not a sort of the whole manifest.
    """
    key = F.xxhash64(F.lit(seed), F.lit(poll), F.col("location_id"), F.col("city"), F.col("state"))
    return manifest.orderBy(key, "location_id", "city", "state").limit(n)


def _trimmed(c: str):
    """The text without white space of any kind around it; empty for NULL."""
    return F.coalesce(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), F.lit(""))


def geocode_queries(manifest: DataFrame) -> DataFrame:
    """Lookup text: the ZIP, else 'city, state', else the city, else the location id."""
    zip_t, city_t, state_t = _trimmed("zip"), _trimmed("city"), _trimmed("state")
    query = (
        F.when(zip_t != "", zip_t)
        .when((city_t != "") & (state_t != ""), F.concat(city_t, F.lit(", "), state_t))
        .when(city_t != "", city_t)
        .otherwise(F.col("location_id"))
    )
    return manifest.select("location_id", "city", "state", query.alias("query"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The newest geocoder answer per location (latest fetch, then highest request id)."""
    return responses.groupBy("location_id").agg(
        F.max(F.struct("fetched_at", "request_id", "body")).alias("_r")
    ).select("location_id", F.col("_r.body").alias("body"))


def pick_geocode(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Coordinates and zone per manifest location: the first candidate listing its ZIP, else the first."""
    answers = latest_responses(responses).select(
        "location_id", F.from_json("body", schemas.GEOCODER_ANSWER).alias("a")
    )
    wanted = manifest.groupBy("location_id").agg(F.max(_trimmed("zip")).alias("_zip"))  # towns may share an id
    joined = wanted.join(answers, "location_id")
    cands = F.coalesce(F.col("a.results"), F.array())
    with_zip = F.filter(cands, lambda c: F.coalesce(F.array_contains(c["postcodes"], F.col("_zip")), F.lit(False)))
    chosen = F.when((F.col("_zip") != "") & (F.size(with_zip) > 0), with_zip[0]).otherwise(
        F.try_element_at(cands, F.lit(1))
    )
    picked = joined.select("location_id", chosen.alias("c")).filter(F.col("c").isNotNull())
    tz = F.col("c.timezone")
    return picked.select(
        "location_id",
        F.col("c.latitude").alias("latitude"),
        F.col("c.longitude").alias("longitude"),
        F.when(tz.isNull() | (tz == ""), F.lit("UTC")).otherwise(tz).alias("timezone"),
        F.col("c.name").alias("resolved_name"),
    )


def new_geocodes(cached: DataFrame, manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Geocodes of the manifest's locations that have no cached entry yet, not even an empty one."""
    return pick_geocode(manifest.join(cached.select("location_id"), "location_id", "left_anti"), responses)


def refresh_geocodes(cached: DataFrame, manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Cached entries unchanged, plus resolved misses among manifest locations."""
    return cached.select(*schemas.GEOCODE.fieldNames()).unionByName(new_geocodes(cached, manifest, responses))


def _payload(payloads: DataFrame, api: str, body_schema) -> DataFrame:
    rows = payloads.filter(F.col("api") == api).groupBy("location_id", "poll").agg(
        F.max(F.struct("fetched_at", "request_id", "polled_at", "body")).alias("_p")
    )
    parsed = rows.select(
        "location_id", "poll", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.polled_at").alias("polled_at"),
        F.from_json(F.col("_p.body"), body_schema).alias("b"),
    )
    return parsed.filter(~F.coalesce(F.col("b.error"), F.lit(False)))


def normalize_observations(payloads: DataFrame, manifest: DataFrame, geocodes: DataFrame,
                           source: str = "provider-a") -> DataFrame:
    """One event per (location, poll) that has both payloads, a manifest row and a geocode.

    Of towns that share an id, the event names the one with the ZIP that ``pick_geocode`` looks for.

    The provider's wall-clock time is read in the geocode's zone (UTC when
    unknown) and converted to UTC; without one the poll time is used.
    """
    weather = _payload(payloads, "weather", schemas.WEATHER_BODY).select(
        "location_id", "poll", F.col("fetched_at").alias("w_fetched"), F.col("polled_at").alias("w_polled"),
        F.col("b.current").alias("w"),
    )
    air = _payload(payloads, "air_quality", schemas.AIR_BODY).select(
        "location_id", "poll", F.col("fetched_at").alias("a_fetched"), F.col("polled_at").alias("a_polled"),
        F.col("b.current").alias("a"),
    )
    places = manifest.groupBy("location_id").agg(F.max(F.struct(_trimmed("zip").alias("sought"), "city", "state", "zip")).alias("p"))
    places = places.select("location_id", "p.city", "p.state", "p.zip")
    geo = geocodes.select(
        "location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.when(F.col("timezone").isNull() | (F.col("timezone") == ""), F.lit("UTC")).otherwise(F.col("timezone")).alias("tz"),
    )
    joined = weather.join(air, ["location_id", "poll"]).join(places, "location_id").join(geo, "location_id")
    local = F.coalesce(F.nullif(F.col("w.time"), F.lit("")), F.nullif(F.col("a.time"), F.lit("")))
    event_time = F.coalesce(local_to_utc(local, F.col("tz")), F.col("w_polled"))
    fetched = F.greatest("w_fetched", "a_fetched")
    return joined.select(
        event_id(F.col("location_id"), fetched).alias("event_id"),
        event_time.alias("event_time"),
        "location_id",
        empty_to_null("city").alias("city"),
        empty_to_null("state").alias("state"),
        empty_to_null("zip").alias("zip"),
        "lat",
        "lon",
        F.col("w.temperature_2m").alias("temperature_c"),
        F.col("a.pm2_5").alias("pm25"),
        F.col("a.pm10").alias("pm10"),
        F.col("a.ozone").alias("ozone"),
        F.col("a.nitrogen_dioxide").alias("nitrogen_dioxide"),
        F.col("a.us_aqi").alias("aqi"),
        F.col("w.relative_humidity_2m").alias("humidity"),
        F.col("w.wind_speed_10m").alias("wind_speed"),
        F.lit(source).alias("source"),
    )
