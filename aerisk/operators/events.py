"""Environment events: broker records decoded, scored per event, and encoded back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk import schemas
from aerisk.functions import scoring

EVENT_FIELDS = schemas.EVENT_JSON.fieldNames()


def event_instant(text: Column) -> Column:
    """An ISO-8601 text as an instant (its offset applied); NULL when unreadable or without a date."""
    return F.when(text.rlike(r"^\s*\d{4}-\d"), F.try_to_timestamp(text))


def read_event(value: Column) -> Column:
    """A record's value as event fields; NULL unless it is one complete JSON object."""
    # read as a list, so that text behind the object is an error too
    listed = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")), T.ArrayType(schemas.EVENT_JSON))
    return F.when(F.size(listed) == 1, F.get(listed, 0))


def decode_events(records: DataFrame, value_col: str = "value", ts_col: str = "timestamp") -> DataFrame:
    """Broker records to typed events; records without a location (or not JSON) are dropped.

    Works on batch and streaming frames alike. A field of the wrong type is
    NULL while the others survive; ``event_time`` is parsed as an ISO-8601
    instant (its offset applied) and is NULL when unreadable or without a date.
    """
    decoded = records.select(
        read_event(F.col(value_col)).alias("e"),
        F.col(ts_col).alias("kafka_timestamp"),
    )
    return decoded.filter(F.col("e.location_id").isNotNull()).select(
        *[
            (event_instant(F.col("e.event_time")) if n == "event_time" else F.col(f"e.{n}")).alias(n)
            for n in EVENT_FIELDS
        ],
        "kafka_timestamp",
    )


def faulty_records(records: DataFrame, cohort_locations: DataFrame) -> DataFrame:
    """Records that scoring or time-window reports lose, with the first reason that applies.

    ``unreadable``: not one complete JSON object; ``no_location``;
    ``no_patients``: no row of ``cohort_locations`` (distinct ``location_id``)
    matches; ``no_time``: scored, but without a usable event time. Missing or
    mistyped readings are no fault. Works on batch and streaming frames.
    """
    known = cohort_locations.select(F.col("location_id").alias("_known"))
    read = records.withColumn("_e", read_event(F.col("value")))
    reason = (
        F.when(F.col("_e").isNull(), "unreadable")
        .when(F.col("_e.location_id").isNull(), "no_location")
        .when(F.col("_known").isNull(), "no_patients")
        .when(event_instant(F.col("_e.event_time")).isNull(), "no_time")
    )
    judged = read.join(known, F.col("_e.location_id") == F.col("_known"), "left").withColumn("reason", reason)
    return judged.where("reason is not null").select("topic", "partition", "offset", "timestamp", "value", "reason")


def with_weather_scores(events: DataFrame) -> DataFrame:
    """Add the banded component scores and their 0-15 sum to each event."""
    banded = events.withColumns({
        "aqi_score": scoring.aqi_score("aqi"),
        "pm25_score": scoring.pm25_score("pm25"),
        "ozone_score": scoring.ozone_score("ozone"),
        "humidity_score": scoring.humidity_score("humidity"),
        "temperature_score": scoring.temperature_score("temperature_c"),
    })
    return banded.withColumns({
        "particulate_score": F.expr("greatest(aqi_score, pm25_score)"),
        "weather_risk_score": F.expr(
            "CAST(greatest(aqi_score, pm25_score) + ozone_score + humidity_score + temperature_score AS INT)"
        ),
    })


def weather_risk_scores(events: DataFrame) -> DataFrame:
    return with_weather_scores(events).select(
        "event_id", "event_time", "kafka_timestamp", "location_id", "aqi_score", "pm25_score",
        "particulate_score", "ozone_score", "humidity_score", "temperature_score", "weather_risk_score",
    )


def iso_instant(ts_col: str) -> F.Column:
    """An instant as ISO-8601 text with microseconds and its UTC offset (UTC session)."""
    return F.date_format(F.col(ts_col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def encode_events(events: DataFrame) -> DataFrame:
    """Events to broker records: key = location id bytes, value = JSON with explicit nulls."""
    fields = [iso_instant("event_time").alias("event_time") if n == "event_time" else F.col(n) for n in EVENT_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(
        F.encode(F.col("location_id"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.col("event_time"),
    )
