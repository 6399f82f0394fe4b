"""Declared schemas of the event payload and of every derived table."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 17-field environment event as it travels on the broker (times as ISO-8601 text).
EVENT_JSON = struct(
    ("event_id", S), ("event_time", S), ("location_id", S), ("city", S), ("state", S), ("zip", S),
    ("lat", D), ("lon", D), ("temperature_c", D), ("pm25", D), ("pm10", D), ("ozone", D),
    ("nitrogen_dioxide", D), ("aqi", I), ("humidity", D), ("wind_speed", D), ("source", S),
)

# Broker record layout (the Kafka source's columns).
RECORD = struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", TS), ("timestampType", I),
)

DECODED_EVENT = struct(
    ("event_id", S), ("event_time", TS), ("location_id", S), ("city", S), ("state", S), ("zip", S),
    ("lat", D), ("lon", D), ("temperature_c", D), ("pm25", D), ("pm10", D), ("ozone", D),
    ("nitrogen_dioxide", D), ("aqi", I), ("humidity", D), ("wind_speed", D), ("source", S),
    ("kafka_timestamp", TS),
)

PATIENT = struct(
    ("patient_id", S), ("age", I), ("gender", S), ("race", S), ("ethnicity", S), ("city", S),
    ("state", S), ("zip", S), ("lat", D), ("lon", D), ("location_id", S),
)

CONDITION_FLAG_COLUMNS = (
    "has_asthma", "has_copd", "has_emphysema", "has_chronic_bronchitis", "recent_pneumonia",
    "recent_respiratory_infection",
)
ENCOUNTER_COUNT_COLUMNS = (
    "asthma_emergency_admission_count", "emergency_encounter_count", "hospital_admission_count",
    "asthma_followup_count", "respiratory_reason_count",
)
MEDICATION_FLAG_COLUMNS = ("uses_oxygen", "uses_steroid", "uses_inhaler", "uses_respiratory_med")

FEATURES = struct(
    *[(f.name, f.dataType) for f in PATIENT.fields],
    *[(c, I) for c in CONDITION_FLAG_COLUMNS],
    *[(c, L) for c in ENCOUNTER_COUNT_COLUMNS],
    *[(c, I) for c in MEDICATION_FLAG_COLUMNS],
    ("age_score", I), ("condition_score", I), ("encounter_score", L), ("medication_score", I),
    ("ehr_risk_score", L), ("ehr_risk_level", S), ("last_updated", DT),
)

BASELINE = struct(
    ("patient_id", S), ("birth_date", DT), ("gender", S), ("race", S), ("ethnicity", S), ("city", S),
    ("state", S), ("county", S), ("zip", S), ("lat", D), ("lon", D), ("age", L), ("location_id", S),
    ("has_asthma", I), ("has_copd", I), ("has_heart_failure", I), ("has_hypertension", I),
    ("baseline_risk", D),
)

MANIFEST = struct(
    ("location_id", S), ("city", S), ("state", S), ("zip", S), ("lat", D), ("lon", D),
    ("patient_count", L),
)

SCORES = struct(
    ("event_id", S), ("event_time", TS), ("kafka_timestamp", TS), ("location_id", S),
    ("temperature_c", D), ("pm25", D), ("pm10", D), ("ozone", D), ("nitrogen_dioxide", D),
    ("aqi", I), ("humidity", D), ("wind_speed", D), ("patient_id", S), ("weather_risk_score", I),
    ("final_risk_score", D), ("final_risk_level", S),
)

ALERTS = struct(
    ("patient_id", S), ("alert_time", TS), ("event_time", TS), ("location_id", S),
    ("final_risk_score", D), ("ehr_risk_score", L), ("weather_risk_score", I), ("aqi", I),
    ("pm25", D), ("ozone", D), ("age", I), ("has_asthma", I), ("has_copd", I), ("uses_oxygen", I),
)

GEOCODE = struct(
    ("location_id", S), ("latitude", D), ("longitude", D), ("timezone", S), ("resolved_name", S),
)

GEOCODE_ENTRY = struct(("latitude", D), ("longitude", D), ("timezone", S), ("resolved_name", S))

GEOCODER_ANSWER = T.StructType([
    T.StructField("results", T.ArrayType(struct(
        ("name", S), ("latitude", D), ("longitude", D), ("timezone", S),
        ("postcodes", T.ArrayType(S)),
    ))),
])

WEATHER_BODY = T.StructType([
    T.StructField("error", B), T.StructField("timezone", S),
    T.StructField("current", struct(
        ("time", S), ("temperature_2m", D), ("relative_humidity_2m", D), ("wind_speed_10m", D),
    )),
])

AIR_BODY = T.StructType([
    T.StructField("error", B),
    T.StructField("current", struct(
        ("time", S), ("pm2_5", D), ("pm10", D), ("ozone", D), ("nitrogen_dioxide", D), ("us_aqi", I),
    )),
])
