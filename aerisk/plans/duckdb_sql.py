"""DuckDB statements of the core jobs, as independent checks of the Spark plans.

They run over the raw tables registered as views under their own names and
restate the rules in plain SQL (window functions and integer arithmetic in
place of the Spark operators), so a disagreement points at one side's bug.
Exact means are taken over values scaled to millionths and rounded half away
from zero with integer division, as the Spark side does.
"""

from __future__ import annotations

_DATE = r"TRY_CAST(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)"
_DATE_ONLY = r"TRY_CAST(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$', 1) AS DATE)"


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _slug(c: str) -> str:
    return f"regexp_replace(lower({c}), '[^a-z0-9]+', '_', 'g')"


def _years(birth: str, as_of: str) -> str:
    """Whole years as the floor of fractional months / 12 (31-day month fractions, month ends aligned)."""
    months = (
        f"((year({as_of}) - year({birth})) * 12 + (month({as_of}) - month({birth})) + "
        f"CASE WHEN day({as_of}) = day({birth}) OR ({as_of} = last_day({as_of}) AND {birth} = last_day({birth})) "
        f"THEN 0 ELSE (day({as_of}) - day({birth})) / 31.0 END)"
    )
    return f"CAST(floor({months} / 12.0) AS BIGINT)"


def _fp(col: str) -> str:
    d = f"CAST({col} AS DOUBLE)"
    return f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) THEN CAST(round({d} * 1000000) AS BIGINT) END"


def _mean_above(col: str, threshold: float) -> str:
    fp = _fp(col)
    return (f"(coalesce(bool_or(isnan(CAST({col} AS DOUBLE))), false) OR "
            f"coalesce(sum({fp}) > {int(threshold * 1_000_000)} * count({fp}), false))")


def _exact_mean(col: str, digits: int) -> str:
    p = 10**digits
    fp = _fp(col)
    s, n = f"sum({fp})", f"count({fp})"
    q = f"((2 * abs({s}) * {p} + {n} * 1000000) // (2 * {n} * 1000000))"
    return (
        f"CASE WHEN bool_or(isnan(CAST({col} AS DOUBLE))) THEN CAST('nan' AS DOUBLE) WHEN {n} = 0 THEN NULL "
        f"ELSE CAST(sign({s}) * {q} AS DOUBLE) / {float(p)} END"
    )


_WORD_CASE = "array_to_string(list_transform(string_split({c}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"

FEATURE_CTES = f"""
ref AS (
  SELECT max({_date('START')}) AS as_of FROM encounters
),
raw_p AS (
  SELECT Id AS patient_id,
    {_DATE_ONLY.format(c="NULLIF(BIRTHDATE, '')")} AS birth,
    NULLIF(GENDER, '') AS gender, NULLIF(RACE, '') AS race, NULLIF(ETHNICITY, '') AS ethnicity,
    CASE WHEN NULLIF(CITY, '') IS NOT NULL THEN {_WORD_CASE.format(c='CITY')} END AS city,
    NULLIF(STATE, '') AS state, NULLIF(ZIP, '') AS zip,
    TRY_CAST(NULLIF(LAT, '') AS DOUBLE) AS lat, TRY_CAST(NULLIF(LON, '') AS DOUBLE) AS lon
  FROM patients
),
vp AS (
  SELECT patient_id, CAST({_years('birth', '(SELECT as_of FROM ref)')} AS INTEGER) AS age,
    gender, race, ethnicity, city, state, zip, lat, lon,
    {_slug('city')} || '_' || {_slug('state')} AS location_id
  FROM raw_p
  WHERE state = 'MA' AND city IN (SELECT city FROM towns WHERE state = 'MA')
),
c_rows AS (
  SELECT PATIENT AS patient_id, upper(coalesce(DESCRIPTION, '')) AS d,
    coalesce({_date('START')} >= (SELECT as_of FROM ref) - 90, false) AS recent
  FROM conditions WHERE PATIENT IS NOT NULL
),
cf AS (
  SELECT patient_id,
    CAST(max(CAST(contains(d, 'ASTHMA') AS INTEGER)) AS INTEGER) AS has_asthma,
    CAST(max(CAST(contains(d, 'CHRONIC OBSTRUCTIVE') OR contains(d, 'EMPHYSEMA') OR regexp_matches(d, '\\bCOPD\\b')
      AS INTEGER)) AS INTEGER) AS has_copd,
    CAST(max(CAST(contains(d, 'EMPHYSEMA') AS INTEGER)) AS INTEGER) AS has_emphysema,
    CAST(max(CAST(contains(d, 'CHRONIC BRONCHITIS') AS INTEGER)) AS INTEGER) AS has_chronic_bronchitis,
    CAST(max(CAST(contains(d, 'PNEUMONIA') AND recent AS INTEGER)) AS INTEGER) AS recent_pneumonia,
    CAST(max(CAST((contains(d, 'SINUSITIS') OR contains(d, 'RESPIRATORY INFECTION')) AND recent AS INTEGER))
      AS INTEGER) AS recent_respiratory_infection
  FROM c_rows GROUP BY patient_id
),
e_rows AS (
  SELECT PATIENT AS patient_id, upper(coalesce(DESCRIPTION, '')) AS d, upper(coalesce(REASONDESCRIPTION, '')) AS r
  FROM encounters
  WHERE PATIENT IS NOT NULL AND {_date('START')} >= (SELECT as_of FROM ref) - 90
),
ef AS (
  SELECT patient_id,
    CAST(sum(CAST(contains(d, 'EMERGENCY HOSPITAL ADMISSION FOR ASTHMA') AS INTEGER)) AS BIGINT)
      AS asthma_emergency_admission_count,
    CAST(sum(CAST(contains(d, 'EMERGENCY') AS INTEGER)) AS BIGINT) AS emergency_encounter_count,
    CAST(sum(CAST(contains(d, 'INPATIENT') OR contains(d, 'HOSPITAL ADMISSION') AS INTEGER)) AS BIGINT)
      AS hospital_admission_count,
    CAST(sum(CAST(contains(d, 'ASTHMA FOLLOW') AS INTEGER)) AS BIGINT) AS asthma_followup_count,
    CAST(sum(CAST(contains(r, 'ASTHMA') OR contains(r, 'SINUSITIS') OR contains(r, 'BRONCHITIS')
      OR contains(r, 'PNEUMONIA') OR contains(r, 'RESPIRATORY') AS INTEGER)) AS BIGINT) AS respiratory_reason_count
  FROM e_rows GROUP BY patient_id
),
m_rows AS (
  SELECT PATIENT AS patient_id, upper(coalesce(DESCRIPTION, '')) AS d
  FROM medications
  WHERE PATIENT IS NOT NULL AND {_date('START')} <= (SELECT as_of FROM ref)
    AND (STOP IS NULL OR STOP = '' OR {_date('STOP')} >= (SELECT as_of FROM ref) - 90)
),
mf AS (
  SELECT patient_id,
    CAST(max(CAST(contains(d, 'OXYGEN') AS INTEGER)) AS INTEGER) AS uses_oxygen,
    CAST(max(CAST(contains(d, 'PREDNISONE') OR contains(d, 'PREDNISOLONE') OR contains(d, 'METHYLPREDNISOLONE')
      OR contains(d, 'DEXAMETHASONE') OR contains(d, 'HYDROCORTISONE') AS INTEGER)) AS INTEGER) AS uses_steroid,
    CAST(max(CAST(contains(d, 'ALBUTEROL') OR contains(d, 'SALBUTAMOL') OR contains(d, 'IPRATROPIUM')
      OR contains(d, 'TIOTROPIUM') OR contains(d, 'FORMOTEROL') OR contains(d, 'SALMETEROL')
      OR contains(d, 'LEVALBUTEROL') OR contains(d, 'FLUTICASONE') OR contains(d, 'BUDESONIDE')
      OR contains(d, 'BECLOMETHASONE') OR contains(d, 'INHALER') OR contains(d, 'BRONCHODILATOR') AS INTEGER))
      AS INTEGER) AS uses_inhaler,
    CAST(max(CAST(contains(d, 'THEOPHYLLINE') OR contains(d, 'MONTELUKAST') OR contains(d, 'ZAFIRLUKAST')
      OR contains(d, 'ROFLUMILAST') AS INTEGER)) AS INTEGER) AS uses_respiratory_med
  FROM m_rows GROUP BY patient_id
),
f0 AS (
  SELECT vp.patient_id, age, gender, race, ethnicity, city, state, zip, lat, lon, location_id,
    coalesce(has_asthma, 0) AS has_asthma, coalesce(has_copd, 0) AS has_copd,
    coalesce(has_emphysema, 0) AS has_emphysema, coalesce(has_chronic_bronchitis, 0) AS has_chronic_bronchitis,
    coalesce(recent_pneumonia, 0) AS recent_pneumonia,
    coalesce(recent_respiratory_infection, 0) AS recent_respiratory_infection,
    coalesce(asthma_emergency_admission_count, 0) AS asthma_emergency_admission_count,
    coalesce(emergency_encounter_count, 0) AS emergency_encounter_count,
    coalesce(hospital_admission_count, 0) AS hospital_admission_count,
    coalesce(asthma_followup_count, 0) AS asthma_followup_count,
    coalesce(respiratory_reason_count, 0) AS respiratory_reason_count,
    coalesce(uses_oxygen, 0) AS uses_oxygen, coalesce(uses_steroid, 0) AS uses_steroid,
    coalesce(uses_inhaler, 0) AS uses_inhaler, coalesce(uses_respiratory_med, 0) AS uses_respiratory_med
  FROM vp LEFT JOIN cf ON vp.patient_id = cf.patient_id LEFT JOIN ef ON vp.patient_id = ef.patient_id
  LEFT JOIN mf ON vp.patient_id = mf.patient_id
),
f1 AS (
  SELECT *,
    CAST(CASE WHEN age >= 75 THEN 3 WHEN age >= 65 THEN 2 WHEN age >= 50 THEN 1 ELSE 0 END AS INTEGER) AS age_score,
    CAST(4 * greatest(has_copd, has_emphysema, has_chronic_bronchitis) + 3 * has_asthma
      + least(3 * recent_pneumonia + recent_respiratory_infection, 3) AS INTEGER) AS condition_score,
    CAST(least(5 * asthma_emergency_admission_count, 8) + least(2 * emergency_encounter_count, 4)
      + least(2 * hospital_admission_count, 4) + least(asthma_followup_count, 2) AS BIGINT) AS encounter_score,
    CAST(4 * uses_oxygen + 2 * uses_steroid + uses_inhaler AS INTEGER) AS medication_score
  FROM f0
),
features AS (
  SELECT *, CASE WHEN ehr_risk_score >= 12 THEN 'high' WHEN ehr_risk_score >= 6 THEN 'medium' ELSE 'low' END
      AS ehr_risk_level, (SELECT as_of FROM ref) AS last_updated
  FROM (SELECT *, CAST(least(age_score + condition_score + encounter_score + medication_score, 25) AS BIGINT)
      AS ehr_risk_score FROM f1)
),
cohort AS (
  SELECT * FROM features WHERE greatest(has_asthma, has_copd, has_emphysema, has_chronic_bronchitis,
    recent_pneumonia, recent_respiratory_infection, uses_oxygen, uses_steroid, uses_inhaler, uses_respiratory_med) = 1
)"""


def _num(field: str, kind: str = "DOUBLE") -> str:
    types = "('BIGINT', 'UBIGINT')" if kind == "INTEGER" else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN json_type(v, '$.{field}') IN {types} THEN CAST(json_extract(v, '$.{field}') AS {kind}) END"
    )


def _band(col: str, pairs: list[tuple[float, int]], below: list[tuple[float, int]] = ()) -> str:
    parts = [f"WHEN {col} > {t} THEN {s}" for t, s in pairs] + [f"WHEN {col} < {t} THEN {s}" for t, s in below]
    return f"CAST(CASE {' '.join(parts)} ELSE 0 END AS INTEGER)"


SCORE_CTES = FEATURE_CTES + f""",
recs AS (
  SELECT decode(value) AS v, CAST(timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS kafka_timestamp FROM env_records
),
ev AS (
  SELECT json_extract_string(v, '$.event_id') AS event_id,
    CAST(TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
    json_extract_string(v, '$.location_id') AS location_id,
    json_extract_string(v, '$.city') AS city, json_extract_string(v, '$.state') AS state,
    json_extract_string(v, '$.zip') AS zip, {_num('lat')} AS lat, {_num('lon')} AS lon,
    {_num('temperature_c')} AS temperature_c, {_num('pm25')} AS pm25, {_num('pm10')} AS pm10,
    {_num('ozone')} AS ozone, {_num('nitrogen_dioxide')} AS nitrogen_dioxide, {_num('aqi', 'INTEGER')} AS aqi,
    {_num('humidity')} AS humidity, {_num('wind_speed')} AS wind_speed,
    json_extract_string(v, '$.source') AS source, kafka_timestamp
  FROM recs WHERE json_valid(v) AND json_extract_string(v, '$.location_id') IS NOT NULL
),
ev_scored AS (
  SELECT *, greatest(aqi_s, pm25_s) AS particulate_score,
    CAST(greatest(aqi_s, pm25_s) + ozone_score + humidity_s + temp_s AS INTEGER) AS weather_risk_score
  FROM (
    SELECT *,
      {_band('aqi', [(300, 6), (200, 5), (150, 4), (100, 3), (75, 2), (50, 1)])} AS aqi_s,
      {_band('pm25', [(250, 6), (150, 5), (55, 4), (35, 3), (25, 2), (15, 1)])} AS pm25_s,
      {_band('ozone', [(200, 5), (125, 4), (105, 3), (85, 2), (70, 1)])} AS ozone_score,
      {_band('humidity', [(85, 2), (70, 1)], [(25, 1)])} AS humidity_s,
      {_band('temperature_c', [(38, 2), (32, 1)], [(-10, 2), (0, 1)])} AS temp_s
    FROM ev)
),
scores AS (
  SELECT ev_scored.event_id, ev_scored.event_time, ev_scored.kafka_timestamp, ev_scored.location_id,
    temperature_c, pm25, pm10, ozone, nitrogen_dioxide, aqi, humidity, wind_speed, cohort.patient_id,
    weather_risk_score,
    CAST(ehr_risk_score AS DOUBLE) + weather_risk_score
      + least(CAST(ehr_risk_score AS DOUBLE) * weather_risk_score / 20.0, 12.0)
      + has_asthma * ozone_score + greatest(has_copd, has_emphysema, has_chronic_bronchitis) * particulate_score
      AS final_risk_score
  FROM ev_scored JOIN cohort ON ev_scored.location_id = cohort.location_id
),
scores_l AS (
  SELECT *, CASE WHEN final_risk_score >= 18 THEN 'high' WHEN final_risk_score >= 8 THEN 'medium' ELSE 'low' END
    AS final_risk_level FROM scores
),
current_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC NULLS LAST,
      kafka_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, final_risk_score DESC) AS rn
    FROM scores_l) WHERE rn = 1
),
dim AS (
  SELECT location_id, city, state, zip, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY patient_id NULLS LAST, zip NULLS LAST,
      lat NULLS LAST, lon NULLS LAST) AS rn
    FROM features WHERE city IS NOT NULL) WHERE rn = 1
),
loc_risk AS (
  SELECT d.location_id, d.city, d.state,
    {_exact_mean('c.final_risk_score', 2)} AS avg_risk_score,
    CASE WHEN sum(CAST(round(c.final_risk_score * 1000000) AS BIGINT)) >= 18000000 * count(*) THEN 'high'
      WHEN sum(CAST(round(c.final_risk_score * 1000000) AS BIGINT)) >= 8000000 * count(*) THEN 'medium'
      ELSE 'low' END AS dominant_risk,
    CAST(count(*) AS BIGINT) AS patient_count,
    CAST(count(*) FILTER (WHERE c.final_risk_level = 'high') AS BIGINT) AS high_count,
    CAST(count(*) FILTER (WHERE c.final_risk_level = 'medium') AS BIGINT) AS medium_count,
    CAST(count(*) FILTER (WHERE c.final_risk_level = 'low') AS BIGINT) AS low_count
  FROM current_s c JOIN dim d ON c.location_id = d.location_id
  WHERE d.city IS NOT NULL AND d.state IS NOT NULL
  GROUP BY d.location_id, d.city, d.state
)"""

NOW = "TIMESTAMP '2026-03-31 00:00:00'"


def _latest(where: str, partition: str = "patient_id") -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY "
        f"event_time DESC NULLS LAST, kafka_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, "
        f"final_risk_score DESC NULLS LAST) AS rn FROM scores_l WHERE {where}) WHERE rn = 1"
    )


REPORT_CTES = SCORE_CTES + f""",
prev_24 AS ({_latest(f"event_time < {NOW} - INTERVAL 24 HOUR")}),
prev_6 AS ({_latest(f"event_time < {NOW} - INTERVAL 6 HOUR")}),
window_24 AS (SELECT * FROM scores_l WHERE event_time >= {NOW} - INTERVAL 24 HOUR),
cp AS (
  SELECT c.patient_id, c.location_id, c.final_risk_level, c.final_risk_score, c.weather_risk_score, c.aqi, c.pm25,
    c.ozone, c.event_time, f.age, f.gender, f.city, f.state, f.has_asthma, f.has_copd, f.uses_oxygen,
    f.ehr_risk_score, f.ehr_risk_level
  FROM current_s c JOIN features f ON c.patient_id = f.patient_id
),
log0 AS (
  SELECT patient_id, CAST(alert_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS alert_time,
    CAST(event_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time, location_id,
    CAST(final_risk_score AS DOUBLE) AS final_risk_score, CAST(ehr_risk_score AS BIGINT) AS ehr_risk_score,
    CAST(weather_risk_score AS INTEGER) AS weather_risk_score, CAST(aqi AS INTEGER) AS aqi,
    CAST(pm25 AS DOUBLE) AS pm25, CAST(ozone AS DOUBLE) AS ozone, CAST(age AS INTEGER) AS age,
    CAST(has_asthma AS INTEGER) AS has_asthma, CAST(has_copd AS INTEGER) AS has_copd,
    CAST(uses_oxygen AS INTEGER) AS uses_oxygen
  FROM alert_log
),
fresh AS (
  SELECT cp.patient_id, {NOW} AS alert_time, cp.event_time, cp.location_id, cp.final_risk_score, cp.ehr_risk_score,
    cp.weather_risk_score, cp.aqi, cp.pm25, cp.ozone, cp.age, cp.has_asthma, cp.has_copd, cp.uses_oxygen
  FROM cp WHERE cp.final_risk_level = 'high' AND NOT EXISTS (
    SELECT 1 FROM log0 WHERE log0.patient_id = cp.patient_id AND log0.alert_time >= {NOW} - INTERVAL 24 HOUR)
),
log_after AS (SELECT * FROM log0 UNION ALL SELECT * FROM fresh),
violations AS (
  SELECT CAST(count(*) AS BIGINT) AS total_locations, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS pm25_over_who,
    CAST(count(*) FILTER (WHERE o) AS BIGINT) AS ozone_over_epa, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS aqi_unhealthy
  FROM (SELECT location_id, {_mean_above('pm25', 15)} AS p, {_mean_above('ozone', 70)} AS o,
    {_mean_above('aqi', 100)} AS a FROM window_24 GROUP BY location_id)
),
weather_loc AS (
  SELECT location_id, {_exact_mean('aqi', 1)} AS avg_aqi, max(aqi) AS max_aqi, {_exact_mean('pm25', 1)} AS avg_pm25,
    {_exact_mean('ozone', 1)} AS avg_ozone, {_exact_mean('temperature_c', 1)} AS avg_temp_c,
    {_exact_mean('humidity', 1)} AS avg_humidity, CAST(count(*) AS BIGINT) AS events
  FROM window_24 GROUP BY location_id
),
by_condition AS (
  SELECT CASE WHEN has_asthma = 1 AND has_copd = 1 THEN 'Asthma + COPD' WHEN has_asthma = 1 THEN 'Asthma'
      WHEN has_copd = 1 THEN 'COPD' ELSE 'Neither' END AS condition, final_risk_level,
    CAST(count(*) AS BIGINT) AS patient_count, {_exact_mean('final_risk_score', 2)} AS avg_score
  FROM cp GROUP BY 1, 2
),
drivers AS (
  SELECT patient_id, CAST(rank AS INTEGER) AS rank, driver, value, severity FROM (
    SELECT patient_id, driver, value,
      CASE WHEN value >= bad THEN 'high' WHEN value >= ok THEN 'medium' ELSE 'low' END AS severity,
      row_number() OVER (PARTITION BY patient_id ORDER BY (value - ok) / greatest(bad - ok, 1.0) DESC, driver DESC)
        AS rank
    FROM (
      SELECT patient_id, 'PM2.5' AS driver, CAST(pm25 AS DOUBLE) AS value, 15.0 AS ok, 35.0 AS bad FROM current_s
      UNION ALL SELECT patient_id, 'Ozone', CAST(ozone AS DOUBLE), 50.0, 70.0 FROM current_s
      UNION ALL SELECT patient_id, 'AQI', CAST(aqi AS DOUBLE), 50.0, 100.0 FROM current_s)
    WHERE value IS NOT NULL AND NOT isnan(value))
  WHERE rank <= 2
),
manifest AS (
  SELECT location_id, city, state, zip, lat, lon, patient_count FROM (
    SELECT location_id, city, state, zip, lat, lon,
      CAST(count(*) OVER (PARTITION BY location_id, city, state) AS BIGINT) AS patient_count,
      row_number() OVER (PARTITION BY location_id, city, state ORDER BY patient_id NULLS LAST, zip NULLS LAST,
        lat NULLS LAST, lon NULLS LAST) AS rn
    FROM features WHERE location_id IS NOT NULL) WHERE rn = 1
),
status AS (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM scores_l) AS total_events,
    (SELECT max(event_time) FROM scores_l) AS latest_event,
    (SELECT CAST(count(*) AS BIGINT) FROM features) AS total_patients,
    (SELECT CAST(count(*) AS BIGINT) FROM log_after) AS total_alerts,
    (SELECT max(alert_time) FROM log_after) AS latest_alert
),
digest_window AS (SELECT * FROM log_after WHERE alert_time >= {NOW} - INTERVAL 15 MINUTE),
history AS (
  SELECT * FROM scores_l WHERE patient_id = (
    SELECT patient_id FROM scores_l WHERE patient_id IS NOT NULL GROUP BY patient_id
    ORDER BY count(*) DESC, patient_id LIMIT 1)
  ORDER BY event_time DESC NULLS LAST, kafka_timestamp DESC NULLS LAST, event_id DESC NULLS LAST,
    final_risk_score DESC NULLS LAST LIMIT 200
)"""

LIST_COLUMNS = (
    "patient_id, location_id, final_risk_level, final_risk_score, weather_risk_score, aqi, age, gender, city, state, "
    "has_asthma, has_copd, uses_oxygen, ehr_risk_score, ehr_risk_level"
)
PATIENT_ORDER = "final_risk_score DESC NULLS LAST, patient_id ASC, city ASC NULLS LAST"
HISTORY_COLUMNS = (
    "event_time, kafka_timestamp, aqi, pm25, ozone, temperature_c, humidity, weather_risk_score, final_risk_score, "
    "final_risk_level"
)

SCORE_COLUMNS = (
    "event_id, event_time, kafka_timestamp, location_id, temperature_c, pm25, pm10, ozone, nitrogen_dioxide, aqi, "
    "humidity, wind_speed, patient_id, weather_risk_score, final_risk_score, final_risk_level"
)


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body}"


def exact_mean_sql(col: str, digits: int) -> str:
    return _exact_mean(col, digits)


def mean_above_sql(col: str, threshold: float) -> str:
    return _mean_above(col, threshold)


def years_sql(birth: str, as_of: str) -> str:
    return _years(birth, as_of)


def slug_sql(c: str) -> str:
    return _slug(c)
