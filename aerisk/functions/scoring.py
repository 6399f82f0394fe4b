"""Score expressions: EHR vulnerability, weather bands, exposure and baseline risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerisk.rules import (
    AQI_BAND,
    HUMIDITY_BAND,
    OZONE_BAND,
    PM25_BAND,
    TEMPERATURE_BAND,
    Band,
    BaselineWeights,
    EhrWeights,
    FinalWeights,
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _z(col: str | Column) -> Column:
    """NULL as 0."""
    return F.coalesce(_c(col), F.lit(0))


def band_score_sql(column: str, band: Band) -> str:
    """:func:`band_score` as one SQL CASE expression over a named column."""
    ref = f"`{column}`"
    arms = [f"WHEN {ref} > {float(t)!r} THEN {s}" for t, s in band.above]
    arms += [f"WHEN {ref} < {float(t)!r} THEN {s}" for t, s in band.below]
    return f"CAST(CASE {' '.join(arms)} ELSE 0 END AS INT)"


def band_score(value: str | Column, band: Band) -> Column:
    """Score of the first passed threshold (strict > for ``above``, < for ``below``); else 0.

    NaN compares above every threshold, so it takes the top ``above`` band.
    """
    if isinstance(value, str):
        return F.expr(band_score_sql(value, band))
    v = _c(value)
    expr = None
    for threshold, score in band.above:
        cond = v > F.lit(threshold)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    for threshold, score in band.below:
        cond = v < F.lit(threshold)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(0)).cast("int")


def age_score(age: str | Column, w: EhrWeights = EhrWeights()) -> Column:
    a = _c(age)
    expr = None
    for threshold, score in w.age_bands:
        cond = a >= F.lit(threshold)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(0)).cast("int")


def copd_any() -> Column:
    """1 when any chronic obstructive flag (COPD, emphysema, chronic bronchitis) is set."""
    return F.greatest(_z("has_copd"), _z("has_emphysema"), _z("has_chronic_bronchitis"))


def condition_score(w: EhrWeights = EhrWeights()) -> Column:
    acute = F.least(
        F.lit(w.pneumonia_weight) * _z("recent_pneumonia") + F.lit(w.infection_weight) * _z("recent_respiratory_infection"),
        F.lit(w.acute_cap),
    )
    return (F.lit(w.copd_weight) * copd_any() + F.lit(w.asthma_weight) * _z("has_asthma") + acute).cast("int")


def _capped(col: str, weight_cap: tuple[int, int]) -> Column:
    weight, cap = weight_cap
    return F.least(F.lit(weight) * _z(col), F.lit(cap))


def encounter_score(w: EhrWeights = EhrWeights()) -> Column:
    return (
        _capped("asthma_emergency_admission_count", w.asthma_admission)
        + _capped("emergency_encounter_count", w.emergency)
        + _capped("hospital_admission_count", w.admission)
        + _capped("asthma_followup_count", w.followup)
    ).cast("long")


def medication_score(w: EhrWeights = EhrWeights()) -> Column:
    return (
        F.lit(w.oxygen_weight) * _z("uses_oxygen")
        + F.lit(w.steroid_weight) * _z("uses_steroid")
        + F.lit(w.inhaler_weight) * _z("uses_inhaler")
    ).cast("int")


def ehr_risk_score(w: EhrWeights = EhrWeights()) -> Column:
    total = _z("age_score") + _z("condition_score") + _z("encounter_score") + _z("medication_score")
    return F.least(total, F.lit(w.total_cap)).cast("long")


def level(score: str | Column, high_at: float, medium_at: float) -> Column:
    s = _c(score)
    return F.when(s >= F.lit(high_at), "high").when(s >= F.lit(medium_at), "medium").otherwise("low")


def aqi_score(col: str | Column = "aqi") -> Column:
    return band_score(col, AQI_BAND)


def pm25_score(col: str | Column = "pm25") -> Column:
    return band_score(col, PM25_BAND)


def ozone_score(col: str | Column = "ozone") -> Column:
    return band_score(col, OZONE_BAND)


def humidity_score(col: str | Column = "humidity") -> Column:
    return band_score(col, HUMIDITY_BAND)


def temperature_score(col: str | Column = "temperature_c") -> Column:
    return band_score(col, TEMPERATURE_BAND)


def interaction(ehr: str | Column, weather: str | Column, w: FinalWeights = FinalWeights()) -> Column:
    """min(ehr * weather / 20, 12) as a double; NULL ehr counts as 0."""
    e = _z(ehr).cast("double")
    return F.least(e * _z(weather).cast("double") / F.lit(w.interaction_divisor), F.lit(w.interaction_cap))


def sensitivity_bonus(asthma: str | Column, copd: str | Column, ozone_s: str | Column,
                      particulate_s: str | Column) -> Column:
    """asthma * ozone score + chronic-obstructive * particulate score; NULL flags count as 0."""
    return _z(asthma) * _z(ozone_s) + _z(copd) * _z(particulate_s)


def final_risk_score(
    ehr: str | Column,
    weather: str | Column,
    ozone_s: str | Column,
    particulate_s: str | Column,
    asthma: str | Column,
    copd: str | Column,
    w: FinalWeights = FinalWeights(),
) -> Column:
    """ehr + weather + min(ehr * weather / 20, 12) + asthma * ozone + copd * particulate (unrounded)."""
    e = _z(ehr).cast("double")
    wx = _z(weather).cast("double")
    bonus = sensitivity_bonus(asthma, copd, ozone_s, particulate_s)
    return (e + wx + interaction(ehr, weather, w) + bonus.cast("double")).cast("double")


def baseline_risk(age: str | Column, w: BaselineWeights = BaselineWeights()) -> Column:
    a = _c(age)
    total = (
        F.lit(w.base)
        + F.when(a >= F.lit(w.senior_age), F.lit(w.senior)).otherwise(F.lit(0.0))
        + F.lit(w.asthma) * _z("has_asthma")
        + F.lit(w.copd) * _z("has_copd")
        + F.lit(w.heart_failure) * _z("has_heart_failure")
        + F.lit(w.hypertension) * _z("has_hypertension")
    )
    return F.round(total, w.digits).cast("double")
