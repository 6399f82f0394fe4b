"""Scoring rules as frozen data: keywords, bands, weights, caps and texts.

Operators take these objects as arguments, so a deployment can tune a rule
without touching plan code. The defaults are the published scoring heuristic;
they are analytics aids, not clinical advice.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class KeywordFlag:
    """A flag or counter set when an upper-cased text contains any term.

    ``words`` are terms that must stand as whole words (regex ``\\b`` bounds).
    ``recent_only`` restricts the match to rows inside the lookback window.
    """

    name: str
    terms: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    column: str = "DESCRIPTION"
    recent_only: bool = False


@dataclass(frozen=True)
class Band:
    """A ladder of thresholds: the score of the highest threshold passed.

    ``above`` pairs fire when value > threshold; ``below`` pairs when
    value < threshold. The first matching pair in the listed order wins.
    """

    above: tuple[tuple[float, int], ...] = ()
    below: tuple[tuple[float, int], ...] = ()


# Diagnosis flags of the feature build (upper-cased description substrings).
CONDITION_FLAGS: tuple[KeywordFlag, ...] = (
    KeywordFlag("has_asthma", ("ASTHMA",)),
    KeywordFlag("has_copd", ("CHRONIC OBSTRUCTIVE", "EMPHYSEMA"), words=("COPD",)),
    KeywordFlag("has_emphysema", ("EMPHYSEMA",)),
    KeywordFlag("has_chronic_bronchitis", ("CHRONIC BRONCHITIS",)),
    KeywordFlag("recent_pneumonia", ("PNEUMONIA",), recent_only=True),
    KeywordFlag("recent_respiratory_infection", ("SINUSITIS", "RESPIRATORY INFECTION"), recent_only=True),
)

# Encounter counters inside the lookback window; one visit may count in several.
ENCOUNTER_COUNTS: tuple[KeywordFlag, ...] = (
    KeywordFlag("asthma_emergency_admission_count", ("EMERGENCY HOSPITAL ADMISSION FOR ASTHMA",)),
    KeywordFlag("emergency_encounter_count", ("EMERGENCY",)),
    KeywordFlag("hospital_admission_count", ("INPATIENT", "HOSPITAL ADMISSION")),
    KeywordFlag("asthma_followup_count", ("ASTHMA FOLLOW",)),
    KeywordFlag(
        "respiratory_reason_count",
        ("ASTHMA", "SINUSITIS", "BRONCHITIS", "PNEUMONIA", "RESPIRATORY"),
        column="REASONDESCRIPTION",
    ),
)

# Medication flags over prescriptions active around the reference date.
MEDICATION_FLAGS: tuple[KeywordFlag, ...] = (
    KeywordFlag("uses_oxygen", ("OXYGEN",)),
    KeywordFlag(
        "uses_steroid",
        ("PREDNISONE", "PREDNISOLONE", "METHYLPREDNISOLONE", "DEXAMETHASONE", "HYDROCORTISONE"),
    ),
    KeywordFlag(
        "uses_inhaler",
        (
            "ALBUTEROL", "SALBUTAMOL", "IPRATROPIUM", "TIOTROPIUM", "FORMOTEROL", "SALMETEROL",
            "LEVALBUTEROL", "FLUTICASONE", "BUDESONIDE", "BECLOMETHASONE", "INHALER", "BRONCHODILATOR",
        ),
    ),
    KeywordFlag("uses_respiratory_med", ("THEOPHYLLINE", "MONTELUKAST", "ZAFIRLUKAST", "ROFLUMILAST")),
)

# Undated diagnosis flags of the simpler baseline risk; COPD is a plain substring here.
BASELINE_FLAGS: tuple[KeywordFlag, ...] = (
    KeywordFlag("has_asthma", ("ASTHMA",)),
    KeywordFlag("has_copd", ("CHRONIC OBSTRUCTIVE", "COPD", "EMPHYSEMA")),
    KeywordFlag("has_heart_failure", ("HEART FAILURE",)),
    KeywordFlag("has_hypertension", ("HYPERTENSION",)),
)

# The flags that admit a patient to the respiratory cohort.
COHORT_FLAGS: tuple[str, ...] = (
    "has_asthma", "has_copd", "has_emphysema", "has_chronic_bronchitis", "recent_pneumonia",
    "recent_respiratory_infection", "uses_oxygen", "uses_steroid", "uses_inhaler", "uses_respiratory_med",
)


@dataclass(frozen=True)
class EhrWeights:
    """Weights and caps of the 0-25 EHR vulnerability score."""

    age_bands: tuple[tuple[int, int], ...] = ((75, 3), (65, 2), (50, 1))  # age >= threshold
    copd_weight: int = 4
    asthma_weight: int = 3
    pneumonia_weight: int = 3
    infection_weight: int = 1
    acute_cap: int = 3
    asthma_admission: tuple[int, int] = (5, 8)  # (weight, cap)
    emergency: tuple[int, int] = (2, 4)
    admission: tuple[int, int] = (2, 4)
    followup: tuple[int, int] = (1, 2)
    oxygen_weight: int = 4
    steroid_weight: int = 2
    inhaler_weight: int = 1
    total_cap: int = 25
    high_at: int = 12
    medium_at: int = 6


# Weather and air-quality bands; strict comparisons, NULL scores 0.
AQI_BAND = Band(above=((300, 6), (200, 5), (150, 4), (100, 3), (75, 2), (50, 1)))
PM25_BAND = Band(above=((250, 6), (150, 5), (55, 4), (35, 3), (25, 2), (15, 1)))
OZONE_BAND = Band(above=((200, 5), (125, 4), (105, 3), (85, 2), (70, 1)))
HUMIDITY_BAND = Band(above=((85, 2), (70, 1)), below=((25, 1),))
TEMPERATURE_BAND = Band(above=((38, 2), (32, 1)), below=((-10, 2), (0, 1)))


@dataclass(frozen=True)
class FinalWeights:
    """Combination of EHR and weather scores into the 0-63 exposure score."""

    interaction_divisor: float = 20.0
    interaction_cap: float = 12.0
    high_at: float = 18.0
    medium_at: float = 8.0


@dataclass(frozen=True)
class BaselineWeights:
    """The simple 0.05-0.92 baseline risk."""

    base: float = 0.05
    senior_age: int = 65
    senior: float = 0.12
    asthma: float = 0.18
    copd: float = 0.25
    heart_failure: float = 0.22
    hypertension: float = 0.10
    digits: int = 3


@dataclass(frozen=True)
class Driver:
    """A reading that can drive a patient's risk: label, column, (ok, bad) limits, unit."""

    label: str
    column: str
    ok: float
    bad: float
    unit: str


# Guideline limits used to explain a patient's risk.
DRIVERS: tuple[Driver, ...] = (
    Driver("PM2.5", "pm25", 15.0, 35.0, "µg/m³"),
    Driver("Ozone", "ozone", 50.0, 70.0, "ppb"),
    Driver("AQI", "aqi", 50.0, 100.0, ""),
)

# Guideline values for location violation counts.
PM25_GUIDELINE = 15.0
OZONE_GUIDELINE = 70.0
AQI_UNHEALTHY = 100.0

# Recommended actions per final risk level; "{driver}" is the top driver's label.
GUIDANCE: dict[str, tuple[str, str, str]] = {
    "high": (
        "Stay indoors when {driver} is elevated; avoid outdoor exertion 12–4pm.",
        "Have your rescue inhaler accessible at all times.",
        "Contact your provider if symptoms worsen (shortness of breath, wheezing, chest tightness).",
    ),
    "medium": (
        "Limit prolonged outdoor activity while {driver} is elevated.",
        "Take controller medications as prescribed.",
        "Monitor symptoms — escalate if they worsen tonight.",
    ),
    "low": (
        "Conditions are favorable today — usual activity is fine.",
        "Continue your normal medication routine.",
        "Re-check this dashboard tomorrow morning.",
    ),
}

# Verdict phrases per driver severity.
SEVERITY_PHRASES: dict[str, str] = {
    "high": "is high",
    "medium": "is elevated",
    "low": "is within normal range",
}
