"""Feature build on hand-built records: windows, keyword rules, scores, cohort."""

import datetime as dt

from aerisk.functions.dates import date_literal
from aerisk.operators import features as fo
from aerisk.operators import patients as po
from tests import rows as R



def as_of():
    return date_literal(R.AS_OF)


def by_patient(df):
    return {r["patient_id"]: r.asDict() for r in df.collect()}


def test_condition_window_and_words(spark):
    cond = R.conditions(spark, [
        (R.days_before(90), "p1", "Pneumonia"),
        (R.days_before(91), "p2", "Pneumonia"),
        ((R.AS_OF + dt.timedelta(days=1)).isoformat(), "p3", "pneumonia (disorder)"),
        ("unknown", "p4", "Pneumonia"),
        ("2001-01-01", "p5", "Copdx look-alike"),
        ("2001-01-01", "p6", "Chronic obstructive bronchitis"),
        ("2001-01-01", "p7", "copd"),
        (None, "p8", "Pulmonary emphysema"),
        ("2001-01-01", None, "Asthma"),
        ("2001-01-01", "p9", None),
        (R.days_before(3), "p10", "Viral SINUSITIS"),
    ])
    got = by_patient(fo.condition_features(cond, as_of()))
    assert got["p1"]["recent_pneumonia"] == 1
    assert got["p2"]["recent_pneumonia"] == 0
    assert got["p3"]["recent_pneumonia"] == 1
    assert got["p4"]["recent_pneumonia"] == 0
    assert got["p5"]["has_copd"] == 0
    assert got["p6"]["has_copd"] == 1 and got["p6"]["has_chronic_bronchitis"] == 0
    assert got["p7"]["has_copd"] == 1
    assert got["p8"]["has_copd"] == 1 and got["p8"]["has_emphysema"] == 1
    assert None not in got
    assert all(v == 0 for k, v in got["p9"].items() if k != "patient_id")
    assert got["p10"]["recent_respiratory_infection"] == 1


def test_encounter_counts_overlap(spark):
    enc = R.encounters(spark, [
        (R.days_before(1) + "T10:00:00Z", "p1", "Emergency hospital admission for asthma", None),
        (R.days_before(2) + "T10:00:00Z", "p2", "Emergency hospital admission for asthma", "Asthma"),
        (R.days_before(2) + "T10:00:00Z", "p2", "Emergency hospital admission for asthma", "Asthma"),
        (R.days_before(91) + "T10:00:00Z", "p3", "Inpatient stay", None),
        ("2026/02/20", "p4", "Inpatient stay", None),
        (R.days_before(5) + "T10:00:00Z", "p5", "Asthma follow-up", "acute bronchitis"),
    ])
    got = by_patient(fo.encounter_features(enc, as_of()))
    assert (got["p1"]["asthma_emergency_admission_count"], got["p1"]["emergency_encounter_count"],
            got["p1"]["hospital_admission_count"]) == (1, 1, 1)
    assert got["p2"]["asthma_emergency_admission_count"] == 2 and got["p2"]["respiratory_reason_count"] == 2
    assert "p3" not in got and "p4" not in got
    assert got["p5"]["asthma_followup_count"] == 1 and got["p5"]["respiratory_reason_count"] == 1


def test_medication_activity(spark):
    meds = R.medications(spark, [
        ("2020-01-01T00:00:00Z", R.days_before(90) + "T00:00:00Z", "p1", "Home oxygen"),
        ("2020-01-01T00:00:00Z", R.days_before(91) + "T00:00:00Z", "p2", "Home oxygen"),
        ("2020-01-01T00:00:00Z", None, "p3", "Prednisone 5 MG"),
        ("2020-01-01T00:00:00Z", "", "p4", "Albuterol inhaler"),
        ("2020-01-01T00:00:00Z", "ongoing", "p5", "Albuterol inhaler"),
        ((R.AS_OF + dt.timedelta(days=1)).isoformat() + "T00:00:00Z", None, "p6", "Home oxygen"),
        ("2020-01-01T00:00:00Z", None, "p7", "Montelukast 10 MG"),
    ])
    got = by_patient(fo.medication_features(meds, as_of()))
    assert got["p1"]["uses_oxygen"] == 1
    assert "p2" not in got and "p5" not in got and "p6" not in got
    assert got["p3"]["uses_steroid"] == 1
    assert got["p4"]["uses_inhaler"] == 1
    assert got["p7"]["uses_respiratory_med"] == 1


def build(spark, pats, cond=(), enc=(), meds=()):
    validated = po.validated_patients(R.patients(spark, pats), R.towns(spark), as_of())
    return fo.patient_features(
        validated, R.conditions(spark, list(cond) or [("2001-01-01", "nobody", "x")]),
        R.encounters(spark, list(enc) or [("2001-01-01T00:00:00Z", "nobody", "x", None)]),
        R.medications(spark, list(meds) or [("2001-01-01T00:00:00Z", None, "nobody", "x")]), as_of(),
    )


def test_validation_rules(spark):
    pats = [
        R.patient("a", city="HARBORVIEW"),
        R.patient("b", city="harborview "),
        R.patient("c", state="ma"),
        R.patient("d", state="Massachusetts"),
        R.patient("e", city="Marlow-by-the-Lake"),
        R.patient("f", city=None),
        R.patient("g", birth="02/03/1950"),
        R.patient("g", birth="02/03/1950"),
        R.patient("h", lat="", lon="abc"),
    ]
    got = po.validated_patients(R.patients(spark, pats), R.towns(spark), as_of()).collect()
    ids = sorted(r["patient_id"] for r in got)
    assert ids == ["a", "g", "g", "h"]
    g = [r for r in got if r["patient_id"] == "g"][0]
    assert g["age"] is None and g["location_id"] == "harborview_ma"
    h = [r for r in got if r["patient_id"] == "h"][0]
    assert h["lat"] is None and h["lon"] is None


def test_scores_and_cap(spark):
    pats = [R.patient("old", birth="1950-01-01"), R.patient("one"), R.patient("two"), R.patient("mont"),
            R.patient("plain", birth="2000-01-01")]
    cond = [("2001-01-01", "old", "Pulmonary emphysema"), ("2001-01-01", "old", "Asthma"),
            (R.days_before(10), "old", "Pneumonia")]
    enc = [(R.days_before(1) + "T00:00:00Z", "old", "Emergency hospital admission for asthma", None),
           (R.days_before(1) + "T00:00:00Z", "one", "Emergency hospital admission for asthma", None),
           (R.days_before(1) + "T00:00:00Z", "two", "Emergency hospital admission for asthma", None),
           (R.days_before(2) + "T00:00:00Z", "two", "Emergency hospital admission for asthma", None)]
    meds = [("2020-01-01T00:00:00Z", None, "old", "Home oxygen"),
            ("2020-01-01T00:00:00Z", None, "mont", "Montelukast 10 MG")]
    feats = build(spark, pats, cond, enc, meds)
    got = by_patient(feats)
    old = got["old"]
    assert (old["age_score"], old["condition_score"], old["encounter_score"], old["medication_score"]) == (3, 10, 9, 4)
    assert old["ehr_risk_score"] == 25 and old["ehr_risk_level"] == "high"
    assert got["one"]["encounter_score"] == 9 and got["two"]["encounter_score"] == 16
    assert got["mont"]["medication_score"] == 0
    assert got["plain"]["ehr_risk_score"] == 0 and got["plain"]["ehr_risk_level"] == "low"
    assert old["last_updated"] == R.AS_OF
    cohort = {r["patient_id"] for r in fo.respiratory_cohort(feats).collect()}
    assert cohort == {"old", "mont"}
    summary = fo.feature_summary(feats).first()
    assert summary["total_patients"] == 5 and summary["cohort_count"] == 2 and summary["cohort_pct"] == 40.0


def test_summary_empty(spark):
    empty = build(spark, [R.patient("x", state="NH")])
    s = fo.feature_summary(empty).first()
    assert s["total_patients"] == 0 and s["high_count"] == 0 and s["high_pct"] is None


def test_reference_date(spark):
    enc = R.encounters(spark, [("2026-02-28T23:00:00Z", "a", "x", None), ("2026/03/05", "a", "x", None),
                               (None, "a", "x", None), ("2025-01-01T00:00:00Z", "b", "x", None)])
    assert fo.reference_date(enc).first()["as_of"] == dt.date(2026, 2, 28)


def test_legacy_lines(spark):
    lines = spark.createDataFrame([
        ("ID,BIRTHDATE,DEATHDATE,SSN,DRIVERS,PASSPORT,PREFIX,FIRST,LAST,SUFFIX,MAIDEN,MARITAL,RACE,ETHNICITY,GENDER,"
         "BIRTHPLACE,ADDRESS",),
        ("cd64f6e5-cec6-4cd6-8000-218ef66a59d9,1949-09-02,,999,,,Mx.,A,B,,,S,white,hispanic,M,Torham MA US,"
         "904 Fletcher Isle Kellham MA 03694 US",),
        ("CD64F6E5-CEC6-4CD6-8000-218EF66A59D9,1949-09-02,,999,,,Mx.,A,B,,,S,white,hispanic,M,Torham MA US,"
         "904 Fletcher Isle Kellham MA 03694 US",),
        ("ab64f6e5-cec6-4cd6-8000-218ef66a59d9,1949-09-02,,999,,,Mx.,A,B,,,S,white,hispanic,M,"
         "\"Torham, MA US\",12 Elm Fall Brookley MA 01000 US",),
        ("bb64f6e5-cec6-4cd6-8000-218ef66a59d9,1949-09-02,,999,,,Mx.,A,B,,S,white,hispanic,M,Torham MA US,"
         "12 Elm Kellham MA 01000 US",),
        ("",),
    ], "value string")
    loose = po.read_legacy_patients(lines).collect()
    assert [r["patient_id"] for r in loose] == ["cd64f6e5-cec6-4cd6-8000-218ef66a59d9"]
    assert loose[0]["city"] == "Fletcher Isle Kellham" and loose[0]["zip"] == "03694"
    strict = po.legacy_feature_patients(lines, R.towns(spark), as_of()).collect()
    cities = sorted((r["patient_id"][:2], r["city"]) for r in strict)
    assert cities == [("CD", "Kellham"), ("ab", "Fall Brookley"), ("cd", "Kellham")]
    assert all(r["lat"] is None for r in strict)


def test_legacy_feature_patients_match_brute_force(spark, data_dir):
    """Legacy lines through Python's csv and re modules give the same validated rows."""
    import csv
    import os
    import re

    from aerisk.plans import features as plans

    for name in ("sf0.01", "odd"):
        root = os.path.join(data_dir, name)
        if not os.path.isdir(root):
            root = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
        towns = {(r["city"], r["state"]) for r in spark.read.parquet(f"{root}/towns.parquet").collect()}
        as_of = spark.read.parquet(f"{root}/encounters.parquet").selectExpr(
            "max(try_to_date(regexp_extract(START, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), 'yyyy-MM-dd'))").first()[0]
        pattern = re.compile(r"^.+? ((?:(?:New|North|South|East|West|Fall|Great) )?[A-Z][a-z]+) ([A-Z]{2}) ([0-9]{5}) US$")
        want = []
        for row in spark.read.parquet(f"{root}/patient_lines.parquet").collect():
            fields = next(csv.reader([row["value"]])) if row["value"] else []
            fields += [None] * (17 - len(fields))
            m = pattern.match(fields[16] or "")
            city, state, zip_code = (m.group(1), m.group(2), m.group(3)) if m else ("", "", "")
            city = " ".join(w[:1].upper() + w[1:].lower() for w in city.split(" "))
            if state != "MA" or (city, state) not in towns:
                continue
            try:
                birth = dt.date.fromisoformat(fields[1]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[1] or "") else None
            except ValueError:
                birth = None
            age = None
            if birth is not None:
                months = (as_of.year - birth.year) * 12 + (as_of.month - birth.month)
                month_end = (as_of + dt.timedelta(days=1)).day == 1 and (birth + dt.timedelta(days=1)).day == 1
                frac = 0 if as_of.day == birth.day or month_end else (as_of.day - birth.day) / 31
                age = int((months + frac) // 12)
            want.append((fields[0], age, fields[14] or None, city, zip_code))
        got = plans.legacy_feature_patients(spark, root).select("patient_id", "age", "gender", "city", "zip").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
