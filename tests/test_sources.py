"""CSV exports, alias resolution, by-name conformance and snapshot reloads."""

import os

import pytest
from pyspark.sql import types as T

from aerisk import schemas
from aerisk.operators.patients import LEGACY_FIELDS
from aerisk.plans.context import Tables
from aerisk.plans.exports import ExportTables
from aerisk.plans.features import baseline_people, run_feature_build
from aerisk.sources.csv import read_csv_shards, read_csv_tree
from aerisk.sources.sinks import reload_table
from aerisk.sources.tables import MissingColumnError, conform_by_name, pick_column


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_shards_keep_text(spark, tmp_path):
    root = str(tmp_path)
    write(f"{root}/a/1/csv/patients.csv", "Id,ZIP,LAT\np1,02134,41.5\n")
    write(f"{root}/b/2/csv/patients.csv", "Id,ZIP,LAT\np2,00501,\n")
    df = read_csv_shards(spark, root, "patients")
    assert dict(df.dtypes) == {"Id": "string", "ZIP": "string", "LAT": "string"}
    assert sorted(r["ZIP"] for r in df.collect()) == ["00501", "02134"]


def test_csv_shards_with_other_headers(spark, tmp_path):
    root = str(tmp_path)
    write(f"{root}/a/1/csv/patients.csv", "Id,CITY,STATE\np1,Kellham,MA\n")
    write(f"{root}/b [2]/1/csv/patients.csv", 'STATE,Id,CITY,NOTE\nMA,p2," Fall ""Brook"", N","x\\"\n')
    write(f"{root}/c/1/csv/patients.csv", "")
    rows = {r["Id"]: (r["CITY"], r["STATE"], r["NOTE"]) for r in read_csv_shards(spark, root, "patients").collect()}
    assert rows == {"p1": ("Kellham", "MA", None), "p2": (' Fall "Brook", N', "MA", "x\\")}
    for read, name in ((read_csv_shards, "conditions"), (read_csv_tree, "conditions.csv")):
        with pytest.raises(FileNotFoundError):
            read(spark, root, name)


def test_csv_tree(spark, tmp_path):
    root = str(tmp_path)
    write(f"{root}/deep/x/conditions.csv", "PATIENT,DESCRIPTION,DATE\np1,Asthma,2020-01-01\n")
    df = read_csv_tree(spark, root, "conditions.csv")
    assert df.count() == 1 and pick_column(df, "START", "DATE") == "DATE"
    write(f"{root}/conditions.csv", "PATIENT,DESCRIPTION,START\np1,Asthma,2020-01-01\np2,COPD,2020-01-02\n")
    assert read_csv_tree(spark, root, "conditions.csv").count() == 2
    with pytest.raises(MissingColumnError):
        pick_column(df, "START")


def test_conform_and_reload(spark, tmp_path):
    src = spark.createDataFrame([("p1", "7", "x")], "PATIENT_ID string, Age string, extra string")
    out = conform_by_name(src, T.StructType([T.StructField("patient_id", T.StringType()),
                                             T.StructField("age", T.IntegerType()),
                                             T.StructField("city", T.StringType())]))
    assert out.collect()[0].asDict() == {"patient_id": "p1", "age": 7, "city": None}
    snap, dest = str(tmp_path / "snap"), str(tmp_path / "dest")
    feats = spark.createDataFrame([("p1",), ("p1",)], "patient_id string")
    feats.write.parquet(snap)
    reload_table(spark, snap, dest, schemas.FEATURES)
    assert reload_table(spark, snap, dest, schemas.FEATURES).count() == 2


def test_baseline_takes_legacy_patients_in_named_columns(spark, tmp_path):
    row = ["0a1b2c3d-0000-4000-8000-000000000001", "1960-01-01", *[""] * 10, "white", "irish", "F", "Kellham", "1 Main St Kellham MA 02490 US"]
    spark.createDataFrame([row], ", ".join(f"{name} string" for name in LEGACY_FIELDS)).write.parquet(f"{tmp_path}/patients.parquet")
    person = baseline_people(Tables(spark, str(tmp_path))).first()
    assert (person["patient_id"], person["state"], person["zip"]) == (row[0], "MA", "02490")


def test_exports_need_a_known_patient_layout(spark, tmp_path):
    write(f"{tmp_path}/a/1/csv/patients.csv", "Id,STATE\np1,MA\n")
    write(f"{tmp_path}/a/1/csv/encounters.csv", "PATIENT,START\np1,2026-01-01\n")
    with pytest.raises(MissingColumnError):
        ExportTables(spark, str(tmp_path)).validated_patients()


@pytest.mark.parametrize("table, column", [("conditions", "DESCRIPTION"), ("encounters", "REASONDESCRIPTION"), ("medications", "START"),
                                           ("encounters", "PATIENT"), ("patients", "STATE"), ("patients", "BIRTHDATE")])
@pytest.mark.parametrize("csv", [False, True])
def test_a_missing_column_stops_the_feature_build(spark, data_dir, tmp_path, table, column, csv):
    """One export file without the column is enough."""
    for name in ("patients", "towns", "conditions", "encounters", "medications"):
        whole = Tables(spark, os.path.join(data_dir, "sf0.001")).raw(name).limit(5)
        faulty = whole.drop(column) if name == table else whole
        if csv:
            whole.write.option("header", True).csv(f"{tmp_path}/a/1/csv/{name}.csv")
            faulty.write.option("header", True).csv(f"{tmp_path}/b/1/csv/{name}.csv")
        else:
            faulty.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnError):
        run_feature_build((ExportTables if csv else Tables)(spark, str(tmp_path)), f"{tmp_path}/out")
