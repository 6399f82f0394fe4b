"""Whole plans over the sample tables: they run, keep their invariants and ignore partitioning."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from aerisk.plans import  features, patients, producer, reports
from aerisk.plans.context import Tables


def folder(data_dir, name):
    path = os.path.join(data_dir, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def test_invariants(spark, data_dir):
    t = Tables(spark, folder(data_dir, "sf0.01"))
    feats, cohort, current = t.features(), t.cohort(), t.current()
    assert cohort.exceptAll(feats).count() == 0
    assert current.groupBy("patient_id").count().filter("count > 1").count() == 0
    assert set(r["patient_id"] for r in current.collect()) <= set(r["patient_id"] for r in cohort.collect())
    scores = t.scores()
    bounds = scores.agg(F.min("final_risk_score"), F.max("final_risk_score"), F.min("weather_risk_score"),
                        F.max("weather_risk_score")).first()
    assert 0 <= bounds[0] and bounds[1] <= 63 and 0 <= bounds[2] and bounds[3] <= 15
    transitions = reports.risk_transitions(spark, t.root)
    assert transitions.agg(F.sum("patient_count")).first()[0] == current.count()
    dist = {r["final_risk_level"]: r["patients"] for r in reports.risk_distribution(spark, t.root).collect()}
    assert dist["total"] == dist["high"] + dist["medium"] + dist["low"] == current.count()
    assert feats.agg(F.max("ehr_risk_score")).first()[0] <= 25


def test_salted_join_matches_broadcast(spark, data_dir):
    from aerisk.operators.scoring import score_events

    t = Tables(spark, folder(data_dir, "sf0.01"))
    a = score_events(t.events(), t.cohort(), cohort_rows=t.patient_rows)
    b = score_events(t.events(), t.cohort(), cohort_rows=None, bucket_rows=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_publish_keeps_location_order(spark, data_dir, tmp_path):
    from aerisk.operators.events import encode_events
    from aerisk.streaming.publish import publish_events

    ev = producer.normalize_observations(spark, folder(data_dir, "sf0.01"))
    enc = encode_events(ev)
    path = str(tmp_path / "topic")
    publish_events(enc, path=path, partitions=3)
    back = spark.read.parquet(path)
    assert back.count() == ev.count()
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.filter("p > 1").count() == 0
    dry = publish_events(enc, dry_run=True)
    assert dry.count() == ev.count()
