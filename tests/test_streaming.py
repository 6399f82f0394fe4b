"""Streaming jobs through files: stream equals batch, restarts and reloads add nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.operators.events import decode_events
from aerisk.operators.scoring import spread_events
from aerisk.sources.sinks import DATED_WRITES
from aerisk.streaming.loader import load_new_files

T0 = dt.datetime(2026, 3, 30, 12, 0)


def land(spark, folder, name, events):
    """Write broker-shaped records (made up for the test) as one Parquet file."""
    rows = []
    for i, (loc, when, pm25) in enumerate(events):
        body = {"event_id": f"{loc}-{i}", "event_time": when, "location_id": loc, "pm25": pm25, "aqi": 60}
        rows.append((loc.encode(), json.dumps(body).encode(), "environment_raw", 0, i, T0, 0))
    df = spark.createDataFrame(rows, schemas.RECORD).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/staging_{name}")
    part = [p for p in (spark._jvm.java.io.File(f"{folder}/staging_{name}").list()) if p.endswith(".parquet")][0]
    import shutil

    shutil.copy(f"{folder}/staging_{name}/{part}", f"{folder}/records/{name}.parquet")


def test_a_task_writes_few_dates(spark):
    """Tasks and dates add up to the number of files; the events of one date still spread over all tasks."""
    hours = spark.range(0, 24 * 30).selectExpr(
        "concat('e', id) as event_id", "timestamp'2026-03-01' + make_interval(0, 0, 0, 0, cast(id as int)) as event_time",
        "timestamp'2026-03-31' as kafka_timestamp", "concat('town', id % 7) as location_id")
    written = spread_events(hours, 8, by_date=True).selectExpr("spark_partition_id() as task", "date(event_time) as day").distinct()
    assert 30 <= written.count() <= 30 + 8
    one_date = spread_events(hours.selectExpr("event_id", "timestamp'2026-03-01' as event_time", "kafka_timestamp", "location_id"), 8, by_date=True)
    sizes = [r["count"] for r in one_date.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 3 * 720 / 8
    towns = spread_events(hours.withColumn("event_time", F.lit("2026-03-01").cast("timestamp")), 8, by_date=True)
    assert max(r["n"] for r in towns.groupBy(F.spark_partition_id()).agg(F.count_distinct("location_id").alias("n")).collect()) <= 3


def test_a_loaded_file_stores_each_patient_id_once(spark, tmp_path):
    """30,000 made-up ids in 20 rows each take little more than a number a row, and the session keeps its settings."""
    rows = spark.range(0, 600_000, 1, 1).selectExpr("sha2(cast(id % 30000 as string), 256) as patient_id", "date'2026-03-01' as event_date")
    rows.write.parquet(f"{tmp_path}/scores")
    before = {name: spark.conf.get(name, None) for name in DATED_WRITES}
    loaded = load_new_files(spark, f"{tmp_path}/scores", f"{tmp_path}/loaded", f"{tmp_path}/checkpoint", rows.schema, rows.schema, ["event_date"])
    assert loaded.count() == 600_000 and loaded.distinct().count() == 30_000
    assert sum(f.stat().st_size for f in (tmp_path / "loaded").rglob("*.parquet")) < 6_000_000
    assert {name: spark.conf.get(name, None) for name in DATED_WRITES} == before
