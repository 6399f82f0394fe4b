"""The stored alert log: by day, and the same after a retry."""

import datetime as dt

from aerisk import schemas
from aerisk.plans.cycle import read_alert_log, seed_alert_log


def test_the_cooldown_reads_the_last_days(spark, tmp_path):
    now, root = dt.datetime(2026, 3, 31, 0, 0), str(tmp_path / "alerts")
    times = [now - dt.timedelta(hours=h) for h in (0, 23, 24, 25, 100, 500)] + [now + dt.timedelta(hours=30)]
    rows = [tuple({"patient_id": f"p{i}", "alert_time": t}.get(f.name) for f in schemas.ALERTS.fields) for i, t in enumerate(times)]
    seed_alert_log(spark, root, spark.createDataFrame(rows, schemas.ALERTS))
    assert read_alert_log(spark, root).count() == 7
    recent = read_alert_log(spark, root, since=now - dt.timedelta(hours=24))
    assert {r.patient_id for r in recent.collect()} == {"p0", "p1", "p2", "p3", "p6"}
    assert len(recent.inputFiles()) == 4
    assert read_alert_log(spark, root, exclude_cycle="seed", since=now).count() == 0
    assert read_alert_log(spark, root, since=now + dt.timedelta(days=9)).count() == 0
    seed_alert_log(spark, root, spark.createDataFrame(rows, schemas.ALERTS))
    assert read_alert_log(spark, root).count() == 7
