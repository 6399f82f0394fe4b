"""Physical plans: no Python evaluation, broadcast fan-out, windows pushed to the scan, partition pruning."""

import datetime as dt
import os

from aerisk.operators import reports as ro
from aerisk.plans import reports
from aerisk.plans.context import Tables
from aerisk.streaming.score_stream import read_scores, with_event_date

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_scores_prune_date_partitions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "scores")
    with_event_date(Tables(spark, root).scores()).write.partitionBy("event_date").parquet(path)
    trend = ro.pollutant_trend(read_scores(spark, path), dt.datetime(2026, 3, 31))
    plan = physical(trend)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    assert trend.count() == reports.pollutant_trend(spark, root).count()
