"""The scheduled refresh cycle as one batch job.

Steps: load new score files, merge them into the table of current scores,
replace the feature table, rebuild the location dimension, raise alerts against
the log as it stood before the cycle, append them under the cycle's id, build
the digest and count the tables.

Each cycle writes its alerts to ``<alerts>/alert_date=<day>/cycle=<id>``, so that
the cooldown reads the last days only. A retry of the same
cycle computes against the log without its own folder and overwrites that
folder, so it replaces its alerts instead of doubling them; a new cycle at the
same clock sees the first cycle's alerts inside the cooldown and adds none.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk import schemas
from aerisk.functions.dates import utc_date
from aerisk.operators import alerts as alert_ops
from aerisk.operators import locations as location_ops
from aerisk.operators import status as status_ops
from aerisk.plans.context import DEFAULT_NOW, Tables
from aerisk.plans.scoring import Warehouse
from aerisk.sources.sinks import write_snapshot
from aerisk.sources.tables import path_exists

log = logging.getLogger(__name__)

COOLDOWN_HOURS = 24


@dataclass
class CycleResult:
    cycle_id: str
    new_alerts: DataFrame
    digest: list
    row_counts: dict


def seed_alert_log(spark: SparkSession, alerts_root: str, log: DataFrame) -> None:
    """Start the alert table from an existing log, once."""
    if not path_exists(spark, alerts_root):
        dated = alert_ops.as_alert_log(log).withColumns({"alert_date": utc_date(F.col("alert_time")), "cycle": F.lit("seed")})
        dated.repartition("alert_date").write.partitionBy("alert_date", "cycle").parquet(alerts_root)


ALERT_TABLE = T.StructType([*schemas.ALERTS.fields, T.StructField("alert_date", T.DateType()), T.StructField("cycle", T.StringType())])


def _alert_folders(spark: SparkSession, alerts_root: str, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{alerts_root}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def read_alert_log(spark: SparkSession, alerts_root: str, exclude_cycle: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """The alert table, optionally without one cycle's own output, and without the folders of days before ``since``."""
    days = [alerts_root]
    if since is not None:
        # a cycle that is retried after midnight keeps its folder of the day before
        first = f"alert_date={(_utc(since) - dt.timedelta(days=1)).date()}"
        days = [d for d in _alert_folders(spark, alerts_root, "alert_date=*") if d.rsplit("/", 1)[1] >= first]
    df = spark.read.schema(ALERT_TABLE).option("basePath", alerts_root).parquet(*days) if days else spark.createDataFrame([], ALERT_TABLE)
    if exclude_cycle is not None:
        df = df.filter(F.col("cycle") != F.lit(exclude_cycle))
    return alert_ops.as_alert_log(df)


def _utc(time: dt.datetime) -> dt.datetime:
    return time.astimezone(dt.timezone.utc) if time.tzinfo else time


def refresh_cycle_run(wh: Warehouse, now: dt.datetime = DEFAULT_NOW, cycle_id: str | None = None) -> CycleResult:
    """Run one cycle over the warehouse folders of ``wh``."""
    spark = wh.spark
    cycle_id = cycle_id or uuid.uuid4().hex
    wh.load_scores()
    features = wh.reload_features()
    write_snapshot(location_ops.dim_location(features), wh.wh_dim)
    before = read_alert_log(spark, wh.wh_alerts, exclude_cycle=cycle_id, since=now - dt.timedelta(hours=COOLDOWN_HOURS))
    fresh = alert_ops.new_alerts(wh.merge_current(), features, before, now, COOLDOWN_HOURS)
    earlier = _alert_folders(spark, wh.wh_alerts, f"alert_date=*/cycle={cycle_id}")
    target = earlier[0] if earlier else f"{wh.wh_alerts}/alert_date={_utc(now).date()}/cycle={cycle_id}"
    fresh.write.mode("overwrite").parquet(target)
    written = alert_ops.as_alert_log(spark.read.schema(schemas.ALERTS).parquet(target))
    log_after = read_alert_log(spark, wh.wh_alerts)
    digest = [r.asDict() for r in alert_ops.alert_digest(log_after, now).collect()] if not written.isEmpty() else []
    counts = {r["table_name"]: r["total_rows"] for r in status_ops.table_row_counts(wh.readings(), features, log_after).collect()}
    for message in digest:
        log.info("alert digest: %s\n%s", message["subject"], message["body"])
    log.info("cycle %s table rows: %s", cycle_id, counts)
    return CycleResult(cycle_id, written, digest, counts)


def refresh_cycle(spark: SparkSession, root: str | Tables, now: dt.datetime | None = None) -> DataFrame:
    """One refresh cycle on a fresh warehouse seeded from the folder's tables; returns its alerts."""
    wh = Warehouse(spark, root, "cycle")
    wh.build_features()
    wh.run_stream()
    seed_alert_log(spark, wh.wh_alerts, wh.tables.raw("alert_log"))
    return refresh_cycle_run(wh, now or wh.tables.now).new_alerts
