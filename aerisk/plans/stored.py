"""Reports over the tables that the refresh cycle keeps, instead of the raw records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.operators import current as current_ops
from aerisk.operators.reports import trailing_window
from aerisk.plans.context import Tables
from aerisk.plans.cycle import read_alert_log
from aerisk.plans.scoring import Warehouse


class StoredTables(Tables):
    """Stored scores, features, locations and alerts of a warehouse; pass it to any report in place of a folder.

    Scores lie by event date, so a report on the last hours reads only their
    days. Lookup tables such as the towns still come from the raw folder.
    """

    def __init__(self, warehouse: Warehouse, now: dt.datetime):
        super().__init__(warehouse.spark, warehouse.tables.root, now=now)
        self.warehouse = warehouse

    def raw(self, name: str) -> DataFrame:
        return read_alert_log(self.spark, self.warehouse.wh_alerts) if name == "alert_log" else super().raw(name)

    def features(self) -> DataFrame:
        return self.spark.read.schema(schemas.FEATURES).parquet(self.warehouse.wh_features)

    def dim_location(self) -> DataFrame:
        return self.spark.read.parquet(self.warehouse.wh_dim)

    def scores(self) -> DataFrame:
        return self.warehouse.scores()

    def readings(self) -> DataFrame:
        return self.warehouse.readings()

    def rows_per_patient(self) -> DataFrame:
        return self.scores().groupBy("patient_id").agg(F.count("*").alias("score_rows"))

    def current(self) -> DataFrame:
        return current_ops.current_score_table(self.spark, self.warehouse.wh_current).read()

    def scores_as_of(self, hours: float) -> DataFrame:
        return current_ops.scores_as_of(self.scores(), self.now - dt.timedelta(hours=hours))

    def by_patient(self, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return report(self.scores())

    def newest_scores(self, events: int) -> DataFrame:
        return self.scores()

    def last_scores_of_hours(self) -> DataFrame:
        return trailing_window(self.scores(), self.now, 24)

    def alerts_after(self) -> DataFrame:
        """The alert log, to which each cycle has added its alerts."""
        return self.raw("alert_log")
