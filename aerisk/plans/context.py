"""Shared derivations over one folder of raw tables.

The report clock is an argument: the data are historical, so reports are
evaluated at a fixed ``now`` (the end of the covered month) unless a caller
passes another. Nothing here reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.functions.dates import date_literal, hour_bucket, ts_literal
from aerisk.operators import alerts as alert_ops
from aerisk.operators import baseline as baseline_ops
from aerisk.operators import current as current_ops
from aerisk.operators import features as feature_ops
from aerisk.operators import locations as location_ops
from aerisk.operators import patients as patient_ops
from aerisk.operators.events import decode_events
from aerisk.operators.reports import trailing_window
from aerisk.operators.scoring import BROADCAST_ROWS, class_cohort, readings_with_patients, score_events, with_score_class
from aerisk.session import scratch_dir
from aerisk.sources.sinks import write_snapshot
from aerisk.sources.tables import read_table, require_columns

DEFAULT_NOW = dt.datetime(2026, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_TODAY = dt.date(2026, 3, 31)
LOOKBACK_DAYS = 90


class Tables:
    """Lazy access to the raw tables and the derived frames most reports share."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None,
                 now: dt.datetime = DEFAULT_NOW, days: int = LOOKBACK_DAYS, patients: str = "patients"):
        self.spark = spark
        self.root = root
        self._as_of = as_of
        self.now = now
        self.days = days
        self.patients = patients

    @classmethod
    def over(cls, spark: SparkSession, root: str | Tables) -> Tables:
        """What a report reads: the tables of a folder at the default clock, or tables with settings of their own."""
        return root if isinstance(root, Tables) else cls(spark, root)

    def raw(self, name: str) -> DataFrame:
        return self._memo(("raw", name), lambda: read_table(self.spark, self.root, name))

    def layouts(self, name: str) -> list[DataFrame]:
        """The table as it came, one frame for each set of columns."""
        return [self.raw(name)]

    def check_columns(self) -> None:
        """Fail if a table, or any of its files, lacks a column that the feature build reads."""
        for name, columns in feature_ops.REQUIRED_COLUMNS.items():
            for layout in self.layouts(name):
                require_columns(layout, columns, name)
        for layout in self.layouts(self.patients):
            patient_ops.check_layout(layout)

    def baseline_people(self, today: Column) -> DataFrame:
        """Input rows of the baseline from whichever patient layout the table has."""
        raw = self.raw(self.patients)
        if baseline_ops.detect_layout(raw) == "modern":
            return baseline_ops.modern_baseline_patients(raw, today)
        return baseline_ops.legacy_baseline_patients(patient_ops.read_legacy_patients(patient_ops.legacy_lines(raw)), today)

    @cached_property
    def as_of(self) -> dt.date | None:
        """The given reference date, else the latest encounter date (one scalar to the driver)."""
        if self._as_of is not None:
            return self._as_of
        row = feature_ops.reference_date(self.raw("encounters")).first()
        return row["as_of"] if row else None

    @property
    def as_of_col(self) -> Column:
        return date_literal(self.as_of) if self.as_of is not None else F.lit(None).cast("date")

    @cached_property
    def patient_rows(self) -> int:
        """Rows of the patient export: an upper bound of any cohort built from it (a footer-only count)."""
        return self.raw(self.patients).count()

    @cached_property
    def town_rows(self) -> int:
        return self.raw("towns").count()

    def _memo(self, key, build):
        """Build each shared frame once per instance, so one plan reuses the same subtree."""
        cache = self.__dict__.setdefault("_frames", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def validated_patients(self) -> DataFrame:
        return self._memo("validated", lambda: patient_ops.validated_patients(
            self.raw(self.patients), self.raw("towns"), self.as_of_col, towns_rows=self.town_rows))

    def features(self) -> DataFrame:
        return self._memo("features", lambda: feature_ops.patient_features(
            self.validated_patients(), self.raw("conditions"), self.raw("encounters"), self.raw("medications"),
            self.as_of_col, self.days,
        ))

    def cohort(self) -> DataFrame:
        return self._memo("cohort", lambda: feature_ops.respiratory_cohort(self.features()))

    def events(self) -> DataFrame:
        return self._memo("events", lambda: decode_events(self.raw("env_records")))

    def scores(self) -> DataFrame:
        return self._memo("scores", lambda: self.scored(self.events()))

    def readings(self) -> DataFrame:
        """What counts and means over all score rows need: readings and how many patients each reaches."""
        return self._memo("readings", lambda: readings_with_patients(self.events(), self.cohort()))

    def rows_per_patient(self) -> DataFrame:
        """(patient_id, score_rows): the events at the patient's location, counted without joining each to them."""
        events = self.events().groupBy("location_id").agg(F.count("*").alias("n"))
        return self.cohort().join(events, "location_id").groupBy("patient_id").agg(F.sum("n").alias("score_rows"))

    def scored(self, events: DataFrame) -> DataFrame:
        return score_events(events, self._scoring_cohort(), cohort_rows=self.patient_rows)

    def _scoring_cohort(self) -> DataFrame:
        """The cohort, written once if it is too large to broadcast, as the join then reads it several times."""
        if self.patient_rows <= BROADCAST_ROWS:
            return self.cohort()

        def stored() -> DataFrame:
            path = scratch_dir(self.spark, "cohort") + "/cohort"
            write_snapshot(self.cohort(), path)
            return self.spark.read.parquet(path)

        return self._memo("scoring_cohort", stored)

    def current(self) -> DataFrame:
        return self._memo("current", lambda: current_ops.current_scores(
            self.scored(current_ops.latest_events(self.events()))))

    def scores_as_of(self, hours: float) -> DataFrame:
        cutoff = self.now - dt.timedelta(hours=hours)
        before = self.events().where(F.col("event_time") < ts_literal(cutoff))
        return self._memo(("as_of", hours), lambda: current_ops.current_scores(
            self.scored(current_ops.latest_events(before))))

    def classes(self) -> DataFrame:
        """The cohort by score class, written once, as reports read it to score the classes and again to name their patients."""
        def stored() -> DataFrame:
            path = scratch_dir(self.spark, "classes") + "/classes"
            write_snapshot(with_score_class(self.cohort()), path)
            return self.spark.read.parquet(path)

        return self._memo("classes", stored)

    def class_scores(self, events: DataFrame) -> DataFrame:
        """Scores of the classes instead of the patients."""
        return score_events(events, class_cohort(self.classes()), cohort_rows=self.patient_rows)

    def last_scores_of_hours(self) -> DataFrame:
        """Scores of each location's last events in every hour of the last 24, by class, with the number of its ``people``."""
        recent = trailing_window(self.events(), self.now, 24)
        people = self.classes().groupBy(F.col("score_class").alias("patient_id")).agg(F.count_distinct("patient_id").alias("people"))
        return self.class_scores(current_ops.latest_events(recent, hour_bucket(F.col("event_time")))).join(people, "patient_id")

    def by_patient(self, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``report`` finds in each patient's scores, worked out once for all patients of a class."""
        found = report(self.class_scores(self.events()))
        members = self.classes().select(F.col("score_class").alias("_class"), "patient_id").distinct()
        return members.join(found.withColumnRenamed("patient_id", "_class"), "_class").drop("_class")

    def newest_scores(self, events: int) -> DataFrame:
        """Scores of the newest ``events`` that reach anyone, ties included; each gives one row at least."""
        return self.scored(current_ops.newest_events(self.readings().select(*self.events().columns), events))

    def current_patients(self) -> DataFrame:
        return self._memo("current_patients", lambda: current_ops.current_patients(self.current(), self.features()))

    def dim_location(self) -> DataFrame:
        return self._memo("dim", lambda: location_ops.dim_location(self.features()))

    def location_risk(self) -> DataFrame:
        return self._memo("location_risk", lambda: location_ops.location_risk(self.current(), self.dim_location()))

    def new_alerts(self) -> DataFrame:
        return self._memo("new_alerts", lambda: alert_ops.new_alerts(
            self.current(), self.features(), self.raw("alert_log"), self.now))

    def alerts_after(self) -> DataFrame:
        """The alert log after this cycle's alerts are appended."""
        return self._memo("alerts_after", lambda: alert_ops.append_alerts(self.raw("alert_log"), self.new_alerts()))
