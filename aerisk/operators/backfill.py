"""The alerts that the scheduled cycles of a past period should have raised, found without running each cycle.

A cycle sees the records received by then. What matters is when a patient's
current score changes, so only records that replace a location's newest one
are scored, and the cycles between two changes are settled together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerisk.functions.dates import ts_literal
from aerisk.operators.alerts import as_alert_log
from aerisk.operators.current import ORDER_KEYS, latest_events, latest_per


@dataclass(frozen=True)
class Schedule:
    """Cycles at ``start``, ``start + step`` and so on up to ``end``; a patient is alerted again after the cooldown."""

    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta = dt.timedelta(minutes=10)
    cooldown: dt.timedelta = dt.timedelta(hours=24)

    @property
    def last(self) -> int:
        """The number of the last cycle; the first one is 0."""
        return (self.end - self.start) // self.step

    @property
    def pause(self) -> int:
        """Cycles from an alert to the first one that is outside the cooldown."""
        return self.cooldown // self.step + 1

    def cycles_after_start(self, instant: Column) -> Column:
        """The time from the start to ``instant``, in cycles."""
        return (F.unix_micros(instant) - F.unix_micros(ts_literal(self.start))) / (self.step // dt.timedelta(microseconds=1))

    def first_seen(self, received: Column) -> Column:
        """The first cycle that sees a record."""
        return F.greatest(F.lit(0), F.ceil(self.cycles_after_start(received))).cast("long")


def _replacing(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Rows that come before all rows of earlier cycles in ``order``; a key has few rows for each cycle."""
    place = F.struct(*order)
    earlier = Window.partitionBy(key).orderBy("cycle").rangeBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_before", F.max(place).over(earlier)).where(F.col("_before").isNull() | (place > F.col("_before"))).drop("_before")


def replacing_events(events: DataFrame, schedule: Schedule) -> DataFrame:
    """Events that were their location's newest one in some cycle, ties included."""
    seen = events.withColumn("cycle", schedule.first_seen(F.col("kafka_timestamp"))).where(F.col("cycle") <= schedule.last)
    return _replacing(latest_events(seen, F.col("cycle")), "location_id", ORDER_KEYS[:3]).drop("cycle")


def backfill_alerts(scores: DataFrame, members: DataFrame, features: DataFrame, alert_log: DataFrame, schedule: Schedule) -> DataFrame:
    """All alerts of the schedule's cycles, given the scores of ``replacing_events`` and the log before its start.

    Each cycle alerts patients whose current score is high and who had no
    alert within the cooldown. Scores are those of classes of patients who
    always score alike, and ``members`` names the patients of each. Members who
    are free to be alerted from the same cycle on get the same alerts, so these
    are found once and then given to every one of them. Repeated feature rows
    give repeated alerts, as in a single cycle.
    """
    known = scores.withColumnRenamed("patient_id", "score_class").withColumn("cycle", schedule.first_seen(F.col("kafka_timestamp")))
    current = _replacing(latest_per(known.repartition("score_class"), ["score_class", "cycle"]), "score_class", ORDER_KEYS)
    following = F.lead("cycle").over(Window.partitionBy("score_class").orderBy("cycle"))
    current = current.withColumn("until", F.coalesce(following - 1, F.lit(schedule.last).cast("long")))
    row = ("cycle", "until", "event_time", "location_id", "final_risk_score", "weather_risk_score", "aqi", "pm25", "ozone")
    high = current.where("final_risk_level = 'high'").groupBy("score_class").agg(F.array_sort(F.collect_list(F.struct(*row))).alias("high"))

    alerted = alert_log.where(F.col("alert_time") < ts_literal(schedule.start)).groupBy("patient_id").agg(F.max("alert_time").alias("latest"))
    free = F.floor(schedule.cycles_after_start(F.col("latest") + schedule.cooldown)) + 1
    people = members.select("score_class", "patient_id").distinct().join(alerted, "patient_id", "left")
    people = people.select("score_class", "patient_id", F.greatest(F.lit(0), free).cast("long").alias("free"))
    high = high.join(people.select("score_class", "free").distinct(), "score_class")

    def alert(cycles: Column, span: Column) -> Column:
        next_free = F.coalesce(F.get(cycles, F.size(cycles) - 1) + schedule.pause, F.col("free"))
        first = F.greatest(span["cycle"], next_free)
        return F.when(first <= span["until"], F.concat(cycles, F.sequence(first, span["until"], F.lit(schedule.pause).cast("long")))).otherwise(cycles)

    alerts = high.withColumn("alerts", F.aggregate("high", F.array().cast("array<bigint>"), alert))
    alerts = alerts.select("score_class", "free", "alerts", F.inline("high")).select(
        "*", F.explode(F.filter("alerts", lambda cycle: cycle.between(F.col("cycle"), F.col("until")))).alias("at"))
    alerts = alerts.withColumn("alert_time", ts_literal(schedule.start) + F.col("at") * F.lit(schedule.step))
    people = people.join(features.select("patient_id", "ehr_risk_score", "age", "has_asthma", "has_copd", "uses_oxygen"), "patient_id")
    return as_alert_log(people.join(alerts, ["score_class", "free"]))
