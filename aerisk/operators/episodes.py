"""Runs of high risk scores per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerisk.rules import FinalWeights


def high_risk_episodes(scores: DataFrame, high_at: float = FinalWeights().high_at) -> DataFrame:
    """One row per longest run of high readings that no lower reading of the patient interrupts.

    A reading is a distinct event time with its highest score, so records that
    arrive twice or late change nothing. ``ended_at`` is the time of the next
    reading, NULL while the patient still is at high risk. Rows without an
    event time are left out.
    """
    readings = scores.where("event_time is not null").groupBy("patient_id", "event_time").agg(
        F.max("final_risk_score").alias("score"))
    in_order = Window.partitionBy("patient_id").orderBy("event_time")
    high = F.col("score") >= high_at
    runs = readings.withColumns({
        "next": F.lead("event_time").over(in_order),
        "run": F.count_if(~high).over(in_order),  # lower readings so far: equal within a run
    })
    return runs.where(high).groupBy("patient_id", "run").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_high_at"),
        F.max_by("next", "event_time").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("score").alias("peak_score"),
    ).drop("run")
