"""Fan-out scoring: every event joined to every cohort patient at its location.

The output is events x patients per town, so this join decides the cost of
the whole system. Each event is scored once before the join, and only the
five cohort columns the score needs cross the join.

Strategy:
* broadcast: when the cohort is known to be at most ``broadcast_rows`` rows,
  it is shipped to every task and the (growing) event side never shuffles;
* salted shuffle: above that, each location's cohort is split into buckets of
  about ``bucket_rows`` patients and each event is replicated once per bucket
  of its location, so a town holding a large share of the population is
  spread over many tasks instead of one;
* broadcast events: when the caller knows the events are few (a stream
  micro-batch capped by the source's rate limit), the events are shipped to
  every task and the cohort is only scanned where it lies, in evenly sized
  partitions, so neither side shuffles and no town lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerisk import schemas
from aerisk.functions import scoring
from aerisk.functions.dates import utc_date
from aerisk.operators.events import with_weather_scores
from aerisk.operators.joins import checked_broadcast
from aerisk.rules import FinalWeights

BROADCAST_ROWS = 1_000_000
BUCKET_ROWS = 50_000
EVENT_BROADCAST_ROWS = 100_000

EVENT_COLUMNS = (
    "event_id", "event_time", "kafka_timestamp", "location_id", "temperature_c", "pm25", "pm10", "ozone",
    "nitrogen_dioxide", "aqi", "humidity", "wind_speed",
)


def cohort_side(cohort: DataFrame) -> DataFrame:
    """The narrow static side: location, patient, the three inputs of the bonus and, for groups, their ``patients``."""
    return cohort.select(
        "location_id",
        "patient_id",
        F.coalesce(F.col("ehr_risk_score"), F.lit(0)).cast("long").alias("_ehr"),
        F.coalesce(F.col("has_asthma"), F.lit(0)).cast("int").alias("_asthma"),
        scoring.copd_any().cast("int").alias("_copd"),
        *_people(cohort),
    ).filter(F.col("location_id").isNotNull())


def _people(df: DataFrame) -> list[str]:
    return ["patients"] if "patients" in df.columns else []


def _event_side(events: DataFrame) -> DataFrame:
    scored = with_weather_scores(events)
    return scored.select(*EVENT_COLUMNS, "weather_risk_score", "ozone_score", "particulate_score")


def _finish(joined: DataFrame, w: FinalWeights) -> DataFrame:
    final = scoring.final_risk_score("_ehr", "weather_risk_score", "ozone_score", "particulate_score",
                                     "_asthma", "_copd", w)
    return joined.withColumn("final_risk_score", final).withColumn(
        "final_risk_level", scoring.level("final_risk_score", w.high_at, w.medium_at)
    ).select(*schemas.SCORES.fieldNames(), *_people(joined))


def spread_events(events: DataFrame, partitions: int | None = None, by_date: bool = False) -> DataFrame:
    """Hash-spread events over ``partitions`` tasks (default: the session's shuffle partitions).

    Events arrive in few partitions (a broker topic may have three), but
    each one multiplies into as many rows as its town has patients, so the
    fan-out should not inherit the source's parallelism. The shuffle moves only
    event rows; hashing on the event's identity keeps it deterministic on retry.

    With ``by_date`` a task gets events of one date or of a few in a row, for
    tables that are written by date: tasks and dates then add up to the number
    of files instead of multiplying. Events of one date still spread evenly,
    town by town, so that a file names few patients, and each of them often:
    such columns take a fraction of the space.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    identity = ["event_id", "kafka_timestamp", "location_id"]
    if by_date:
        return events.repartitionByRange(n, utc_date(F.col("event_time")), "location_id", F.xxhash64(*identity))
    return events.repartition(n, *identity)


def score_events(
    events: DataFrame,
    cohort: DataFrame,
    cohort_rows: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    bucket_rows: int = BUCKET_ROWS,
    w: FinalWeights = FinalWeights(),
    partitions: int | None = None,
    event_rows: int | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Score rows: one per (decoded event, cohort row) with equal ``location_id``.

    ``cohort_rows`` is a known upper bound of the cohort's size (for instance
    the row count of its snapshot, or of the patient table it came from);
    ``event_rows`` a known upper bound of the events (a micro-batch's rate
    limit). Events within ``EVENT_BROADCAST_ROWS`` are broadcast; else the
    cohort is broadcast when within ``broadcast_rows``; otherwise the salted
    shuffle join is used. ``by_date`` keeps the events of a date together when
    the cohort is broadcast, see ``spread_events``. Rows for the groups of
    ``score_groups`` keep their number of ``patients``.
    """
    ev = _event_side(events)
    side = cohort_side(cohort)
    if event_rows is not None and event_rows <= EVENT_BROADCAST_ROWS:
        return _finish(F.broadcast(ev).join(side, "location_id"), w)
    if cohort_rows is not None and cohort_rows <= broadcast_rows:
        return _finish(spread_events(ev, partitions, by_date).join(F.broadcast(side), "location_id"), w)
    return _finish(salted_join(ev, side, bucket_rows), w)


def readings_with_patients(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events that reach anyone, with ``patients``, the number of score rows that each gives.

    Counts and means over score rows come from these few rows, without joining
    events to patients.
    """
    people = cohort.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count("*").alias("patients"))
    return events.join(people, "location_id")


def with_score_class(cohort: DataFrame) -> DataFrame:
    """The cohort's (score_class, patient_id) with what a score depends on.

    Patients of a location who agree in that get the same scores and are one
    class, a hundred or so for each location however many live there. A patient
    with several rows is a class alone, since scores of all the rows count.
    """
    side = cohort_side(cohort)
    alone = F.count("*").over(Window.partitionBy("patient_id")) > 1
    shared = F.concat_ws("|", F.lit("class"), "_ehr", "_asthma", "_copd", "location_id")
    name = F.when(alone, F.concat(F.lit("patient|"), F.coalesce("patient_id", F.lit("")))).otherwise(shared)
    return side.select(
        name.alias("score_class"), "patient_id", "location_id", F.col("_ehr").alias("ehr_risk_score"), F.col("_asthma").alias("has_asthma"),
        F.col("_copd").alias("has_copd"), F.lit(0).alias("has_emphysema"), F.lit(0).alias("has_chronic_bronchitis"))


def class_cohort(members: DataFrame) -> DataFrame:
    """One row for each class and location of ``with_score_class``, to be scored in place of its patients.

    The class stands in for the patient.
    """
    return members.select(F.col("score_class").alias("patient_id"), *members.columns[2:]).distinct()


def score_groups(cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(groups, members): patients of a location who agree in all that a score depends on, to be scored and stored as one.

    ``groups`` is a cohort with a row for each group, which stands in for the
    patient, and its number of ``patients``. ``members`` has (score_group,
    patient_id) for each cohort row. A group is named after its members too: a
    rebuilt cohort gives a new name to each group that it changes, and scores
    that are stored under the old one keep their patients.
    """
    alike = ["location_id", "_ehr", "_asthma", "_copd"]
    side = cohort_side(cohort)
    who = [F.sum(F.xxhash64(F.lit(seed), "patient_id").cast("decimal(20,0)")) for seed in (1, 2)]
    found = side.groupBy(*alike).agg(F.count("*").alias("patients"), *[w.alias(f"_who{i}") for i, w in enumerate(who)])
    found = found.withColumn("score_group", F.concat(F.lit("group-"), F.md5(F.concat_ws("|", *found.columns))))
    groups = found.select(
        F.col("score_group").alias("patient_id"), "location_id", F.col("_ehr").alias("ehr_risk_score"), F.col("_asthma").alias("has_asthma"),
        F.col("_copd").alias("has_copd"), F.lit(0).alias("has_emphysema"), F.lit(0).alias("has_chronic_bronchitis"), "patients")
    return groups, side.join(found, alike).select("score_group", "patient_id")


def scores_of_members(scores: DataFrame, members: DataFrame) -> DataFrame:
    """A score row for each patient, from rows of groups; rows that name a patient already stay as they are."""
    named = members.select(F.col("score_group").alias("patient_id"), F.struct(F.col("patient_id").alias("id")).alias("_member"))
    patient = F.when(F.col("_member").isNull(), F.col("patient_id")).otherwise(F.col("_member.id"))
    return scores.join(named, "patient_id", "left").withColumn("patient_id", patient).select(*[c for c in scores.columns if c != "patients"])


def score_rows(df: DataFrame) -> Column:
    """Aggregate: how many score rows ``df`` stands for, which holds score rows or readings with ``patients``."""
    return F.coalesce(F.sum("patients"), F.lit(0)) if "patients" in df.columns else F.count("*")


def salted_join(events: DataFrame, side: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Equi-join on ``location_id`` with hot locations split into patient buckets."""
    buckets = side.groupBy("location_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows))).cast("int").alias("_buckets")
    )
    buckets = checked_broadcast(buckets)  # one row per location, so that no location is shuffled whole
    salted_side = side.join(buckets, "location_id").withColumn(
        "_salt", F.pmod(F.xxhash64("patient_id"), F.col("_buckets")).cast("int")
    )
    salted_events = events.join(buckets, "location_id").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    )
    return salted_events.join(salted_side.drop("_buckets"), ["location_id", "_salt"]).drop("_buckets", "_salt")
