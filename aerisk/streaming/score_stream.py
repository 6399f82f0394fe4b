"""The scoring stream: broker records -> decoded events -> fan-out to the cohort -> Parquet.

The cohort is the static side of a stream-static join, loaded once when the
query starts (a rebuilt cohort needs a restart). The query is stateless, so
late and repeated records are scored like any other; readers pick the latest
row per patient by event time. Offsets and the sink's commit log live in the
checkpoint, so a restart resumes with no lost or repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerisk import schemas
from aerisk.functions.dates import utc_date
from aerisk.operators.events import decode_events
from aerisk.operators.scoring import BROADCAST_ROWS, score_events

TOPIC = "environment_raw"
SCORE_TABLE = T.StructType(schemas.SCORES.fields + [T.StructField("event_date", T.DateType(), True)])

#: Scores as the stream stores them: a row may stand for all ``patients`` of a score group, which it names as ``patient_id``.
GROUP_TABLE = T.StructType([*schemas.SCORES.fields, T.StructField("patients", T.LongType()), T.StructField("event_date", T.DateType())])


def read_event_stream(spark: SparkSession, kafka_options: dict | None = None, path: str | None = None,
                      topic: str = TOPIC, starting_offsets: str = "latest",
                      max_files_per_trigger: int | None = None, file_glob: str | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` on the broker, or read landed broker records from files.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) this is the
    Kafka source. With ``path`` (a folder) it is a file source over Parquet
    files that hold the Kafka source's columns, for replay and offline runs,
    or a pattern for such files and folders. Files are read once however old they are;
    ``file_glob`` picks the record files among others in that folder.
    ``max_offsets_per_trigger`` caps each Kafka micro-batch, which also bounds
    the events the scoring join may broadcast.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("give kafka_options or a path of landed records")
    reader = spark.readStream.schema(schemas.RECORD).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path).filter(F.col("topic") == F.lit(topic))


def stream_scores(records: DataFrame, cohort: DataFrame, cohort_rows: int | None,
                  broadcast_rows: int = BROADCAST_ROWS, max_events_per_batch: int | None = None) -> DataFrame:
    """Stateless decode then fan-out scoring; usable on batch frames too.

    With ``max_events_per_batch`` (the source's per-batch cap) each micro-batch's
    events are broadcast and the cached cohort is probed in place.
    """
    return score_events(decode_events(records), cohort, cohort_rows=cohort_rows, broadcast_rows=broadcast_rows,
                        event_rows=max_events_per_batch, by_date=True)


def with_event_date(scores: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column (UTC date of the event)."""
    return scores.withColumn("event_date", utc_date(F.col("event_time")))


def write_score_stream(scores: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append score rows to a Parquet table partitioned by event date."""
    writer = (
        with_event_date(scores).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy("event_date")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The score table through its root, so only committed files are read."""
    return spark.read.schema(SCORE_TABLE).parquet(path)
