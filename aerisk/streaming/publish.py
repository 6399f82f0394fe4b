"""Publishing encoded events to the environment topic.

Records are keyed by location. Each key is routed to one partition and the
rows of a partition are written in event-time order by a single task, so one
location's events stay ordered for consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC = "environment_raw"


def _ordered(encoded: DataFrame, partitions: int) -> DataFrame:
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    return encoded.withColumn("partition", part).repartition(partitions, "partition").sortWithinPartitions(
        "partition", "key", F.col("event_time").asc_nulls_last()
    )


def publish_events(encoded: DataFrame, topic: str = TOPIC, kafka_options: dict | None = None,
                   path: str | None = None, partitions: int = 3, dry_run: bool = False) -> DataFrame:
    """Write ``(key, value)`` records to ``topic`` and return them.

    ``kafka_options`` selects the Kafka sink (with an explicit partition per
    record); ``path`` writes broker-shaped Parquet records, stamped with the time
    of publishing and partitioned by topic partition, instead. A dry run writes nothing.
    """
    records = encoded.select("key", "value", "event_time")
    if dry_run:
        return records.select("key", "value")
    ordered = _ordered(records, partitions)
    if kafka_options is not None:
        writer = ordered.select("key", "value", "partition", F.lit(topic).alias("topic")).write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    elif path is not None:
        stamped = ordered.select("key", "value", F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"), "partition")
        stamped.write.mode("append").partitionBy(
            "partition"
        ).parquet(path)
    else:
        raise ValueError("give kafka_options, a path, or dry_run=True")
    return records.select("key", "value")
