"""Incremental loading of committed files into warehouse tables.

A file-source stream over the producer's table reads only files its sink
committed (the source honours ``_spark_metadata``) and remembers what it has
read in its own checkpoint, so each file is loaded once and a rerun with no
new files adds nothing. The target is itself a file-sink table, which makes
the append exactly-once under retries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerisk.sources.latest_table import LatestTable
from aerisk.sources.sinks import large_dated_writes
from aerisk.sources.tables import conform_by_name


def load_new_files(spark: SparkSession, src: str, dest: str, checkpoint: str, source_schema: T.StructType,
                   target_schema: T.StructType, partition_by: list[str] | None = None,
                   path_glob: str | None = None) -> DataFrame:
    """Append to ``dest`` every committed file of ``src`` not loaded before; return ``dest``."""
    reader = spark.readStream.schema(source_schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    stream = conform_by_name(reader.parquet(src), target_schema)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with large_dated_writes(spark):
        writer.trigger(availableNow=True).start(dest).awaitTermination()
    return spark.read.schema(target_schema).parquet(dest)


def merge_new_files(src: str, table: LatestTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Merge every committed file of ``src`` not merged before into ``table``; return the table.

    Each batch of files is one merge under the batch's number, so a batch that
    is run again after a failure changes nothing. ``checkpoint`` belongs to the table.
    ``prepare`` turns the rows of a batch into those to merge.
    """
    stream = table.spark.readStream.schema(table.schema).parquet(src).writeStream
    merge = stream.foreachBatch(lambda rows, batch: table.merge(prepare(rows), f"batch-{batch}"))
    merge.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return table.read()
