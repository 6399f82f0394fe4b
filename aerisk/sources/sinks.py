"""Snapshot, manifest and append sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerisk.sources.tables import conform_by_name

#: A task may write to 40 folders at once and sorts the rows of any further ones. A dictionary of 16 MB holds some 400,000 ids;
#: it is kept if it saves space on the first page, so that page has to be long enough for ids to come again.
DATED_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": "40", "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(16 << 20), "parquet.page.row.count.limit": "200000",
}


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def cohort_path(feature_path: str) -> str:
    """Where the cohort snapshot of a feature table lives."""
    return feature_path.rstrip("/") + "_cohort"


def groups_path(feature_path: str) -> str:
    """Where the cohort's score groups of a feature table live: what the scoring stream joins to events."""
    return feature_path.rstrip("/") + "_groups"


def members_path(feature_path: str) -> str:
    """Where the patients of all score groups live, those of earlier cohorts included."""
    return feature_path.rstrip("/") + "_members"


def write_single_csv(df: DataFrame, path: str, order: list) -> None:
    """One CSV file with a header, sorted by ``order``.

    A single file means a single writing task, so this is only for small,
    already aggregated outputs such as the per-location manifest.
    """
    (
        df.coalesce(1).sortWithinPartitions(*order).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)  # the writer trims by default; values are kept as they are
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def reload_table(spark: SparkSession, src: str, dest: str, schema: T.StructType) -> DataFrame:
    """Empty ``dest`` and load every file of ``src`` into it, columns mapped by name.

    The source is read in full each time, so a rebuilt snapshot replaces the
    old one instead of being appended to it.
    """
    conform_by_name(spark.read.parquet(src), schema).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


@contextmanager
def large_dated_writes(spark: SparkSession) -> Iterator[None]:
    """Settings for streams that start and end in this block and write many rows by date.

    By default a task first sorts all its rows by folder, which spills large
    tables to disk; here it keeps a file open for each folder instead. Larger
    dictionaries let a file store the id of each patient once, not in every row.
    """
    before = {name: spark.conf.get(name, None) for name in DATED_WRITES}
    for name, value in DATED_WRITES.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
