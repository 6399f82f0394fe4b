"""Table access, working tables in shared storage, and column bookkeeping of the text jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.llm.words import BitTable

_SHIPPED: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow``, with this package sent to the executors once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="aerisk-"), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(context.applicationId)
    return df.mapInArrow(function, schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, dots and all."""
    return df["`" + name.replace("`", "``") + "`"]


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less the columns called like one of ``names`` in any case, so that new ones can take their place."""
    taken = {n.lower() for n in names}
    return df.select(*[column(df, c) for c in df.columns if c.lower() not in taken])


def bit_table(hashes: DataFrame, name: str, bits: int = 26) -> BitTable:
    """The hashes of a column as a table of 2^``bits`` bits; what reaches the driver is no larger, however many they are."""
    place = F.col(name).bitwiseAND((1 << bits) - 1)
    words = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({name} & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return BitTable(table)


class Workspace:
    """Working tables of one run, in a folder of its own below ``spark.checkpoint.dir``.

    A written table cuts the lineage and outlives lost executors. The setting
    must name storage that all executors share; only a local session may go
    without it and then gets a temporary folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="aerisk-")
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}
        self._count = 0

    def path(self, name: str) -> str:
        """A new path of this run."""
        self._count += 1
        self._made[name] = f"{self.folder}/{self._count}-{name}"
        return self._made[name]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run has written and no longer reads."""
        context = self.spark.sparkContext
        for name in names:
            if name in self._made:
                path = context._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
