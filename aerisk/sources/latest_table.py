"""A table with the newest row of each key, kept up to date by merging new rows into it.

Rows lie in buckets by a hash of their key. A merge reads the new rows and the
buckets that they belong to, writes these buckets anew into a folder of its
own, and then commits a small version file that names the folder of every
bucket. So the work of a merge follows its rows and not the history, readers
see a merge whole or not at all, and one that broke off leaves the table as it
was. Merges have ids: one that is repeated changes nothing.

One writer at a time. Folders of earlier versions stay; ``superseded`` lists
those that no bucket needs any more.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerisk.sources.tables import conform_by_name

BUCKETS = 16


class LatestTable:
    """The first row of each ``key`` by ``order`` descending, NULLs last; a NULL key is a key like any other.

    Choose ``buckets`` so that a bucket fits a task; it is fixed by the first merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: tuple[str, ...], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.packed = [*order, *(f.name for f in schema.fields if f.name not in order and f.name != key)]
        row = T.StructType([schema[name] for name in self.packed])
        flags = [T.StructField("before", row), T.StructField("changed", T.BooleanType()), T.StructField("merge", T.StringType())]
        self._stored = T.StructType([schema[key], T.StructField("row", row), *flags])

    def _path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """The committed merges, oldest first, as <number>~<id>~<attempt>; also the names of their folders."""
        files, folder = self._files(), self._path("versions")
        return sorted(s.getPath().getName() for s in files.listStatus(folder) if "~" in s.getPath().getName()) if files.exists(folder) else []

    def _state(self, version: str) -> dict:
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(self._files().open(self._path("versions", version)), "UTF-8"))
        try:
            return json.loads(reader.readLine())
        finally:
            reader.close()

    def _commit(self, version: str, state: dict) -> None:
        """The version file appears whole under its name, or not at all."""
        files, draft = self._files(), self._path("drafts", version)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        files.mkdirs(self._path("versions"))
        if not files.rename(draft, self._path("versions", version)):
            raise OSError(f"could not commit {version} of {self.path}")

    def _read(self, folders: list[str], spark: SparkSession | None = None) -> DataFrame:
        spark = spark or self.spark
        return spark.read.schema(self._stored).option("recursiveFileLookup", True).parquet(*folders) if folders else spark.createDataFrame([], self._stored)

    def _rows(self, stored: DataFrame) -> DataFrame:
        return stored.select(self.key, "row.*").select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The newest row of each key, as of the last merge."""
        versions = self.versions()
        places = self._state(versions[-1])["places"] if versions else {}
        return self._rows(self._read([f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in places.items()]))

    def changes(self) -> DataFrame:
        """(merge, key, row, before) of every key that a merge added or changed; ``before`` is NULL for a new one."""
        folders = [f"{self.path}/data/{v}" for v in self.versions() if self._state(v)["written"]]
        return self._read(folders).where("changed").select("merge", self.key, "row", "before")

    def superseded(self) -> list[str]:
        """Bucket folders that earlier merges wrote and the table no longer needs."""
        versions = self.versions()
        places = self._state(versions[-1])["places"] if versions else {}
        return [f"{self.path}/data/{v}/bucket={b}" for v in versions for b in self._state(v)["written"] if places[str(b)] != v]

    def merge(self, rows: DataFrame, merge_id: str) -> None:
        """Take over each row that is newer than the kept one of its key."""
        versions, name = self.versions(), quote(merge_id, safe="").replace("~", "%7E")
        if any(v.split("~")[1] == name for v in versions):
            return
        state = self._state(versions[-1]) if versions else {"places": {}, "buckets": self.buckets}
        version = f"{len(versions) + 1:010d}~{name}~{uuid.uuid4().hex[:8]}"
        packed = F.struct(*self.packed)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(state["buckets"])).cast("int").alias("bucket")
        fresh = conform_by_name(rows, self.schema).groupBy(self.key).agg(F.max(packed).alias("row")).select(self.key, "row", F.lit(True).alias("new"), bucket)
        fresh = fresh.persist()
        try:
            touched = sorted(r["bucket"] for r in fresh.select("bucket").distinct().collect())
            if touched:
                folders = [f"{self.path}/data/{state['places'][str(b)]}/bucket={b}" for b in touched if str(b) in state["places"]]
                kept = self._read(folders, rows.sparkSession).select(self.key, "row", F.lit(False).alias("new"), bucket)
                merged = kept.union(fresh).groupBy("bucket", self.key).agg(F.max("row").alias("row"), F.max(F.when(~F.col("new"), F.col("row"))).alias("before"))
                merged = merged.select(self.key, "row", "before", (~F.col("row").eqNullSafe(F.col("before"))).alias("changed"), F.lit(merge_id).alias("merge"), "bucket")
                merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{version}")
        finally:
            fresh.unpersist()
        self._commit(version, {"buckets": state["buckets"], "written": touched, "places": state["places"] | {str(b): version for b in touched}})

    def merge_ids(self) -> list[str]:
        return [unquote(v.split("~")[1]) for v in self.versions()]
