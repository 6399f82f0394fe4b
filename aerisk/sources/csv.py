"""CSV exports of health records, read with every column as text.

Schema inference is avoided: it costs a pass over the object store and reads
ZIP codes such as 02134 as numbers. Spark binds CSV columns by position, so
files are grouped by their header lines, and each group is read on its own.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _header(spark: SparkSession, file: str) -> tuple[str, tuple[str, ...]]:
    """(path, column names) of a file given as an encoded URI; an empty file has no names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return path.toString(), tuple(next(csv.reader([line.lstrip("\ufeff")]), ())) if line else ()


def _by_header(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The paths of the files with each header; empty files are left out."""
    groups = defaultdict(list)
    with ThreadPoolExecutor(32) as pool:
        for path, names in pool.map(lambda file: _header(spark, file), files):
            groups[names].append(re.sub(r"([{}\[\]*?\\])", r"\\\1", path))
    return {names: paths for names, paths in sorted(groups.items()) if names}


def read_csv_files(spark: SparkSession, names: tuple[str, ...], paths: list[str], multi_line: bool = False) -> DataFrame:
    """Files with the header ``names``. Values may hold line breaks with ``multi_line``; then one task reads a whole file."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    return reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(paths)


def _layouts(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """One table for each header among the files."""
    return [read_csv_files(spark, names, paths) for names, paths in _by_header(spark, files).items()]


def _joined(layouts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layouts)


def csv_shard_files(spark: SparkSession, root: str, table: str) -> dict[tuple[str, ...], list[str]]:
    """The paths of all ``<root>/*/*/csv/<table>.csv``, files or folders of part files, by their header."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*/csv/{table}.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    files = _by_header(spark, spark.read.text(pattern.toString()).inputFiles()) if found else {}
    if not files:
        raise FileNotFoundError(f"no {table}.csv with a header under {root}/*/*/csv")
    return files


def csv_shard_layouts(spark: SparkSession, root: str, table: str, multi_line: bool = False) -> list[DataFrame]:
    """The files of ``csv_shard_files`` as one text-typed table for each header."""
    return [read_csv_files(spark, names, paths, multi_line) for names, paths in csv_shard_files(spark, root, table).items()]


def read_csv_shards(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All of ``<root>/*/*/csv/<table>.csv`` as one text-typed table; columns are matched by name, absent ones are NULL."""
    return _joined(csv_shard_layouts(spark, root, table))


def read_csv_tree(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """``<root>/<file_name>`` if present, else every file of that name at any depth, matched by column name."""
    base = root.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{file_name}")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        files = spark.read.text(path.toString()).inputFiles()
    else:
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", file_name).text(base).inputFiles()
    layouts = _layouts(spark, files)
    if not layouts:
        raise FileNotFoundError(f"no {file_name} with a header under {base}")
    return _joined(layouts)
