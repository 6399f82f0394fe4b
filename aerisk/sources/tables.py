"""Table access by name, column alias resolution and by-name conformance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnError(ValueError):
    """A required input column is absent under every accepted name."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``<root>/<name>.parquet`` (any Hadoop URI), a file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def pick_column(df: DataFrame, *names: str, required: bool = True) -> str | None:
    """The first of ``names`` present in ``df`` (exact name first, then ignoring case)."""
    cols = df.columns
    for name in names:
        if name in cols:
            return name
    lowered = {c.lower(): c for c in cols}
    for name in names:
        if name.lower() in lowered:
            return lowered[name.lower()]
    if required:
        raise MissingColumnError(f"none of the columns {list(names)} is present; found {cols}")
    return None


def column_or_null(df: DataFrame, *names: str, dtype: str = "string") -> Column:
    """The first present column of ``names``, or a typed NULL when none is."""
    name = pick_column(df, *names, required=False)
    return F.col(name) if name is not None else F.lit(None).cast(dtype)


def require_columns(df: DataFrame, names: Sequence[str | tuple[str, ...]], what: str) -> None:
    """Fail unless each column is there; of a tuple of names, one is enough."""
    missing = [n for n in names if pick_column(df, *([n] if isinstance(n, str) else n), required=False) is None]
    if missing:
        raise MissingColumnError(f"{what} lacks required columns {missing}; found {df.columns}")


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Map columns onto ``schema`` by name ignoring case; absent ones become typed NULLs."""
    lowered = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = lowered.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        out.append(col.alias(f.name))
    return df.select(*out)


def preview_table(df: DataFrame, key: str, n: int = 10, ties: tuple[str, ...] = ()) -> tuple[int, T.StructType, DataFrame]:
    """(row count, schema, first ``n`` rows by ``key`` then ``ties``, NULLs last) of a table."""
    order = [F.col(c).asc_nulls_last() for c in (key, *ties)]
    return df.count(), df.schema, df.orderBy(*order).limit(n)
