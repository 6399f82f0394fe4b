"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a fixed lookup list (a gazetteer) that may be shipped to every task.
LOOKUP_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for lookup tables whose count is cheap (a small file). Above the
    limit the join falls back to a shuffle join, which AQE may still turn into a
    broadcast once it has measured the real size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
