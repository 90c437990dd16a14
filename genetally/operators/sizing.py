"""Size-checked broadcasting.

A side is broadcast only after its row count has been measured and found below a
limit; above it the join falls back to a shuffle join (where AQE can still split
skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Default row limit for broadcasting a dimension-like table (annotation, sheets, sets).
DEFAULT_BROADCAST_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else return it unchanged.

    Counting is cheap for the tables this is used on (annotation-sized, not read-sized);
    the limit keeps the broadcast bounded when such a table unexpectedly grows. A row
    count measured already can be passed as ``rows``.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
