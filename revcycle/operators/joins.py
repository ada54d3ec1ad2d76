"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even on
    a large table; beyond the bound the table is joined by shuffle (and
    adaptive execution may still pick a broadcast at run time).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
