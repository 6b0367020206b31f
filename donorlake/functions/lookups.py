"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Lookups at or under this many rows are shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, keep: bool = False) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave the join to AQE.

    Counting a lookup table is one cheap scan, and it keeps a lookup that
    grows unexpectedly from being shipped to every executor.  ``keep``
    caches a derived table first, so the count and the join compute it once.
    """
    if keep:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
