"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast explicitly.
BROADCAST_MAX_ROWS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The proof is a bounded count (``limit(max_rows + 1)``), which scans at
    most that many rows of a dimension table.  Above the bound the frame is
    returned unchanged and Spark chooses the join at run time (adaptive
    execution: broadcast under ``spark.sql.autoBroadcastJoinThreshold``,
    else a shuffled join with skew splitting).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
