"""Size estimates, for dealing rows out into partitions of a fitting size."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Rows that come from no file count as the largest possible table, and joins multiply that.
UNKNOWN_BYTES = 1 << 60


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``, or None when the session cannot give one."""
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:  # sessions without plan access give no estimate
        return None
    return size if size < UNKNOWN_BYTES else None
