"""Keep the first or last row per key under an explicit order.

``dropDuplicates`` keeps an arbitrary row, so both operators take the order
that decides the winner. They are written as ``row_number() == 1`` so that
Spark plans a group limit on each side of the shuffle: every map task keeps
only its local winner per key before rows cross the network, which also keeps
a key with thousands of repeated copies cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order of landing lines: earliest modification time, then path, then line number.
LINE_ORDER = ["modified_at", "file_path", "line_no"]


def _ranked(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], descending: bool) -> DataFrame:
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending."""
    return _ranked(df, keys, order_by, descending=False)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per key: the last by ``order_by`` (largest first)."""
    return _ranked(df, keys, order_by, descending=True)
