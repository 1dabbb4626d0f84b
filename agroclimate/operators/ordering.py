"""Positions in a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead rows are range-partitioned on the order, numbered inside
each partition in sorted order, and shifted by the row counts of the
partitions before them. The per-partition counts are one row per partition,
a size fixed by the partition count, so broadcasting them is safe.

Range partitioning samples the data with a seed that changes on every
execution, so the numbered rows are written once to the shared folder before
the counts are taken; both uses then read the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.operators.sizing import estimated_bytes
from agroclimate.session import materialize

# monotonically_increasing_id() keeps the partition id above bit 33.
_ROW_BITS = 33


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def range_count(df: DataFrame) -> int:
    """Number of ranges for a sort of ``df``: enough that each holds about one advisory partition.

    An explicit range count is never adjusted at run time, so it is sized
    here from the optimizer's size estimate, and never below the configured
    shuffle parallelism.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "67108864b")
    target = int(advisory.rstrip("bB")) if advisory.rstrip("bB").isdigit() else 64 << 20
    size = estimated_bytes(df)
    if size is None:
        return floor
    return max(floor, -(-size // target))


Store = Callable[[DataFrame, str], DataFrame]


def _in_ranges(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None, store: Store) -> tuple[DataFrame, DataFrame]:
    """The rows in sorted ranges (``_part``) with their place in the range, and the directory: how many rows each range has."""
    n = partitions or range_count(df)
    order = _order_cols(order_by)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = store(ranged.select(
        "*", F.shiftright("_mid", _ROW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS)).alias("_local")).drop("_mid"),
        "positions")
    return ranged, ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))


def with_positions(df: DataFrame, order_by: Sequence[str | Column], name: str = "position",
                   partitions: int | None = None, store: Store = materialize) -> DataFrame:
    """Add a 1-based BIGINT position of every row in ``order_by`` order.

    Ties are numbered in an arbitrary but consistent order; make the order
    total when positions must be reproducible. ``store`` writes the sorted rows
    and reads them back; one that keeps them spares later calls the sort.
    """
    ranged, counts = _in_ranges(df, order_by, partitions, store)
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1)
                  .drop("_part", "_local", "_before"))


def rows_between(df: DataFrame, order_by: Sequence[str | Column], first: int, last: int, name: str = "position",
                 store: Store = materialize) -> DataFrame:
    """The rows at the 1-based positions ``first`` to ``last`` in ``order_by`` order, with their positions.

    The directory of ranges, one row each, tells which of them hold these positions. Only those are read: each range is
    a file of its own, and Parquet knows which ranges a file holds.
    """
    ranged, counts = _in_ranges(df, order_by, None, store)
    wanted, position, before = F.lit(False), F.lit(None).cast("bigint"), 0
    for part, rows in sorted(store(counts, "directory").collect()):
        if before < last and before + rows >= first:
            here = F.col("_part") == part
            wanted = wanted | (here & F.col("_local").between(first - 1 - before, last - 1 - before))
            position = F.when(here, F.col("_local") + 1 + before).otherwise(position)
        before += rows
    return ranged.where(wanted).withColumn(name, position).drop("_part", "_local")
