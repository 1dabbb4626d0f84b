"""File sinks that return what they wrote, read back from storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agroclimate.session import run_dir


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet location and return the rows as stored there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def write_parquet_counted(df: DataFrame, path: str, name: str = "rows") -> int:
    """Write ``df`` to a new Parquet location and return the number of rows the write itself saw."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return int(obs.get["n"])


def write_single_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as exactly one CSV file with a header into a new folder ``path``.

    Only for small results such as yearly statistics: the final stage runs as
    one task. NULL is written as an empty field. Returns the file read back
    with the frame's schema.
    """
    return _write_one(df, path, sort_by, "errorifexists")


class CsvFolder:
    """A folder with one CSV file that every write replaces. It makes the folder itself, so nothing of others is lost."""

    def __init__(self, spark: SparkSession, label: str):
        self._path = f"{run_dir(spark, label)}/csv"

    def replace(self, df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as ``write_single_csv`` does, in place of the rows written before."""
        return _write_one(df, self._path, sort_by, "overwrite")


def _write_one(df: DataFrame, path: str, sort_by: Sequence[str], mode: str) -> DataFrame:
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode(mode).options(
        header=True, nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"').csv(path)
    # Fields without quotes and text are NULL; a mark that no field holds keeps quoted empty text apart from them.
    return df.sparkSession.read.schema(df.schema).options(header=True, nullValue="\u0001", escape='"').csv(path)
