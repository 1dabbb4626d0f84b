"""Reading stored tables from a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate import schemas as S

def table_path(folder: str, name: str) -> str:
    """Location of a table file or folder inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of the named table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wx_store")


def read_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stats_store")


def read_crop(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crop_store")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing lines, read with their declared schema."""
    return spark.read.schema(S.BUCKET_LINES).parquet(table_path(folder, "bucket_lines"))


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrivals")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")
