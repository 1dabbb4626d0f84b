"""JDBC sources. Connection details are always arguments and never stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str]) -> DataFrame:
    """The result of one SQL query, read through a single connection."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 8) -> DataFrame:
    """A table read in parallel: ``partitions`` range reads over a numeric, date or timestamp column.

    Rows outside ``[lower, upper)`` are still read (by the first and last
    range), so none is dropped or repeated whatever the number of reads.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **properties)
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(partitions))
    return reader.load()


def scan_jdbc_view(spark: SparkSession, url: str, subquery: str, view: str,
                   properties: Mapping[str, str]) -> DataFrame:
    """A JDBC subquery registered as a temporary view."""
    df = spark.read.format("jdbc").options(url=url, dbtable=f"({subquery}) t", **properties).load()
    df.createOrReplaceTempView(view)
    return df


def external_jdbc_table(spark: SparkSession, name: str, url: str, table: str, schema_ddl: str,
                        properties: Mapping[str, str]) -> DataFrame:
    """Declare a catalog table over a remote table; queries read it in place, so later changes show.

    The catalog keeps ``properties``, so a password among them is refused; let the driver or the URL's own
    credential provider supply it.
    """
    if any("password" in name.lower() for name in properties):
        raise ValueError("a password would be stored in the catalog")
    opts = ", ".join(f"{k} '{v}'" for k, v in {"url": url, "dbtable": table, **properties}.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING jdbc OPTIONS ({opts})")
    return spark.table(name)
