"""Catalog maintenance: declared tables created when absent, and column widening by rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclimate import schemas as S
from agroclimate.sinks import tables as sinks


def ensure_tables(spark: SparkSession, database: str, declared=S.TABLES) -> DataFrame:
    """Create each declared table of ``database`` that is absent; leave existing ones untouched.

    Returns one row per declared table: its row count after the call and
    whether this call created it. The key is recorded as a table property.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name, (schema, key) in declared.items():
        created = sinks.ensure_table(spark, f"{database}.{name}", schema, key)
        rows.append((name, created))
    status = spark.createDataFrame(rows, "table_name string, created boolean")
    counts = None
    for name in declared:
        c = spark.table(f"{database}.{name}").agg(F.lit(name).alias("table_name"),
                                                  F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(status, "table_name").select("table_name", "row_count", "created")


def widen_column(spark: SparkSession, source: str, target: str, column: str,
                 to_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Rewrite the table at ``source`` into the new location ``target`` with ``column`` cast to ``to_type``.

    Parquet cannot change a column's type in place and Spark cannot overwrite
    a path it is reading, so the widened table always goes to a new location;
    the source is never modified.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the widened table must go to a new location")
    df = spark.read.parquet(source)
    widened = df.select(*[F.col(c).cast(to_type).alias(c) if c == column else F.col(c) for c in df.columns])
    widened.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
