"""Per-batch output folders that make ``foreachBatch`` writes safe to replay.

A micro-batch writes each of its outputs to ``<output>/batch=<id>/attempt=<uuid>``.
A batch whose output already holds a committed attempt (a ``_SUCCESS``
marker) is skipped, so a replay after a restart writes nothing twice, and a
failed attempt leaves only Spark's hidden temporary folder, which readers
never list. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def committed(spark: SparkSession, output: str, batch_id: int) -> bool:
    """True when batch ``batch_id`` already wrote ``output`` successfully."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{output}/batch={batch_id}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def committed_attempts(spark: SparkSession, output: str) -> list[str]:
    """Folders of all attempts that wrote their rows completely."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/batch=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().toString() for status in found or []]


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one batch's rows as a new attempt folder."""
    df.write.mode("errorifexists").parquet(f"{output}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")


def read_log(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of ``output`` with ``batch`` and ``attempt`` columns; empty if none yet."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType()),
                                         T.StructField("attempt", T.StringType())])
    attempts = committed_attempts(spark, output)
    if not attempts:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", output).parquet(*attempts)


def one_attempt(log: DataFrame) -> DataFrame:
    """Rows of a single committed attempt per batch (replays can leave two identical ones)."""
    first = log.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return log.join(first, ["batch", "attempt"], "left_semi")
