"""Places of files that tasks write themselves."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a stored table of files out so that each has a task; by size alone, Spark would give all rows to one."""
    return files.repartition(max(1, files.count()))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows with long lists or texts to Python tasks in smaller batches than usual, for what is written meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def as_uri(path: str) -> str:
    """The URI of a folder; a path without a scheme is on a file system that all executors mount."""
    if path.startswith("file:/") and not path.startswith("file://"):
        return "file://" + path.removeprefix("file:")
    return path if "://" in path else "file://" + os.path.abspath(path)
