"""Session helpers: the shared work folder and per-run folders.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder that all executors can read and write."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="agroclimate-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> _dt.datetime:
    """One wall-clock instant (UTC) shared by every row a run writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each step taken meanwhile as soon as it is done.

    Otherwise they stay until the driver happens to collect its garbage, and those of many steps fill the disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Cuts lineage: later branches read fixed rows instead of recomputing a plan
    that is not reproducible run to run (range-partition sampling, row ids),
    and a lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, label)}/data"
    with dropped_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Landing lines compress to about ten bytes each, so this is up to two million of them.
SPLIT_BYTES = 16 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files into smaller parts than usual for what is written meanwhile.

    Tasks that sort or add up what they read hold all of it. Well compressed tables have so many rows in a part of the
    usual size that this takes gigabytes.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    usual = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before))
    spark.conf.set(name, str(min(usual, SPLIT_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _files(spark: SparkSession, pattern: str) -> list:
    """What a path pattern finds, as the file system describes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []


def kept_folder(spark: SparkSession, table: str, label: str) -> tuple[str, bool]:
    """A folder for something derived from the stored table at ``table``, and whether an earlier run has filled it.

    The folder belongs to the table's files as they are now: their names, sizes and modification times. If they change,
    the next run gets a new one. A run that fails leaves no complete folder, and of two runs at once both write.
    """
    listed = sorted(re.sub("access_time=[0-9]+", "", status.toString()) for pattern in (table, f"{table}/*") for status in _files(spark, pattern))
    root = f"{shared_dir(spark)}/kept/{label}-{hashlib.sha256(repr(listed).encode()).hexdigest()[:32]}"
    for done in _files(spark, f"{root}/*/_SUCCESS"):
        return done.getPath().getParent().toString(), True
    return f"{root}/{uuid.uuid4().hex}", False


def keeping(spark: SparkSession, table: str) -> Callable[[DataFrame, str], DataFrame]:
    """Like ``materialize``, but for frames derived from the stored table at ``table``: only the first run writes.

    Frames are told apart by their label and columns, so a label stands for one way to derive them.
    """
    def store(df: DataFrame, label: str) -> DataFrame:
        path, filled = kept_folder(spark, table, f"{label}-{'-'.join(df.columns)}")
        if not filled:
            df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return store
