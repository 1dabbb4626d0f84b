"""Landing files read straight from a folder or bucket, as landing lines.

A batch read cuts large objects into ranges of bytes, which tasks read on their own. A line belongs to the
range in which it begins. Line numbers stay exact: the lines of each range of a large object are counted first, and
their running sums tell where the next range begins. The files are read by the tasks themselves, because Spark's
own sources skip every name that begins with ``_`` or ``.``.

A stream reads each object whole (``wholetext``), so that it arrives at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20


def _decoded(path: Column) -> Column:
    # File URIs escape special characters; a literal '+' must stay a '+'.
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def root_path(spark: SparkSession, root: str) -> str:
    """The path part of a folder's fully qualified name, as file paths contain it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def to_lines(files: DataFrame, root: str) -> DataFrame:
    """Whole-file rows (``value`` plus ``_metadata``) cut into landing lines; ``root`` is the folder's path."""
    path = _decoded(F.col("_metadata.file_path"))
    prefix = root + "/"
    rel = F.substring(path, F.locate(prefix, path) + len(prefix), F.lit(1 << 30))
    pieces = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line; it does not start another one.
    pieces = F.when(F.col("value").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    pieces = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(pieces)
    per_file = files.select(F.xxhash64(rel).alias("file_id"), rel.alias("file_path"),
                            F.col("_metadata.file_modification_time").alias("modified_at"),
                            F.posexplode(pieces).alias("_pos", "line"))
    return per_file.select("file_id", "file_path", "modified_at",
                           (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if root.startswith("file:/") and not root.startswith("file://"):
        root = root.removeprefix("file:")
    files, path = fs.FileSystem.from_uri(root)
    return files, path.rstrip("/")


def _chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[list[str]]:
    """The lines that begin at ``start`` or later and before ``end``, some at a time; only a newline ends a line."""
    file.seek(max(start - 1, 0))
    at, rest, begun = file.tell(), b"", start == 0
    while at < end:
        data = file.read(BATCH_BYTES)
        if not data:
            break
        rest += data
        if not begun:
            skipped = rest.find(b"\n") + 1
            if not skipped:
                at, rest = at + len(rest), b""
                continue
            at, rest, begun = at + skipped, rest[skipped:], True
        cut = rest.rfind(b"\n") + 1
        if at + cut > end:  # the last line of the range is the one that holds its last byte
            cut = rest.find(b"\n", max(end - 1 - at, 0)) + 1
        if cut and at < end:
            yield rest[:cut - 1].decode("utf-8", "replace").split("\n")
            at, rest = at + cut, rest[cut:]
    if begun and rest and at < end:
        yield [rest.decode("utf-8", "replace")]


def _in_tasks(spark: SparkSession, ranges: list[tuple], range_bytes: int) -> DataFrame:
    """Deal ranges (file_path, modified_at, start, end, before) out so that a task reads about ``range_bytes``."""
    rows, total = [], 0
    for row in ranges:
        rows.append((total // range_bytes, *row))
        total += row[3] - row[2]
    table = spark.createDataFrame(rows, "task long, file_path string, modified_at long, start long, end long, before long")
    return table.repartitionByRange(total // range_bytes + 1, "task")


def read_landing_files(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every object under ``root`` (any depth) as landing lines; paths are relative to ``root``.

    Modification times are cut to milliseconds. ``range_bytes`` is the most that one task reads of an object, apart
    from the end of its last line; it has no influence on the result. Empty objects have no lines.
    """
    files, folder = _open_folder(root)
    ranges = []
    for found in sorted(files.get_file_info(fs.FileSelector(folder, recursive=True)), key=lambda f: f.path):
        if found.type == fs.FileType.File:
            name, time = found.path.removeprefix(folder + "/"), (found.mtime_ns or 0) // 1_000_000
            ranges += [(name, time, at, min(at + range_bytes, found.size), 0) for at in range(0, found.size, range_bytes)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_folder(root)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{folder}/{row['file_path']}") as file:
                    n = sum(map(len, _chunks(file, row["start"], row["end"])))
                yield pa.record_batch([[row["file_path"]], [row["start"]], [n]], ["file_path", "start", "n"])

    cut = {name for name, _, start, _, _ in ranges if start}
    if cut:
        parts = _in_tasks(spark, [row for row in ranges if row[0] in cut], range_bytes)
        sizes = {(r.file_path, r.start): r.n for r in parts.mapInArrow(count, "file_path string, start long, n long").collect()}
        before = defaultdict(int)
        for i, (name, time, start, end, _) in enumerate(ranges):
            ranges[i] = (name, time, start, end, before[name])
            before[name] += sizes.get((name, start), 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_folder(root)
        for batch in batches:
            for row in batch.to_pylist():
                n = row["before"]
                with files.open_input_file(f"{folder}/{row['file_path']}") as file:
                    for lines in _chunks(file, row["start"], row["end"]):
                        yield pa.record_batch([pa.repeat(row["file_path"], len(lines)), pa.repeat(row["modified_at"], len(lines)),
                                               pa.array(range(n + 1, n + 1 + len(lines)), pa.int32()), pa.array(lines)],
                                              ["file_path", "modified_at", "line_no", "line"])
                        n += len(lines)

    lines = _in_tasks(spark, ranges, range_bytes).mapInArrow(read, "file_path string, modified_at long, line_no int, line string")
    return lines.select(F.xxhash64("file_path").alias("file_id"), "file_path", F.timestamp_millis("modified_at").alias("modified_at"), "line_no", "line")


def stream_landing_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing lines from objects as they arrive under ``root``; each object arrives whole."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(root, wholetext=True, recursiveFileLookup=True).select("value", "_metadata")
    return to_lines(files, root_path(spark, root))
