"""Landing files read from a folder, in batch and as a stream, give the expected landing lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np

from agroclimate import schemas as S
from agroclimate.plans import loads
from agroclimate.sources import files, landing


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def _fixture_folder():
    root = tempfile.mkdtemp(prefix="agro-files-")
    # Made-up station and yield files, including CRLF endings, a space and a '+' in names.
    _write(root, "wx_data/USC1.txt", "19850101\t1\t2\t3\r\n19850102\t4\t5\t6\r\n")
    _write(root, "wx_data/2024/01/02/a b+c.txt", "19900101\t1\t2\t3\nbad\n19900103\t7\t8\t9")
    _write(root, "wx_data/empty.txt", "")
    _write(root, "yld_data/y.txt", "1990\t118.5\n")
    _write(root, "notes/readme.md", "hello\n")
    return root


def test_batch_read_gives_lines(spark):
    root = _fixture_folder()
    got = sorted((r.file_path, r.line_no, r.line) for r in files.read_landing_files(spark, root).collect())
    assert got == [("notes/readme.md", 1, "hello"),
                   ("wx_data/2024/01/02/a b+c.txt", 1, "19900101\t1\t2\t3"),
                   ("wx_data/2024/01/02/a b+c.txt", 2, "bad"),
                   ("wx_data/2024/01/02/a b+c.txt", 3, "19900103\t7\t8\t9"),
                   ("wx_data/USC1.txt", 1, "19850101\t1\t2\t3\r"),
                   ("wx_data/USC1.txt", 2, "19850102\t4\t5\t6\r"),
                   ("yld_data/y.txt", 1, "1990\t118.5")]
    parsed = {(r.station_id, r.line_no): r.reject_reason
              for r in landing.scan_station_files(files.read_landing_files(spark, root)).collect()}
    assert parsed == {("USC1", 1): None, ("USC1", 2): None, ("a b+c", 1): None, ("a b+c", 2): "field_count",
                      ("a b+c", 3): None}


def test_stream_read_equals_batch(spark):
    root = _fixture_folder()
    out = tempfile.mkdtemp(prefix="agro-files-out-")
    q = (files.stream_landing_files(spark, root, max_files_per_trigger=1).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/data"))
    q.awaitTermination()
    streamed = spark.read.parquet(f"{out}/data").select("file_path", "line_no", "line")
    batch = files.read_landing_files(spark, root).select("file_path", "line_no", "line")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_text_file_stream_loads_like_batch(spark):
    import datetime as dt
    from agroclimate import schemas as S
    from agroclimate.streaming import loads as stream
    root = _fixture_folder()
    out = tempfile.mkdtemp(prefix="agro-files-load-")
    t0 = dt.datetime(2020, 1, 1)
    base = spark.createDataFrame([("USC1", dt.date(1985, 1, 2), 0.0, 0.0, 0.0, t0, t0)], S.WEATHER)
    stream.stream_load(spark, root, base, out, "weather", max_files_per_trigger=2, text_files=True)
    got = sorted((r.station_id, str(r.date), r.max_temp) for r in stream.appended_rows(spark, out, "weather").collect())
    assert got == [("USC1", "1985-01-01", 1.0), ("a b+c", "1990-01-01", 1.0), ("a b+c", "1990-01-03", 7.0)]


def test_large_files_are_cut_without_losing_count(spark, tmp_path):
    # Made-up files: blank lines, carriage returns, letters of several bytes, no final newline, names that Spark skips.
    random = np.random.default_rng(4)
    want = []
    for name, n, end in [("wx_data/_a.txt", 40, "\n"), (".b/ü c+%20.txt", 7, "\n"), ("long.txt", 150, "z")]:
        lines = ["".join(random.choice(list("ab\r é"), size)) for size in random.choice([0, 0, 1, 5, 90], n)]
        _write(tmp_path, name, "\n".join(lines) + end)
        lines[-1] += end.strip("\n")
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
    for size in (50, 1 << 20):
        got = files.read_landing_files(spark, str(tmp_path), range_bytes=size).collect()
        assert sorted((r.file_path, r.line_no, r.line) for r in got) == sorted(want)


def test_small_files_are_dealt_to_several_tasks(spark, tmp_path):
    # Made-up files without a line end, of 15 MB each.
    for i in range(3):
        (tmp_path / f"{i}.txt").touch()
        os.truncate(tmp_path / f"{i}.txt", 15 << 20)
    assert files.read_landing_files(spark, str(tmp_path)).rdd.getNumPartitions() == 3


def test_folder_load_tells_the_fate_of_every_line(spark, tmp_path):
    _write(tmp_path / "in", "wx_data/S.txt", "20000101\t1\t2\t3\n\n20000101\t4\t5\t6\n20000102\t1\t2\t3\n")
    stamp = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([("S", dt.date(2000, 1, 2), 0.0, 0.0, 0.0, stamp, stamp)], S.WEATHER)
    lines = loads.load_station_folder(spark, str(tmp_path / "in"), stored, str(tmp_path / "out")).collect()
    assert [(r.line_no, r.reject_reason, r.loaded) for r in sorted(lines, key=lambda r: r.line_no)] == [
        (1, None, True), (2, "field_count", False), (3, None, False), (4, None, False)]
