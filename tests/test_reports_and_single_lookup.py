"""Loads, reports and single lookups on a small data folder, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import ordering
from agroclimate.plans import corrections, loads, uploads

T0 = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)

STORED = [("A", dt.date(2000, 1, 1), 10.0, 0.0, 1.0), ("A", dt.date(2000, 1, 2), 20.0, 2.0, -9999.0),
          ("A", dt.date(2001, 1, 1), 30.0, 4.0, 5.0), ("B", dt.date(2000, 1, 1), 7.0, 7.0, 7.0)]

# Made-up uploads: a correction of two stored days, one copied line, one bad line, and a file that is no data file.
LINES = [(1, "wx_data/A.txt", T0, 1, "20000101\t10\t0\t1"), (1, "wx_data/A.txt", T0, 2, "20000103\t1\t1\t1"),
         (1, "wx_data/A.txt", T0, 2, "20000103\t1\t1\t1"), (1, "wx_data/A.txt", T0, 3, "bad"),
         (2, "wx_data/new/A.txt", T0 + DAY, 1, "20000102\t40\t4\t3"), (2, "wx_data/new/A.txt", T0 + DAY, 2, "20000103\t9\t9\t9"),
         (2, "wx_data/new/A.txt", T0 + DAY, 3, "20010101\t30\t4\t-9999"),
         (3, "yld_data/y.txt", T0, 1, "2000\t100"), (3, "yld_data/y.txt", T0, 2, "2002\t120"), (3, "yld_data/y.txt", T0, 3, "2002\t130"),
         (4, "wx_data/notes.md", T0, 1, "20000109\t1\t1\t1")]

ARRIVALS = [(1, "ObjectCreated:Put", T0 + DAY, "wx_data/A.txt"), (1, "ObjectCreated:Put", T0, "wx_data/A.txt"),
            (2, "ObjectRemoved:Delete", T0, "wx_data/new/A.txt"), (5, "ObjectCreated:Put", T0, "wx_data/B+c%C3%A9.txt")]


def _folder(spark, path, stored=STORED) -> str:
    stamps = [F.lit(T0).alias("created_timestamp"), F.lit(T0).alias("updated_timestamp")]
    tables = {
        "wx_store": spark.createDataFrame(stored, "station_id string, date date, max_temp double, min_temp double, precipitation double")
        .select("*", *stamps),
        "crop_store": spark.createDataFrame([(2000, 100.0), (2001, 90.0)], "year int, corn_yield double").select("*", *stamps),
        "bucket_lines": spark.createDataFrame(LINES, S.BUCKET_LINES),
        "arrivals": spark.createDataFrame(ARRIVALS, "file_id long, event_name string, event_time timestamp, object_key string")}
    for name, frame in tables.items():
        frame.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("uploads"))


def test_upload_report_and_audit_agree(spark, folder):
    got = sorted(map(tuple, uploads.upload_report(spark, folder).collect()))
    assert got == [(1, "wx_data/A.txt", T0, "weather", 3, 1, 1), (2, "wx_data/new/A.txt", None, "weather", 3, 0, 0),
                   (3, "yld_data/y.txt", None, "yield", 3, 0, 1), (4, "wx_data/notes.md", None, "skip", 0, 0, 0),
                   (5, "wx_data/B cé.txt", T0, "weather", 0, 0, 0)]
    audit = {r.table_name: (r.rows_before, r.rows_added, r.rows_after, r.rows_rejected) for r in loads.ingest_all(spark, folder).collect()}
    assert audit == {"crop_yield": (2, 1, 3, 0), "weather": (4, 1, 5, 1)}


def test_load_once_writes_only_into_an_empty_table(spark, folder, tmp_path):
    assert loads.load_once(spark, folder).count() == 0
    rows = loads.load_once(spark, _folder(spark, tmp_path, stored=[]))
    assert sorted((str(r.date), r.max_temp) for r in rows.collect()) == [
        ("2000-01-01", 10.0), ("2000-01-02", 40.0), ("2000-01-03", 1.0), ("2001-01-01", 30.0)]


def test_flat_load_skips_files_in_subfolders(spark, folder):
    assert [(str(r.date), r.max_temp) for r in loads.ingest_weather_flat(spark, folder).collect()] == [("2000-01-03", 1.0)]


def test_ignored_corrections(spark, folder):
    got = sorted(map(tuple, corrections.correction_impact(spark, folder).collect()))
    columns = corrections.correction_impact(spark, folder).columns
    assert columns[2:5] == ["corrected_days", "old_avg_max_temp", "new_avg_max_temp"]
    assert got == [("A", 2000, 1, 10.0, 25.0, 0.0, 2.0, 1.0, 4.0), ("A", 2001, 1, 30.0, None, 4.0, None, 5.0, None)]


def test_deep_pages_read_only_their_ranges(spark):
    table = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = ordering.rows_between(table, ["k"], 501, 520)
    assert sorted((r.k, r.position) for r in got.collect()) == [(k, k + 1) for k in range(500, 520)]
    assert "_part" in got._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert ordering.rows_between(table, ["k"], 1001, 1010).count() == 0
