"""Parsing of landing lines, including dirty ones, and its cheap acceptance test."""

from __future__ import annotations

import datetime as dt

import pytest

from agroclimate import schemas as S
from agroclimate.sources import landing

T0 = dt.datetime(2024, 1, 1)

# Made-up station and yield lines covering the dirty cases a landing bucket holds.
LINES = [
    (1, "wx_data/USC1.txt", 1, "19850101\t100\t0\t10"),
    (1, "wx_data/USC1.txt", 2, " 19850102 \t 200 \t-9999\t20.0\r"),
    (1, "wx_data/USC1.txt", 3, "19850230\t1\t1\t1"),
    (1, "wx_data/USC1.txt", 4, "1985-01-04\t1\t1\t1"),
    (1, "wx_data/USC1.txt", 5, "19850105\tNaN\t1\t1"),
    (1, "wx_data/USC1.txt", 6, "19850106\t1\t1"),
    (1, "wx_data/USC1.txt", 7, "19850107\t1\t1\t1\t9"),
    (1, "wx_data/USC1.txt", 8, ""),
    (1, "wx_data/USC1.txt", 9, "19850109\t\t1\t1"),
    (1, "wx_data/USC1.txt", 10, "19850110\tNA\tT\t1"),
    (1, "wx_data/USC1.txt", 11, "19850111\t1\t1\t1\r\r"),
    (1, "wx_data/USC1.txt", 12, "19850112\t+1.5\t-0.5\t.5"),
    (1, "wx_data/USC1.txt", 13, "19850113\t1.\t1\t1"),
    (2, "wx_data/2024/01/02/a.b.txt", 1, "19900101\t1\t2\t3"),
    (3, "wx_data/" + "X" * 31 + ".txt", 1, "19900101\t1\t2\t3"),
    (4, "wx_data/notes/x.md", 1, "19900101\t1\t2\t3"),
    (5, "tmp/x.txt", 1, "19900101\t1\t2\t3"),
    (6, "wx_data/.txt", 1, "19900101\t1\t2\t3"),
    (7, "wx_data/Estación 1.TXT", 1, "19900101\t1\t2\t3"),
    (8, "yld_data/y.txt", 1, "1990\t118.5"),
    (8, "yld_data/y.txt", 2, " 0199 \t 7 \r"),
    (8, "yld_data/y.txt", 3, "19x9\t1"),
    (8, "yld_data/y.txt", 4, "40000\t1"),
    (8, "yld_data/y.txt", 5, "1990\t1\t2"),
    (8, "yld_data/y.txt", 6, "-5\t1"),
    (8, "yld_data/y.txt", 7, "1991\tabc"),
]


@pytest.fixture()
def lines(spark):
    rows = [(f, p, T0, n, line) for f, p, n, line in LINES]
    return spark.createDataFrame(rows + rows[:3], S.BUCKET_LINES)


def reasons(df):
    return {(r.file_id, r.line_no): r.reject_reason for r in df.collect()}


def test_station_reject_reasons(lines):
    got = reasons(landing.scan_station_files(lines))
    assert got == {
        (1, 1): None, (1, 2): None, (1, 3): "bad_date", (1, 4): "bad_date", (1, 5): "bad_number",
        (1, 6): "field_count", (1, 7): "field_count", (1, 8): "field_count", (1, 9): "bad_number",
        (1, 10): "bad_number", (1, 11): "bad_number", (1, 12): "bad_number", (1, 13): "bad_number",
        (2, 1): None, (3, 1): "bad_station", (6, 1): "bad_station"}


def test_station_values_and_names(lines):
    rows = {(r.file_id, r.line_no): r for r in landing.scan_station_files(lines).collect()}
    assert (rows[(1, 2)].date, rows[(1, 2)].max_temp, rows[(1, 2)].min_temp, rows[(1, 2)].precipitation) == \
        (dt.date(1985, 1, 2), 200.0, -9999.0, 20.0)
    assert rows[(2, 1)].station_id == "a.b"
    stem = {r.file_id: r.station_id for r in landing.scan_station_files(lines, station="stem").collect()}
    assert stem[2] == "a"
    assert rows[(1, 3)].date is None and rows[(1, 3)].max_temp is None


def test_flat_reads_only_top_level_files(lines):
    ids = {r.file_id for r in landing.scan_station_files(lines, flat=True).collect()}
    assert ids == {1, 3, 6}


def test_copies_count_once(lines):
    assert landing.scan_station_files(lines).count() == 16


def test_accept_test_equals_reject_reason(spark, lines, medium_dir, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/bucket_lines.parquet")
    for src in (lines, odd):
        full = landing.accepted(landing.scan_station_files(src, distinct=False)).select(
            "file_id", "line_no", "station_id", "date", *S.MEASURES)
        fast = landing.accepted_station_lines(landing.station_file_lines(src)).select(
            "file_id", "line_no", "station_id", "date", *S.MEASURES)
        assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


def test_yield_reject_reasons(lines):
    got = {(r.line_no): (r.reject_reason, r.year, r.corn_yield) for r in landing.scan_yield_files(lines).collect()}
    assert got == {1: (None, 1990, 118.5), 2: (None, 199, 7.0), 3: ("bad_year", None, None),
                   4: ("bad_year", None, None), 5: ("field_count", None, None), 6: ("bad_year", None, None),
                   7: ("bad_number", None, None)}
