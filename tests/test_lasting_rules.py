"""Rules that hold for odd input: huge pages, absent keys, letter case, published text and partial yearly data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from agroclimate.functions.keys import station_key
from agroclimate.operators import filters
from agroclimate.sources import landing


def test_absent_and_repeated_keys_fail_even_when_only_counted(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "k string, v int")
    assert filters.get_by_key(rows, {"k": "a"}, ["v"]).count() == 1
    for key in ("b", "c"):
        with pytest.raises(Exception, match="exactly one row"):
            filters.get_by_key(rows, {"k": key}, ["v"]).count()


def test_simple_lower_case(spark):
    rows = spark.createDataFrame([("ΑΣ",), ("İX",), (" Ab ",), (None,)], "s string")
    assert [r[0] for r in rows.select(station_key("s")).collect()] == ["ας".replace("ς", "σ"), "ix", " ab ", None]


def test_bad_measures_are_rejected_without_generated_code(spark):
    line = [(1, "wx_data/A.txt", n, text) for n, text in enumerate(["20200101\t1\tNaN\t3", "20200101\t\t2\t3", "20200101\t1\t2\t3"])]
    lines = spark.createDataFrame(line, "file_id long, file_path string, line_no int, line string").withColumn(
        "modified_at", F.current_timestamp())
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        got = [r.reject_reason for r in landing.scan_station_files(lines).orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert got == ["bad_number", "bad_number", None]
