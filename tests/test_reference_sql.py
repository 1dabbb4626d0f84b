"""Every query with a plain-SQL statement of its result matches that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from agroclimate.plans import ( lines, reference_sql as R,
                               routing, stored)
from tests.oracle import assert_same, run_sql


def test_load_outputs_match_reference_sql(spark, small_dir):
    from agroclimate.plans import loads
    cols = ["station_id", "date", "max_temp", "min_temp", "precipitation"]
    assert_same(loads.ingest_weather(spark, small_dir).select(*cols).toPandas(),
                run_sql(small_dir, R.INGEST_WEATHER)[cols])
    assert_same(loads.ingest_yield(spark, small_dir).select("year", "corn_yield").toPandas(),
                run_sql(small_dir, R.INGEST_YIELD))
    assert_same(loads.ingest_yield_averaged(spark, small_dir).select("year", "corn_yield").toPandas(),
                run_sql(small_dir, R.INGEST_YIELD_AVERAGED))


def test_load_audit_counts_match_reference_sql(spark, small_dir):
    from agroclimate import schemas as S
    from agroclimate.plans import loads
    from agroclimate.session import run_dir
    lines = spark.read.schema(S.BUCKET_LINES).parquet(f"{small_dir}/bucket_lines.parquet")
    stored = spark.read.parquet(f"{small_dir}/wx_store.parquet").select(*S.WEATHER.fieldNames())
    out = run_dir(spark, "test-audit")
    result = loads.load_weather(lines, stored, f"{out}/weather", f"{out}/quarantine")
    read, rejected = run_sql(small_dir, f"SELECT count(*), count(reject_reason) FROM ({R.STATION_LINES}) s").iloc[0]
    appended = len(run_sql(small_dir, R.INGEST_WEATHER))
    assert (result.lines_read, result.lines_rejected, result.rows_added) == (read, rejected, appended)
    assert result.rows_before == len(run_sql(small_dir, "SELECT * FROM wx_store"))


def test_process_arrivals_loads_only_announced_objects(spark, small_dir):
    from agroclimate.plans import routing
    audit = {r.table_name: r for r in routing.process_arrivals(spark, small_dir).collect()}
    announced = "SELECT file_id FROM arrivals WHERE starts_with(event_name, 'ObjectCreated:')"
    new_keys = run_sql(small_dir, f"""
        SELECT count(DISTINCT (station_id, date)) FROM ({R.STATION_LINES}) s
        WHERE reject_reason IS NULL AND file_id IN ({announced})
          AND NOT EXISTS (SELECT 1 FROM wx_store w WHERE w.station_id = s.station_id AND w.date = s.date)""")
    new_years = run_sql(small_dir, f"""
        SELECT count(DISTINCT year) FROM ({R.YIELD_LINES}) y
        WHERE reject_reason IS NULL AND file_id IN ({announced})
          AND NOT EXISTS (SELECT 1 FROM crop_store c WHERE c.year = y.year)""")
    assert audit["weather"].rows_added == new_keys.iloc[0, 0]
    assert audit["crop_yield"].rows_added == new_years.iloc[0, 0]
    assert audit["crop_yield"].ended_at <= audit["weather"].started_at <= audit["weather_stats"].started_at
