"""Physical plans: filters reach the Parquet reader, no Python evaluation, no single-task windows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from agroclimate.plans import stored


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_station_year_filter_is_pushed_down(spark, small_dir):
    text = plan(stored.filter_station_year(spark, small_dir))
    assert "PushedFilters: [IsNotNull(station_id), IsNotNull(date), EqualTo(station_id,USW00009412)" in text
    assert "GreaterThanOrEqual(date,2022-01-01)" in text


def test_year_layout_prunes_station_year_and_date_lookups(spark, small_dir):
    from agroclimate.operators import filters
    from agroclimate.session import run_dir
    from agroclimate.sinks.tables import write_weather_layout
    import datetime as dt
    src = stored.project_columns(spark, small_dir)
    table = write_weather_layout(src, f"{run_dir(spark, 'test-layout')}/weather")
    one = filters.filter_station_year(table, "USW00009412", 2022)
    text = plan(one)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert one.count() == filters.filter_station_year(src, "USW00009412", 2022).count()
    by_date = filters.filter_optional(table, {"date": dt.date(2020, 5, 1)})
    assert "PartitionFilters: [isnotnull(year" in plan(by_date)
    assert by_date.count() == filters.filter_optional(src, {"date": dt.date(2020, 5, 1)}).count()
