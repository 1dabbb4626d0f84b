"""Reports from stored summaries equal those computed from all days."""

from __future__ import annotations

import datetime as dt

from agroclimate import schemas as S
from agroclimate.operators import stats
from agroclimate.plans import reference_sql as R, summaries
from tests.oracle import assert_same, run_sql


def test_adding_a_load_equals_recomputing_from_all_days(spark, small_dir):
    for _ in range(2):  # the second run finds the sums of the stored days already kept
        assert_same(summaries.add_load_to_stats(spark, small_dir).toPandas(), run_sql(small_dir, R.INCREMENTAL_STATS_MERGE))


def test_sums_of_parts_give_the_statistics_of_the_whole(spark):
    day = dt.date(2000, 1, 1)
    rows = [("a", day, 10.0, 2.0, 1.0), ("a", day + dt.timedelta(1), 20.0, 4.0, 3.0), ("a", day + dt.timedelta(2), -9999.0, 0.0, 5.0),
            ("a", day + dt.timedelta(400), None, 1.0, 1.0), ("b", day, 7.0, float("nan"), 2.0), ("b", day + dt.timedelta(1), 6.0, 5.0, 4.0)]
    schema = "station_id string, date date, max_temp double, min_temp double, precipitation double"
    parts = [summaries.yearly_sums(spark.createDataFrame(part, schema)) for part in (rows[:1], rows[1:5], rows[5:], [])]
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    want = stats.yearly_stats(spark.createDataFrame(rows, schema)).select(*S.STATS_PUBLIC)
    assert_same(summaries.stats_of_sums(sums).select(*S.STATS_PUBLIC).toPandas(), want.toPandas())


def test_station_numbers_are_close_to_exact_ones(spark, small_dir):
    exact = run_sql(small_dir, f"""
        WITH seen AS (SELECT DISTINCT station_id, year(date) AS year FROM wx_store
                      UNION SELECT station_id, year(date) FROM ({R.STATION_LINES}) s WHERE reject_reason IS NULL)
        SELECT y.year, count(DISTINCT s.station_id) FILTER (s.year = y.year) AS stations,
               count(DISTINCT s.station_id) FILTER (s.year > y.year - 5) AS stations_recently,
               count(DISTINCT s.station_id) AS stations_so_far
        FROM (SELECT DISTINCT year FROM seen) y JOIN seen s ON s.year <= y.year GROUP BY y.year""").set_index("year")
    got = summaries.reporting_stations(spark, small_dir).toPandas().set_index("year").sort_index()
    exact = exact.sort_index()
    assert list(got.index) == list(exact.index) and ((got - exact).abs() <= 0.05 * exact).all(axis=None)
