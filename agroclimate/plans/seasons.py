"""Weather as a harvest sees it: frost-free seasons of stations and what a year's weather says about the national yield."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators.stats import is_complete
from agroclimate.plans.statistics import yield_weather_by_year
from agroclimate.sources import tables

# Corn grows between these temperatures in °C; heat above the higher one adds nothing.
GROWS_FROM, GROWS_TO = 10, 30

MIN_FITTED_YEARS = 10
PREDICTORS = ["year", *S.STAT_MEASURES]


def season_of(weather: DataFrame) -> DataFrame:
    """Per station and year the frosts that bound its season, the season's length, and the warmth it offered.

    Both steps use the same grouping, so the days are shuffled once.
    """
    day, month = F.col("date"), F.month("date")
    frost = is_complete(["min_temp"]) & (F.col("min_temp") <= 0)
    year = Window.partitionBy("station_id", "year")
    days = weather.select("station_id", F.year("date").alias("year"), "date", "max_temp", "min_temp").withColumns({
        "last_spring_frost": F.max(F.when(frost & (month <= 6), day)).over(year),
        "first_autumn_frost": F.min(F.when(frost & (month > 6), day)).over(year)})
    start = F.coalesce("last_spring_frost", F.make_date(F.col("year") - 1, F.lit(12), F.lit(31)))
    end = F.coalesce("first_autumn_frost", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    measured = is_complete(["max_temp", "min_temp"]) & (day > start) & (day < end)

    def grows(column: str) -> Column:
        return F.greatest(F.lit(GROWS_FROM), F.least(F.lit(GROWS_TO), F.col(column) / 10))

    return days.groupBy("station_id", "year").agg(
        F.first("last_spring_frost").alias("last_spring_frost"), F.first("first_autumn_frost").alias("first_autumn_frost"),
        F.first(F.date_diff(end, start) - 1).cast("bigint").alias("season_days"), F.count_if(measured).alias("measured_days"),
        F.sum(F.when(measured, (grows("max_temp") + grows("min_temp")) / 2 - GROWS_FROM)).alias("heat_units"))


def growing_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frost-free season of every stored station and year."""
    return season_of(tables.read_weather(spark, data_dir))


GROWING_SEASON_SQL = """
WITH d AS (SELECT station_id, year(date) AS year, date, CASE WHEN max_temp <> -9999 AND NOT isnan(max_temp) THEN max_temp / 10 END AS high,
                  CASE WHEN min_temp <> -9999 AND NOT isnan(min_temp) THEN min_temp / 10 END AS low FROM wx_store),
f AS (SELECT station_id, year, max(date) FILTER (low <= 0 AND month(date) <= 6) AS last_spring_frost,
             min(date) FILTER (low <= 0 AND month(date) > 6) AS first_autumn_frost FROM d GROUP BY ALL)
SELECT station_id, CAST(year AS INTEGER) AS year, last_spring_frost, first_autumn_frost,
       date_diff('day', coalesce(last_spring_frost, make_date(year - 1, 12, 31)), coalesce(first_autumn_frost, make_date(year + 1, 1, 1))) - 1 AS season_days,
       count(*) FILTER (inside) AS measured_days,
       sum((least(greatest(high, 10), 30) + least(greatest(low, 10), 30)) / 2 - 10) FILTER (inside) AS heat_units
FROM (SELECT *, high IS NOT NULL AND low IS NOT NULL AND date > coalesce(last_spring_frost, DATE '0001-01-01')
                AND date < coalesce(first_autumn_frost, DATE '9999-01-01') AS inside FROM d JOIN f USING (station_id, year))
GROUP BY ALL
"""


def left_out_estimates(predictors: np.ndarray, values: np.ndarray) -> list[tuple[float | None, int]]:
    """For every row an estimate of its value by least squares over all other rows with a value, and their number.

    Predictors are centred and scaled first, so their units have no influence. There is no estimate from fewer than
    ``MIN_FITTED_YEARS`` rows, or from rows that leave a coefficient open.
    """
    out = []
    for i, row in enumerate(predictors):
        use = ~np.isnan(values)
        use[i] = False
        x, n = predictors[use], int(use.sum())
        if n < MIN_FITTED_YEARS:
            out.append((None, n))
            continue
        middle, spread = x.mean(axis=0), x.std(axis=0)
        spread[spread <= 1e-12 * np.abs(middle)] = np.inf
        design = np.column_stack([np.ones(n), (x - middle) / spread])
        found, _, rank, _ = np.linalg.lstsq(design, values[use], rcond=1e-10)
        out.append((float(found @ np.append(1, (row - middle) / spread)) if rank == design.shape[1] else None, n))
    return out


def forecast(years: DataFrame) -> DataFrame:
    """Estimate the yield of each row of ``years`` (year, corn_yield and the mean weather) from all other years.

    There is one row per calendar year, so a single task fits them all, however many days the weather came from.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if rows.num_rows:
            x = np.column_stack([rows.column(c).to_numpy().astype(float) for c in PREDICTORS])
            estimates, fitted = zip(*left_out_estimates(x, rows.column("corn_yield").to_numpy().astype(float)))
            yield from pa.table([rows.column("year"), rows.column("corn_yield"), pa.array(estimates, pa.float64()), pa.array(fitted)],
                                ["year", "corn_yield", "expected_yield", "fitted_years"]).combine_chunks().to_batches()

    return (years.select("corn_yield", *PREDICTORS).repartition(1).sortWithinPartitions("year")
            .mapInArrow(fit, "year int, corn_yield double, expected_yield double, fitted_years long"))


def yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yield that each year's weather lets expect, for reported years without their own report."""
    return forecast(yield_weather_by_year(spark, data_dir).where("stations > 0"))
