"""Yearly per-station statistics with explicit missing-value semantics.

Three ways to treat the ``-9999`` marker are offered, because they give
different numbers and each has users:

* ``listwise`` drops a day when any of its three measures is missing (NULL and
  NaN count as missing too) and gives no row for a station-year without a
  complete day;
* ``max_gated`` gates both temperature means on ``max_temp`` and the total on
  ``precipitation``, so a ``-9999`` minimum on a valid-maximum day enters the
  minimum's mean;
* ``per_measure`` gates each measure on itself.

Every mode is one grouped aggregation: a partial aggregate before the shuffle
and a final one after it, so a station that holds a large share of all rows
costs no more than its number of years in shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclimate import schemas as S

MODES = ("listwise", "max_gated", "per_measure")


def is_missing(c: Column | str) -> Column:
    """True when a measure is NULL, NaN or the missing marker."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c) | (c == F.lit(S.MISSING))


def is_complete(measures=S.MEASURES) -> Column:
    """True when none of the measures is missing."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & ~is_missing(m)
    return cond


def drop_missing_rows(weather: DataFrame) -> DataFrame:
    """Keep only complete days."""
    return weather.where(is_complete())


def gated_measures(weather: DataFrame) -> DataFrame:
    """Measures gated the max-gated way: temperatures on ``max_temp``, precipitation on itself."""
    max_ok = F.col("max_temp") != F.lit(S.MISSING)
    return weather.select(
        "station_id", "date",
        F.when(max_ok, F.col("max_temp")).alias("max_temp_gated"),
        F.when(max_ok, F.col("min_temp")).alias("min_temp_gated"),
        F.when(F.col("precipitation") != F.lit(S.MISSING), F.col("precipitation")).alias("precipitation_gated"))


def _aggregate(df: DataFrame, max_v: Column, min_v: Column, precip_v: Column) -> DataFrame:
    return (df.groupBy("station_id", F.year("date").alias("year"))
              .agg(F.avg(max_v).alias("avg_max_temp"),
                   F.avg(min_v).alias("avg_min_temp"),
                   F.sum(precip_v).alias("total_precipitation")))


def yearly_stats(weather: DataFrame, missing: str = "listwise", dense: bool = False,
                 convert_units: bool = False) -> DataFrame:
    """Average max and min temperature and total precipitation per station and year.

    ``dense=True`` completes the result to every station times every year of
    the global range, with NULL measures where nothing qualifies.
    ``convert_units=True`` reports degrees Celsius and centimetres instead of
    the stored tenths.
    """
    if missing not in MODES:
        raise ValueError(f"missing must be one of {MODES}, got {missing!r}")
    if missing == "listwise":
        out = _aggregate(drop_missing_rows(weather), F.col("max_temp"), F.col("min_temp"), F.col("precipitation"))
    elif missing == "max_gated":
        max_ok = F.col("max_temp") != F.lit(S.MISSING)
        out = _aggregate(weather, F.when(max_ok, F.col("max_temp")), F.when(max_ok, F.col("min_temp")),
                         F.when(F.col("precipitation") != F.lit(S.MISSING), F.col("precipitation")))
    else:
        out = _aggregate(weather, *[F.when(~is_missing(m), F.col(m)) for m in S.MEASURES])
    if dense:
        out = fill_missing_years(station_year_grid(weather), out)
    if convert_units:
        out = to_documented_units(out)
    return out


def to_documented_units(stats: DataFrame) -> DataFrame:
    """Tenths of a degree to degrees, tenths of a millimetre to centimetres."""
    return stats.select(
        "station_id", "year",
        (F.col("avg_max_temp") / 10).alias("avg_max_temp_c"),
        (F.col("avg_min_temp") / 10).alias("avg_min_temp_c"),
        (F.col("total_precipitation") / 100).alias("total_precipitation_cm"))


def year_range(weather: DataFrame) -> DataFrame:
    """One row: the years of the earliest and latest day (NULLs for an empty table)."""
    return weather.agg(F.year(F.min("date")).alias("first_year"), F.year(F.max("date")).alias("last_year"))


def station_year_grid(weather: DataFrame) -> DataFrame:
    """Every distinct station with every year from the global first to last year.

    The bounds are scalar subqueries evaluated once, so each station row simply
    expands into its years; no join is needed.
    """
    bounds = year_range(weather)
    years = F.sequence(bounds.select("first_year").scalar(), bounds.select("last_year").scalar())
    return (weather.select("station_id").distinct()
                   .select("station_id", F.explode(years).alias("year")))


def fill_missing_years(grid: DataFrame, stats: DataFrame) -> DataFrame:
    """The grid with each station-year's statistics, NULL measures where it has none."""
    return grid.join(stats, S.STATS_KEY, "left").select(*S.STATS_PUBLIC)


def count_distinct(weather: DataFrame) -> DataFrame:
    """Exact numbers of distinct stations and distinct calendar years."""
    return weather.agg(F.count_distinct("station_id").alias("stations"),
                       F.count_distinct(F.year("date")).alias("years"))


def approx_stations_per_year(days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct stations per calendar year (HyperLogLog++)."""
    return (days.groupBy(F.year("date").alias("year"))
                .agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations")))
