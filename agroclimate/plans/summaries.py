"""Reports from stored summaries of the weather table, to which a load adds its own.

Two summaries stand in for the days they were made of. The sums of a station-year's complete days give its
statistics, and those of new days are simply added. A sketch of a year's stations gives their estimated number, and
sketches of any years can be merged without counting a station twice. Both are made once for the stored table
and kept until its files change, so a later run reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import stats
from agroclimate.plans import incoming, loads, merges
from agroclimate.session import keeping
from agroclimate.sources import tables

RECENT_YEARS = 5


def yearly_sums(days: DataFrame) -> DataFrame:
    """(station_id, year, days, and a sum per measure) over complete days."""
    return stats.drop_missing_rows(days).groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), *(F.sum(m).alias(m) for m in S.MEASURES))


def stats_of_sums(sums: DataFrame) -> DataFrame:
    """Yearly statistics from any number of sums per station-year, each of other days."""
    total = sums.groupBy(*S.STATS_KEY).agg(*(F.sum(c).alias(c) for c in ("days", *S.MEASURES)))
    return total.select(*S.STATS_KEY, (F.col("max_temp") / F.col("days")).alias("avg_max_temp"),
                        (F.col("min_temp") / F.col("days")).alias("avg_min_temp"),
                        F.col("precipitation").alias("total_precipitation"))


def station_sketches(days: DataFrame) -> DataFrame:
    """(year, stations): a HyperLogLog sketch of the stations with days in each year."""
    return days.where("date IS NOT NULL").groupBy(F.year("date").alias("year")).agg(F.hll_sketch_agg("station_id").alias("stations"))


def _kept(spark: SparkSession, data_dir: str, summarise, label: str) -> DataFrame:
    return keeping(spark, tables.table_path(data_dir, "wx_store"))(summarise(tables.read_weather(spark, data_dir)), label)


def add_load_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and refresh the statistics that they touched, from sums instead of stored days.

    The result equals recomputing the touched station-years from all their days.
    """
    result = loads._weather_load(spark, data_dir)
    sums = _kept(spark, data_dir, yearly_sums, "station-year-sums").unionByName(yearly_sums(result.appended))
    fresh = stats_of_sums(sums.join(result.extra["touched"], S.STATS_KEY, "left_semi"))
    merged = merges.merge_stats(tables.read_stats(spark, data_dir), fresh, result.ended_at)
    return merges._write_stats(spark, merged, "added-stats")


def reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of stations that reported in each year, in the five years up to it, and ever until then.

    Stored days and accepted incoming lines count together. The two wider numbers merge the sketches of their years,
    one row per year; estimates are off by about 2 %.
    """
    new = station_sketches(incoming.keyed_station_rows(spark, data_dir))
    sketches = _kept(spark, data_dir, station_sketches, "station-sketches").unionByName(new)
    yearly = sketches.groupBy("year").agg(F.hll_union_agg("stations").alias("stations"))
    spans = {"stations": (0, 0), "stations_recently": (1 - RECENT_YEARS, 0), "stations_so_far": (Window.unboundedPreceding, 0)}
    return yearly.select("year", *(
        F.hll_sketch_estimate(F.hll_union_agg("stations").over(Window.orderBy("year").rangeBetween(*span))).alias(name)
        for name, span in spans.items()))
