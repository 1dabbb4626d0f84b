"""Data-quality reports over the stored weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import stats
from agroclimate.operators.ordering import with_positions
from agroclimate.sources import tables


def missing_value_report(weather: DataFrame) -> DataFrame:
    """Per station and year: stored days, days missing each measure, complete days and their share.

    One grouped aggregation with map-side combining, so a station holding a
    large share of the rows adds only one partial row per task and year.
    """
    missing = {m: stats.is_missing(m) for m in S.MEASURES}
    return (weather.groupBy("station_id", F.year("date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("days"),
                        *[F.count_if(missing[m]).alias(f"missing_{m}") for m in S.MEASURES],
                        F.count_if(stats.is_complete()).alias("complete_days"))
                   .withColumn("complete_share", F.col("complete_days") / F.col("days")))


def station_coverage(weather: DataFrame) -> DataFrame:
    """Per station: first and last stored day, days present, days missing in that span, longest gap.

    The longest gap needs each day's successor within its station. Rather
    than a window per station (one task for the busiest station), the days
    are numbered once in (station, date) order with range partitioning and
    each day is joined to the day numbered after it.
    """
    days = weather.select("station_id", "date").distinct()
    numbered = with_positions(days, ["station_id", "date"], name="_pos")
    nxt = numbered.select(F.col("station_id").alias("_next_station"), F.col("date").alias("_next_date"),
                          (F.col("_pos") - 1).alias("_pos"))
    pairs = (numbered.join(nxt, "_pos", "left")
                     .select("station_id", "date",
                             F.when(F.col("_next_station") == F.col("station_id"),
                                    F.datediff("_next_date", "date") - 1).alias("_gap")))
    return (pairs.groupBy("station_id")
                 .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                      F.count(F.lit(1)).alias("days_present"),
                      F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
                 .select("station_id", "first_day", "last_day", "days_present",
                         (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint")
                         .alias("days_missing"),
                         F.col("longest_gap").cast("bigint").alias("longest_gap")))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-measure counts per stored station-year."""
    return missing_value_report(tables.read_weather(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and gaps of every stored station."""
    return station_coverage(tables.read_weather(spark, data_dir))
