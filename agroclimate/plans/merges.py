"""Keyed merges of incoming rows and fresh statistics into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import merge, stats
from agroclimate.operators.dedup import LINE_ORDER
from agroclimate.plans import incoming, loads
from agroclimate.session import run_dir, run_timestamp
from agroclimate.sinks import files
from agroclimate.sources import landing, tables

AUDIT = ("created_timestamp", "updated_timestamp")
TEMPERATURES = ["max_temp", "min_temp"]


def _station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incoming.keyed_station_rows(spark, data_dir)


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table after inserting only keys it lacks; stored rows and first lines win."""
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)
    new = merge.insert_ignore(stored, _station_rows(spark, data_dir), S.WEATHER_KEY, LINE_ORDER)
    return stored.unionByName(new.select(*S.WEATHER_PUBLIC))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yield table after upserting incoming yields by year (last line wins), with each row's action."""
    src = landing.accepted(incoming.yield_lines(spark, data_dir, distinct=False))
    target = tables.read_crop(spark, data_dir).select(*S.CROP_YIELD.fieldNames())
    merged = merge.upsert(target, src, S.YIELD_KEY, ["corn_yield"], LINE_ORDER, audit=AUDIT, now=run_timestamp())
    return merged.select("year", "corn_yield", "action")


def _weather_upsert(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    target = tables.read_weather(spark, data_dir).select(*S.WEATHER.fieldNames())
    return merge.upsert(target, _station_rows(spark, data_dir), S.WEATHER_KEY, TEMPERATURES, LINE_ORDER,
                        audit=AUDIT, **kw)


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table after upserting station lines on (station_id, date), updating temperatures only."""
    return _weather_upsert(spark, data_dir, now=run_timestamp()).select(*S.WEATHER_PUBLIC)


def upsert_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the composite-key upsert, matching station ids in any letter case."""
    return _weather_upsert(spark, data_dir, now=run_timestamp(),
                           case_insensitive=["station_id"]).select(*S.WEATHER_PUBLIC)


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which incoming keys the composite-key upsert created and which it updated."""
    merged = _weather_upsert(spark, data_dir, now=run_timestamp())
    changes = files.write_parquet(merged.where(F.col("action").isNotNull()).select("station_id", "date", "action"),
                                  f"{run_dir(spark, 'upsert-changes')}/changes")
    files.write_parquet(merge.change_counts(changes), f"{run_dir(spark, 'upsert-changes')}/totals")
    return changes


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit timestamps of every key after the composite-key upsert at one run timestamp."""
    return _weather_upsert(spark, data_dir, now=run_timestamp()).select(
        "station_id", "date", "created_timestamp", "updated_timestamp")


def merge_stats(stored: DataFrame, fresh: DataFrame, now) -> DataFrame:
    """The statistics table with fresh rows replacing all three measures of their keys or inserted."""
    return merge.upsert(stored.select(*S.WEATHER_STATS.fieldNames()), fresh, S.STATS_KEY, S.STAT_MEASURES,
                        order_by=None, audit=AUDIT, now=now)


def _write_stats(spark: SparkSession, merged: DataFrame, label: str) -> DataFrame:
    out = files.write_parquet(merged.select(*S.WEATHER_STATS.fieldNames()), f"{run_dir(spark, label)}/weather_stats")
    return out.select(*S.STATS_PUBLIC)


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store freshly computed complete-day statistics into the statistics table; return the table written."""
    fresh = stats.yearly_stats(tables.read_weather(spark, data_dir), missing="listwise")
    merged = merge_stats(tables.read_stats(spark, data_dir), fresh, run_timestamp())
    return _write_stats(spark, merged, "upsert-stats")


def analyze_weather_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, max-gated statistics for every station and year, upserted into the statistics table."""
    fresh = stats.yearly_stats(tables.read_weather(spark, data_dir), missing="max_gated", dense=True)
    merged = merge_stats(tables.read_stats(spark, data_dir), fresh, run_timestamp())
    return _write_stats(spark, merged, "analyze-local")


def refresh_touched_stats(weather: DataFrame, touched: DataFrame, stored_stats: DataFrame, now) -> DataFrame:
    """Recompute complete-day statistics of the touched station-years only and merge them.

    The weather rows are narrowed to the touched station-years before the
    aggregation; a touched station-year without complete days produces no
    fresh row, so its stored row (if any) stays.
    """
    days = weather.withColumn("year", F.year("date")).join(touched, S.STATS_KEY, "left_semi").drop("year")
    fresh = stats.yearly_stats(days, missing="listwise")
    return merge_stats(stored_stats, fresh, now)


def incremental_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, then refresh statistics of the station-years they touched."""
    result = loads._weather_load(spark, data_dir)
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)
    weather = stored.unionByName(result.appended.select(*S.WEATHER_PUBLIC))
    touched = result.extra["touched"]
    merged = refresh_touched_stats(weather, touched, tables.read_stats(spark, data_dir), result.ended_at)
    return _write_stats(spark, merged, "incremental-stats")
