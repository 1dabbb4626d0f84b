"""Jobs over the stored tables: scans, projections, filters, counts, ordering, pages and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions import keys, labels
from agroclimate.operators import filters, paging, stats
from agroclimate.operators.ordering import with_positions
from agroclimate.sources import tables

# The busiest station of the landing data, used by the example lookups.
EXAMPLE_STATION = "USW00009412"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored daily row with all seven columns."""
    return tables.read_weather(spark, data_dir).select(*S.WEATHER.fieldNames())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows with only their public columns, audit timestamps hidden."""
    return tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows whose three measures are all present."""
    return stats.drop_missing_rows(project_columns(spark, data_dir))


def mask_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored day with its measures gated as the max-gated statistics gate them."""
    return stats.gated_measures(tables.read_weather(spark, data_dir))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored day with its calendar year."""
    return tables.read_weather(spark, data_dir).select("station_id", "date", F.year("date").alias("year"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and emptiness of each stored table."""
    parts = [(name, tables.read_table(spark, data_dir, src))
             for name, src in [("weather", "wx_store"), ("weather_stats", "stats_store"), ("crop_yield", "crop_store")]]
    counted = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.select("table_name", "row_count", (F.col("row_count") == 0).alias("is_empty"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored stations, compared exactly."""
    return tables.read_weather(spark, data_dir).select("station_id").distinct()


def filter_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days for a lookup with a station id and an empty date (no date filter)."""
    return filters.filter_optional(project_columns(spark, data_dir), {"station_id": EXAMPLE_STATION, "date": ""})


def filter_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station's stored days in 2022."""
    return filters.filter_station_year(project_columns(spark, data_dir), EXAMPLE_STATION, 2022)


def get_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single stored day of one station on 2022-07-01; fails on none or several."""
    import datetime as _dt
    return filters.get_by_key(project_columns(spark, data_dir),
                              {"station_id": EXAMPLE_STATION, "date": _dt.date(2022, 7, 1)}, S.WEATHER_PUBLIC)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics in key order with their 1-based position."""
    st = tables.read_stats(spark, data_dir).select(*S.STATS_PUBLIC)
    ranked = with_positions(st, ["station_id", "year", *S.STAT_MEASURES])
    return ranked.select("position", *S.STATS_PUBLIC)


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 100 (size 10) of the stored daily rows in key order."""
    return paging.paginate(project_columns(spark, data_dir), S.WEATHER_KEY, page=100, per_page=10)


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and neighbours of page 100 (size 10) over the stored daily rows."""
    return paging.page_metadata(tables.read_weather(spark, data_dir), page=100, per_page=10)


def weather_row_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each stored day: station-date, then minimum, maximum and precipitation."""
    return tables.read_weather(spark, data_dir).select("station_id", "date", labels.weather_label().alias("label"))


def stats_row_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each stored statistics row, NULL printed as None."""
    return tables.read_stats(spark, data_dir).select("station_id", "year", labels.stats_label().alias("label"))


def yield_row_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each stored yield row."""
    return tables.read_crop(spark, data_dir).select("year", labels.yield_label().alias("label"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored statistics row as one JSON object, NULL fields kept."""
    return tables.read_stats(spark, data_dir).select("station_id", "year",
                                                     labels.row_json(S.STATS_PUBLIC).alias("json"))


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup parameters in key form: station lower-cased, year as an integer."""
    return tables.read_requests(spark, data_dir).select(
        "request_id", keys.station_key("station_id").alias("station_key"), keys.year_key("year").alias("year_key"))
