"""Declared schemas, keys and constants of the stored tables and the landing data."""

from __future__ import annotations

from pyspark.sql import types as T

# Marker for a missing measurement, in files and in stored tables alike.
MISSING = -9999.0

# Longest station id the weather tables accept.
MAX_STATION_ID_LENGTH = 30

# Largest year the yield table accepts (a non-negative small integer column).
MAX_YEAR = 32767

# Object-key prefixes of the landing bucket.
STATION_PREFIX = "wx_data/"
YIELD_PREFIX = "yld_data/"
DATA_SUFFIX = ".txt"

MEASURES = ["max_temp", "min_temp", "precipitation"]
STAT_MEASURES = ["avg_max_temp", "avg_min_temp", "total_precipitation"]
AUDIT_COLUMNS = ["created_timestamp", "updated_timestamp"]

WEATHER_KEY = ["station_id", "date"]
STATS_KEY = ["station_id", "year"]
YIELD_KEY = ["year"]

# Every line of every uploaded object, as the landing zone records it.
BUCKET_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEATHER = T.StructType([
    T.StructField("station_id", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("max_temp", T.DoubleType(), False),
    T.StructField("min_temp", T.DoubleType(), False),
    T.StructField("precipitation", T.DoubleType(), False),
    T.StructField("created_timestamp", T.TimestampType(), False),
    T.StructField("updated_timestamp", T.TimestampType(), False),
])

WEATHER_STATS = T.StructType([
    T.StructField("station_id", T.StringType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("avg_max_temp", T.DoubleType(), True),
    T.StructField("avg_min_temp", T.DoubleType(), True),
    T.StructField("total_precipitation", T.DoubleType(), True),
    T.StructField("created_timestamp", T.TimestampType(), False),
    T.StructField("updated_timestamp", T.TimestampType(), False),
])

CROP_YIELD = T.StructType([
    T.StructField("year", T.IntegerType(), False),
    T.StructField("corn_yield", T.DoubleType(), False),
    T.StructField("created_timestamp", T.TimestampType(), False),
    T.StructField("updated_timestamp", T.TimestampType(), False),
])

# Declared tables: name -> (schema, key).
TABLES = {
    "weather": (WEATHER, WEATHER_KEY),
    "weather_stats": (WEATHER_STATS, STATS_KEY),
    "crop_yield": (CROP_YIELD, YIELD_KEY),
}

WEATHER_PUBLIC = ["station_id", "date"] + MEASURES
STATS_PUBLIC = ["station_id", "year"] + STAT_MEASURES
YIELD_PUBLIC = ["year", "corn_yield"]
