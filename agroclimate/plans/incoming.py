"""Shared building blocks of the load jobs: parsed incoming lines and the rows a load appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import merge
from agroclimate.operators.dedup import LINE_ORDER
from agroclimate.sources import landing, tables


def station_lines(spark: SparkSession, data_dir: str, distinct: bool = True, **kw) -> DataFrame:
    """Every station-file line of the landing data, parsed, with reject reasons."""
    return landing.scan_station_files(tables.read_lines(spark, data_dir), distinct=distinct, **kw)


def yield_lines(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Every yield-file line of the landing data, parsed, with reject reasons."""
    return landing.scan_yield_files(tables.read_lines(spark, data_dir), distinct=distinct)


def keyed_station_rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Accepted station lines for per-key work; repeated copies of a line are kept."""
    src = landing.station_file_lines(tables.read_lines(spark, data_dir), flat=kw.pop("flat", False))
    return landing.accepted_station_lines(src, **kw)


def distinct_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted station lines, one row per distinct line, parsed by the cheap acceptance test."""
    lines = landing.station_file_lines(tables.read_lines(spark, data_dir))
    return landing.distinct_lines(landing.accepted_station_lines(lines))


def weather_rows_to_append(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Parsed weather rows a load appends: first accepted line per new key, stored keys win.

    Repeated copies of a line collapse in the per-key step, so ``rows`` need
    not be deduplicated first.
    """
    return merge.insert_ignore(stored, rows, S.WEATHER_KEY, LINE_ORDER).select(*S.WEATHER_PUBLIC)


def with_audit(df: DataFrame, ts) -> DataFrame:
    """Set both audit timestamps to one run timestamp."""
    stamp = F.lit(ts).cast("timestamp")
    return df.select("*", stamp.alias("created_timestamp"), stamp.alias("updated_timestamp"))
