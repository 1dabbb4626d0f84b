"""Corrections that a load ignores: days sent again with other values after they were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import stats
from agroclimate.operators.dedup import LINE_ORDER, keep_last
from agroclimate.plans import incoming
from agroclimate.session import run_dir
from agroclimate.sinks import files
from agroclimate.sources import tables


def corrected_days(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Stored days whose last sent values differ, with both: the measures as stored and as ``sent_<measure>``."""
    last = keep_last(sent, S.WEATHER_KEY, LINE_ORDER).select(*S.WEATHER_KEY, *(F.col(m).alias(f"sent_{m}") for m in S.MEASURES))
    same = F.lit(True)
    for m in S.MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"sent_{m}"))
    return stored.select(*S.WEATHER_PUBLIC).join(last, S.WEATHER_KEY).where(~same)


def impact(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Complete-day statistics of every station-year with a corrected day, as they are and with the sent values."""
    sent = corrected.select(*S.WEATHER_KEY, *(f"sent_{m}" for m in S.MEASURES), F.lit(True).alias("_corrected"))
    days = stored.select(*S.WEATHER_PUBLIC).join(sent, S.WEATHER_KEY, "left")
    fixed = F.col("_corrected").isNotNull()
    days = days.select("station_id", F.year("date").alias("year"), fixed.alias("_fixed"), *S.MEASURES, *(
        F.when(fixed, F.col(f"sent_{m}")).otherwise(F.col(m)).alias(f"new_{m}") for m in S.MEASURES))
    figures = []
    for name, measure, total in zip(S.STAT_MEASURES, S.MEASURES, (F.avg, F.avg, F.sum)):
        for state, prefix in (("old", ""), ("new", "new_")):
            complete = stats.is_complete([f"{prefix}{m}" for m in S.MEASURES])
            figures.append(total(F.when(complete, F.col(f"{prefix}{measure}"))).alias(f"{state}_{name}"))
    return days.groupBy(*S.STATS_KEY).agg(F.count_if("_fixed").alias("corrected_days"), *figures).where("corrected_days > 0")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections that loads ignore, and show what they would change in the yearly statistics.

    The list is written to a folder of the run; the stored table stays as it is.
    """
    stored = tables.read_weather(spark, data_dir)
    found = corrected_days(stored, incoming.keyed_station_rows(spark, data_dir))
    return impact(stored, files.write_parquet(found, f"{run_dir(spark, 'corrections')}/corrected_days"))
