"""What became of every uploaded object: announced, read, rejected and loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions import parsing as P
from agroclimate.operators.dedup import LINE_ORDER, keep_first
from agroclimate.plans import loads
from agroclimate.plans.routing import CREATED_PREFIX, object_path
from agroclimate.sources import landing, tables


def _counts(result: loads.LoadResult, winners: DataFrame, key: list[str]) -> DataFrame:
    """Per object the distinct lines a load read and rejected and the rows it appended from them."""
    lines = result.extra["typed"].select(*landing.LINE_ID, "reject_reason").dropDuplicates(landing.LINE_ID).groupBy("file_id").agg(
        F.count("*").alias("lines_read"), F.count("reject_reason").alias("lines_rejected"))
    added = (winners.select("file_id", *key).join(result.appended.select(*key), key, "left_semi")
             .groupBy("file_id").agg(F.count("*").alias("rows_added")))
    return lines.join(added, "file_id", "left")


def report(lines: DataFrame, arrivals: DataFrame, crop: loads.LoadResult, weather: loads.LoadResult) -> DataFrame:
    """One row per object that has lines or notifications, with the counts of the two loads."""
    stored = lines.groupBy("file_id").agg(F.min("file_path").alias("file_path"))
    created = F.col("event_name").startswith(CREATED_PREFIX)
    announced = arrivals.groupBy("file_id").agg(F.min(object_path(F.col("object_key"))).alias("announced_path"),
                                                F.min(F.when(created, F.col("event_time"))).alias("first_event_time"))
    first_years = keep_first(landing.accepted(crop.extra["typed"]), S.YIELD_KEY, LINE_ORDER)
    counts = _counts(crop, first_years, S.YIELD_KEY).unionByName(_counts(weather, weather.extra["increment"], S.WEATHER_KEY))
    loaded_as = (F.when(P.is_data_file("object_path", S.STATION_PREFIX, S.DATA_SUFFIX), "weather")
                 .when(P.is_data_file("object_path", S.YIELD_PREFIX, S.DATA_SUFFIX), "yield").otherwise("skip"))
    return (stored.join(announced, "file_id", "full_outer")
            .withColumn("object_path", F.coalesce("file_path", "announced_path")).join(counts, "file_id", "left")
            .select("file_id", "object_path", "first_event_time", loaded_as.alias("loaded_as"),
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines_read", "lines_rejected", "rows_added"))))


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yield and weather loads and report on every uploaded object."""
    crop, weather = loads.load_all(spark, data_dir)
    return report(tables.read_lines(spark, data_dir), tables.read_arrivals(spark, data_dir), crop, weather)
