"""Route upload notifications to the weather load, the yield load or nothing, and run the routed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.sources import tables

CREATED_PREFIX = "ObjectCreated:"
ROUTES = [(S.STATION_PREFIX, "weather"), (S.YIELD_PREFIX, "yield")]


def object_path(key: F.Column) -> F.Column:
    """An object key decoded from its notification form: '+' is a space, %XX escapes are UTF-8 bytes."""
    return F.try_url_decode(key)


def route_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per created object: its path, target load, first notification time and whether
    statistics must be refreshed after its load. Removals route nothing; repeated notifications
    of an object count once."""
    created = arrivals.where(F.col("event_name").startswith(CREATED_PREFIX))
    per_file = created.groupBy("file_id").agg(
        F.min(object_path(F.col("object_key"))).alias("object_path"),
        F.min("event_time").alias("first_event_time"))
    target = F.lit("skip")
    for prefix, name in reversed(ROUTES):
        target = F.when(F.col("object_path").startswith(prefix), F.lit(name)).otherwise(target)
    return per_file.select("file_id", "object_path", target.alias("target"), "first_event_time",
                           (target == F.lit("weather")).alias("refresh_stats"))


def routed_lines(lines: DataFrame, routes: DataFrame, target: str) -> DataFrame:
    """Landing lines of the objects routed to ``target``."""
    ids = routes.where(F.col("target") == F.lit(target)).select("file_id")
    return lines.join(ids, "file_id", "left_semi")


def route_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing of every logged upload notification."""
    return route_arrivals(tables.read_arrivals(spark, data_dir))


def process_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loads the notifications ask for: yield objects first, then weather objects, then a
    statistics refresh of the station-years the weather objects touched. One audit row per table."""
    from agroclimate.plans import loads, merges
    from agroclimate.session import run_dir, run_timestamp
    from agroclimate.sinks import files

    out = run_dir(spark, "arrivals")
    routes = route_arrivals(tables.read_arrivals(spark, data_dir))
    lines = tables.read_lines(spark, data_dir)
    crop = loads.load_yield(routed_lines(lines, routes, "yield"),
                            tables.read_crop(spark, data_dir).select(*S.CROP_YIELD.fieldNames()),
                            f"{out}/crop_yield", f"{out}/quarantine")
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER.fieldNames())
    weather_lines = routed_lines(lines, routes, "weather")
    weather = loads.load_weather(weather_lines, stored, f"{out}/weather", f"{out}/quarantine")

    started = run_timestamp()
    current = stored.select(*S.WEATHER_PUBLIC).unionByName(weather.appended.select(*S.WEATHER_PUBLIC))
    touched = weather.extra["touched"]
    stored_stats = tables.read_stats(spark, data_dir)
    merged = merges.refresh_touched_stats(current, touched, stored_stats, started)
    written = files.write_parquet(merged, f"{out}/weather_stats")
    before = stored_stats.count()
    created = written.where(F.col("action") == "created").count()
    refreshed = loads.LoadResult("weather_stats", written, before, created, 0, 0, started, run_timestamp())
    return loads.audit_frame(spark, [crop, weather, refreshed])
