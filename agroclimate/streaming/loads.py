"""Streaming loads of landing objects into the weather, yield and statistics tables.

The landing folder receives Parquet files of landing lines, each holding whole
objects. A file stream reads them with the declared schema; ``foreachBatch``
turns each micro-batch into per-batch outputs (see :mod:`log`), and the
stream's checkpoint remembers which files were processed, so a restart
resumes without reloading them.

The tables are kept as a fixed base plus a log of per-batch candidate rows,
resolved on read. Objects may arrive in any order, late and with old dates,
so a candidate never overwrites anything: the read picks, per key, the
candidate that wins under the line order (earliest for loads, latest for
upserts). The result is therefore the same for any grouping of objects into
batches, for replays and for restarts. Statistics refreshes recompute the
station-years a batch touched from the resolved weather table and log them;
the newest refresh of a station-year wins. A late line can make the only
complete day incomplete, so a refresh without complete days is logged as well:
it withdraws what earlier batches found, and the base row counts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclimate import schemas as S
from agroclimate.operators import merge, stats
from agroclimate.operators.dedup import LINE_ORDER, keep_first, keep_last
from agroclimate.session import run_timestamp
from agroclimate.sinks.tables import write_weather_layout
from agroclimate.sources import files, landing
from agroclimate.streaming import log

ORDER = ["_modified_at", "_file_path", "_line_no"]
QUARANTINE = ["file_id", "file_path", "line_no", "line", "reject_reason"]


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                 text_files: bool = False) -> DataFrame:
    """A stream of landing lines: Parquet files of landing lines with the declared schema, or, with
    ``text_files=True``, the raw station and yield files themselves as they arrive."""
    if text_files:
        return files.stream_landing_files(spark, landing_dir, max_files_per_trigger)
    reader = spark.readStream.schema(S.BUCKET_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())


def _sized(df: DataFrame) -> DataFrame:
    """Cache a batch-sized frame and fill it, so the planner knows its real size.

    Frames built from a micro-batch carry no size estimate; once cached, a
    small one is broadcast into joins with the stored tables, which are then
    scanned but never shuffled.
    """
    df = df.persist()
    df.count()
    return df


def _of_stations(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of a batch's few stations. Their ids are broadcast, so that a stored table is scanned, but not shuffled whole."""
    return rows.join(stations, "station_id", "left_semi")


def _ordered(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return rows.select(*keys, *values, *[F.col(c).alias(f"_{c}") for c in LINE_ORDER])


# ---------------------------------------------------------------------------
# Weather and yield loads: first line per key wins, stored keys win.


def _load_batch(batch: DataFrame, batch_id: int, out: str, base_keys: DataFrame, kind: str) -> None:
    spark = batch.sparkSession
    if log.committed(spark, f"{out}/audit", batch_id):
        return
    now = run_timestamp()
    stamp = F.lit(now).cast("timestamp")
    if kind == "weather":
        parsed = landing.scan_station_files(batch)
        keys, values = S.WEATHER_KEY, S.MEASURES
    else:
        parsed = landing.scan_yield_files(batch)
        keys, values = S.YIELD_KEY, ["corn_yield"]
    parsed = parsed.persist()
    first = _sized(_ordered(keep_first(landing.accepted(parsed), keys, LINE_ORDER), keys, values))
    stations = _sized(first.select(keys[0]).distinct())
    try:
        if kind == "weather":
            base_keys = _of_stations(base_keys, stations)
            # Station-years with an accepted line, for refreshing their statistics.
            log.write_batch(first.select("station_id", F.year("date").alias("year")).distinct(), f"{out}/touched", batch_id)
        candidates = merge.new_rows_of_increment(first, base_keys, keys)
        log.write_batch(candidates.select("*", stamp.alias("batch_time")), f"{out}/candidates", batch_id)
        log.write_batch(landing.rejected(parsed).select(*QUARANTINE), f"{out}/quarantine", batch_id)
        # Keys this batch added: candidates whose key no earlier batch had appended.
        written = log.read_log(spark, f"{out}/candidates", candidate_schema(kind))
        mine = written.where(F.col("batch") == F.lit(batch_id)).select(*keys).distinct()
        earlier = written.where(F.col("batch") < F.lit(batch_id)).select(*keys)
        added = merge.new_rows_of_increment(mine, earlier, keys).agg(F.count(F.lit(1))).scalar()
        counts = parsed.agg(F.count(F.lit(1)).alias("lines_read"),
                            F.count_if(F.col("reject_reason").isNotNull()).alias("lines_rejected"),
                            added.alias("rows_added"), stamp.alias("batch_time"))
        log.write_batch(counts, f"{out}/audit", batch_id)
    finally:
        stations.unpersist()
        first.unpersist()
        parsed.unpersist()


def batch_audit(spark: SparkSession, out: str) -> DataFrame:
    """Lines read and rejected and rows added by each load batch."""
    schema = T.StructType([T.StructField("lines_read", T.LongType()), T.StructField("lines_rejected", T.LongType()),
                           T.StructField("rows_added", T.LongType()), T.StructField("batch_time", T.TimestampType())])
    return log.one_attempt(log.read_log(spark, f"{out}/audit", schema))


def candidate_schema(kind: str) -> T.StructType:
    if kind == "weather":
        fields = [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())] + \
                 [T.StructField(m, T.DoubleType()) for m in S.MEASURES]
    else:
        fields = [T.StructField("year", T.IntegerType()), T.StructField("corn_yield", T.DoubleType())]
    return T.StructType(fields + [T.StructField("_modified_at", T.TimestampType()),
                                  T.StructField("_file_path", T.StringType()),
                                  T.StructField("_line_no", T.IntegerType()),
                                  T.StructField("batch_time", T.TimestampType())])


def appended_rows(spark: SparkSession, out: str, kind: str, station_years: DataFrame | None = None) -> DataFrame:
    """The rows the stream appended so far: per key the winning candidate, with its batch's time.

    With ``station_years`` only the weather rows of those, which are picked out before candidates are ranked.
    """
    keys, values = (S.WEATHER_KEY, S.MEASURES) if kind == "weather" else (S.YIELD_KEY, ["corn_yield"])
    cands = log.read_log(spark, f"{out}/candidates", candidate_schema(kind))
    if station_years is not None:
        cands = cands.withColumn("year", F.year("date")).join(station_years, S.STATS_KEY, "left_semi")
    # A replayed batch can leave two identical attempts; the earlier one wins.
    win = keep_first(cands, keys, ORDER + ["batch_time"])
    return win.select(*keys, *values, F.col("batch_time").alias("created_timestamp"),
                      F.col("batch_time").alias("updated_timestamp"))


def stream_load(spark: SparkSession, landing_dir: str, base: DataFrame, out: str, kind: str = "weather",
                max_files_per_trigger: int | None = None,
                after_batch: Callable[[DataFrame, int], None] | None = None, text_files: bool = False) -> None:
    """Run the load stream over whatever has landed; resumable through ``out/checkpoint``."""
    keys = S.WEATHER_KEY if kind == "weather" else S.YIELD_KEY
    base_keys = base.select(*keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load_batch(batch, batch_id, out, base_keys, kind)
        if after_batch is not None:
            after_batch(batch, batch_id)

    run(read_landing(spark, landing_dir, max_files_per_trigger, text_files), f"{out}/checkpoint", handle)


# ---------------------------------------------------------------------------
# Statistics refresh after each weather batch.


TOUCHED = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("year", T.IntegerType())])


def _stats_schema() -> T.StructType:
    return T.StructType([T.StructField("station_id", T.StringType()), T.StructField("year", T.IntegerType())]
                        + [T.StructField(m, T.DoubleType()) for m in S.STAT_MEASURES]
                        + [T.StructField("withdrawn", T.BooleanType()), T.StructField("batch_time", T.TimestampType())])


def refresh_stats_batch(batch: DataFrame, batch_id: int, out: str, base_weather: DataFrame) -> None:
    """Recompute complete-day statistics of the station-years this batch touched, from the whole table.

    The batch must have been loaded: its load tells the station-years, so its lines are not parsed again.
    """
    spark = batch.sparkSession
    if log.committed(spark, f"{out}/stats_updates", batch_id):
        return
    now = run_timestamp()
    touched = _sized(log.read_log(spark, f"{out}/touched", TOUCHED).where(F.col("batch") == batch_id).select(*S.STATS_KEY).distinct())
    try:
        stored = base_weather.select(*S.WEATHER_PUBLIC, F.year("date").alias("year")).join(touched, S.STATS_KEY, "left_semi")
        days = stored.select(*S.WEATHER_PUBLIC).unionByName(
            appended_rows(spark, out, "weather", touched).select(*S.WEATHER_PUBLIC))
        fresh = stats.yearly_stats(days, missing="listwise").withColumn("withdrawn", F.lit(False))
        fresh = touched.join(fresh, S.STATS_KEY, "left").fillna(True, ["withdrawn"])
        log.write_batch(fresh.select("*", F.lit(now).cast("timestamp").alias("batch_time")),
                        f"{out}/stats_updates", batch_id)
    finally:
        touched.unpersist()


def stats_table(spark: SparkSession, out: str, base_stats: DataFrame) -> DataFrame:
    """The statistics table: the base with each refreshed station-year's newest row."""
    updates = log.read_log(spark, f"{out}/stats_updates", _stats_schema())
    newest = keep_last(updates, S.STATS_KEY, ["batch"]).where("not withdrawn")
    first_time = updates.where("not withdrawn").groupBy(*S.STATS_KEY).agg(F.min("batch_time").alias("_first_time"))
    fresh = newest.join(first_time, S.STATS_KEY).select(
        *S.STATS_KEY, *[F.col(m).alias(f"_n_{m}") for m in S.STAT_MEASURES], "batch_time", "_first_time",
        F.lit(True).alias("_new"))
    t = base_stats.select(*S.WEATHER_STATS.fieldNames(), F.lit(True).alias("_old"))
    j = t.join(fresh, S.STATS_KEY, "full_outer")
    new = F.coalesce(F.col("_new"), F.lit(False))
    old = F.coalesce(F.col("_old"), F.lit(False))
    return j.select(
        *S.STATS_KEY, *[F.when(new, F.col(f"_n_{m}")).otherwise(F.col(m)).alias(m) for m in S.STAT_MEASURES],
        F.when(old, F.col("created_timestamp")).otherwise(F.col("_first_time")).alias("created_timestamp"),
        F.when(new, F.col("batch_time")).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"))


# ---------------------------------------------------------------------------
# Upsert stream: last line per key wins, and it replaces the stored measures.


def _upsert_batch(batch: DataFrame, batch_id: int, out: str, base_keys: DataFrame) -> None:
    spark = batch.sparkSession
    if log.committed(spark, f"{out}/counts", batch_id):
        return
    now = run_timestamp()
    ok = landing.accepted_station_lines(landing.station_file_lines(batch))
    last = _sized(_ordered(keep_last(ok, S.WEATHER_KEY, LINE_ORDER), S.WEATHER_KEY, S.MEASURES))
    stations = _sized(last.select("station_id").distinct())
    try:
        log.write_batch(last.select("*", F.lit(now).cast("timestamp").alias("batch_time")),
                        f"{out}/candidates", batch_id)
        earlier = log.read_log(spark, f"{out}/candidates", candidate_schema("weather")) \
            .where(F.col("batch") < F.lit(batch_id)).select(*S.WEATHER_KEY)
        batch_keys = last.select(*S.WEATHER_KEY)
        hits = _of_stations(base_keys.unionByName(earlier), stations).join(batch_keys, S.WEATHER_KEY, "left_semi")
        known = hits.distinct().select(*S.WEATHER_KEY, F.lit(True).alias("_known"))
        flagged = last.join(known, S.WEATHER_KEY, "left")
        counts = flagged.agg(F.count_if(F.col("_known").isNull()).alias("created"),
                             F.count_if(F.col("_known").isNotNull()).alias("updated"),
                             F.lit(now).cast("timestamp").alias("batch_time"))
        log.write_batch(counts, f"{out}/counts", batch_id)
    finally:
        stations.unpersist()
        last.unpersist()


def upserted_table(spark: SparkSession, out: str, base: DataFrame) -> DataFrame:
    """The weather table after the upsert stream: the newest line per key replaces the measures."""
    cands = log.read_log(spark, f"{out}/candidates", candidate_schema("weather"))
    win = keep_last(cands, S.WEATHER_KEY, ORDER)
    first_time = cands.groupBy(*S.WEATHER_KEY).agg(F.min("batch_time").alias("_first_time"))
    fresh = win.join(first_time, S.WEATHER_KEY).select(
        *S.WEATHER_KEY, *[F.col(m).alias(f"_n_{m}") for m in S.MEASURES], "batch_time", "_first_time",
        F.lit(True).alias("_new"))
    t = base.select(*S.WEATHER.fieldNames(), F.lit(True).alias("_old"))
    j = t.join(fresh, S.WEATHER_KEY, "full_outer")
    new = F.coalesce(F.col("_new"), F.lit(False))
    old = F.coalesce(F.col("_old"), F.lit(False))
    return j.select(
        *S.WEATHER_KEY, *[F.when(new, F.col(f"_n_{m}")).otherwise(F.col(m)).alias(m) for m in S.MEASURES],
        F.when(old, F.col("created_timestamp")).otherwise(F.col("_first_time")).alias("created_timestamp"),
        F.when(new, F.col("batch_time")).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"))


def stream_upsert(spark: SparkSession, landing_dir: str, base: DataFrame, out: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Run the upsert stream over whatever has landed; resumable through ``out/checkpoint``."""
    base_keys = base.select(*S.WEATHER_KEY)
    run(read_landing(spark, landing_dir, max_files_per_trigger), f"{out}/checkpoint",
        lambda batch, batch_id: _upsert_batch(batch, batch_id, out, base_keys))


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Created and updated keys reported by each upsert batch."""
    schema = T.StructType([T.StructField("created", T.LongType()), T.StructField("updated", T.LongType()),
                           T.StructField("batch_time", T.TimestampType())])
    return log.one_attempt(log.read_log(spark, f"{out}/counts", schema))


# ---------------------------------------------------------------------------
# Compaction: fold the resolved log into a new base so readers stop resolving it.


def compact(spark: SparkSession, base: DataFrame, resolved: DataFrame, target: str) -> DataFrame:
    """Write base rows plus resolved stream rows as a new base table at ``target``.

    ``resolved`` is :func:`appended_rows` (loads) or :func:`upserted_table`
    (upserts). Start the next stream with the returned table as its base and a
    new output folder; the old base and log stay untouched, so a failed
    compaction loses nothing.
    """
    weather = "station_id" in resolved.columns
    keys = S.WEATHER_KEY if weather else S.YIELD_KEY
    if "action" in resolved.columns:
        resolved = resolved.drop("action")
    cols = [c for c in base.columns if c != "year"]
    merged = base.select(*cols).join(resolved.select(*keys), keys, "left_anti").unionByName(resolved.select(*cols))
    if weather:
        return write_weather_layout(merged, target).select(*cols)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
