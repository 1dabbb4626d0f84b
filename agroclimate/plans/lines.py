"""Jobs over the incoming landing lines: parsing, naming, checks and per-key deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions import parsing as P
from agroclimate.operators import merge
from agroclimate.operators.dedup import LINE_ORDER, keep_first, keep_last
from agroclimate.plans import incoming
from agroclimate.session import materialize, run_dir, small_splits
from agroclimate.sources import landing, tables
from agroclimate.sinks import files


def scan_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct station-file line with its station, typed values and reject reason."""
    return incoming.station_lines(spark, data_dir).select(
        "file_id", "file_path", "line_no", "station_id", "date", *S.MEASURES, "reject_reason")


def scan_yield_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct yield-file line with year, corn yield and reject reason."""
    return incoming.yield_lines(spark, data_dir).select(
        "file_id", "file_path", "line_no", "year", "corn_yield", "reject_reason")


def _station_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.distinct_lines(landing.station_file_lines(tables.read_lines(spark, data_dir)))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tab-separated pieces one to four of each station line, and the piece count."""
    parts = P.split_tabs("line")
    return _station_source(spark, data_dir).select(
        "file_id", "line_no", F.size(parts).alias("field_count"),
        *[P.piece(parts, i).alias(f"f{i}") for i in range(1, 5)])


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typing by position: each of the first four fields cast, NULL where it does not cast."""
    parts = P.split_tabs("line")
    return _station_source(spark, data_dir).select(
        "file_id", "line_no",
        P.compact_date(P.trimmed_piece(parts, 1)).alias("date"),
        *[P.decimal_or_null(P.trimmed_piece(parts, i + 2)).alias(m) for i, m in enumerate(S.MEASURES)])


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of each station line as text and as a date (NULL unless a real yyyyMMdd date)."""
    raw = F.btrim(P.piece(P.split_tabs("line"), 1), F.lit(" \r"))
    return _station_source(spark, data_dir).select(
        "file_id", "line_no", raw.alias("raw_date"), P.compact_date(raw).alias("date"))


def _station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.read_lines(spark, data_dir)
    return landing.station_file_lines(lines).select("file_path").distinct()


def station_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station file's station: its name without the final ``.txt``."""
    return _station_files(spark, data_dir).select("file_path", P.station_from_path("file_path").alias("station_id"))


def station_from_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station file's station by the stem rule: the name up to its first dot."""
    return _station_files(spark, data_dir).select("file_path", P.station_from_stem("file_path").alias("station_id"))


def quarantine(station: DataFrame, yields: DataFrame) -> DataFrame:
    """Rejected station and yield lines with their raw text and reason."""
    cols = ["file_id", "file_path", "line_no", "line", "reject_reason"]
    return landing.rejected(station).select(*cols).unionByName(landing.rejected(yields).select(*cols))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of rejected station and yield lines and return it as written.

    Station lines are filtered by the acceptance test before deduplication,
    so only the rejected ones are shuffled.
    """
    out = f"{run_dir(spark, 'quarantine')}/quarantine"
    lines = tables.read_lines(spark, data_dir)
    bad_station = landing.distinct_lines(landing.rejected_station_lines(landing.station_file_lines(lines)))
    q = quarantine(bad_station, incoming.yield_lines(spark, data_dir))
    return files.write_parquet(q, out)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that arrive on two or more distinct accepted lines, with line and file counts.

    Three shrinking aggregations, each combining map-side before its shuffle:
    copies of a line collapse first, then lines per file, then files per key,
    so even a key repeated on a large share of all lines moves few rows.
    The keys are written and returned as written, and a task reads few enough
    lines to hold their keys.
    """
    rows = incoming.keyed_station_rows(spark, data_dir)
    per_line = rows.select("station_id", "date", "file_id", "line_no").distinct()
    per_file = per_line.groupBy("station_id", "date", "file_id").agg(F.count(F.lit(1)).alias("lines"))
    repeated = (per_file.groupBy("station_id", "date")
                        .agg(F.sum("lines").alias("line_count"), F.count(F.lit(1)).alias("file_count"))
                        .where(F.col("line_count") > 1))
    with small_splits(spark):
        return materialize(repeated, "repeated-keys")


def _keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return incoming.keyed_station_rows(spark, data_dir)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first incoming line per station-day (earliest modification, then path, then line)."""
    return keep_first(_keyed_lines(spark, data_dir), S.WEATHER_KEY, LINE_ORDER).select(
        "station_id", "date", "file_id", "line_no", *S.MEASURES)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last incoming line per station-day (latest modification, then path, then line)."""
    return keep_last(_keyed_lines(spark, data_dir), S.WEATHER_KEY, LINE_ORDER).select(
        "station_id", "date", "file_id", "line_no", *S.MEASURES)


def mean_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean incoming corn yield per year over all accepted distinct lines, and their number."""
    rows = landing.accepted(incoming.yield_lines(spark, data_dir))
    return rows.groupBy("year").agg(F.avg("corn_yield").alias("corn_yield"),
                                    F.count(F.lit(1)).alias("line_count"))


def find_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted incoming lines whose station-day is not stored yet (all of them per new key)."""
    rows = incoming.distinct_accepted_rows(spark, data_dir)
    return merge.find_new_rows(rows, tables.read_weather(spark, data_dir), S.WEATHER_KEY).select(
        "file_id", "line_no", "station_id", "date", *S.MEASURES)


def match_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows whose key also arrives in the incoming lines."""
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)
    return merge.match_existing(stored, _keyed_lines(spark, data_dir), S.WEATHER_KEY)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows and incoming parsed rows together, every duplicate kept."""
    stored = tables.read_weather(spark, data_dir).select(F.lit("stored").alias("source"), *S.WEATHER_PUBLIC)
    rows = incoming.distinct_accepted_rows(spark, data_dir)
    return stored.unionByName(rows.select(F.lit("incoming").alias("source"), *S.WEATHER_PUBLIC))
