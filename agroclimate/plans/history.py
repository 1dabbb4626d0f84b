"""Every version of a station's day, and one id for stations that were uploaded under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions.keys import station_key
from agroclimate.operators.dedup import keep_first
from agroclimate.plans import incoming, loads
from agroclimate.plans.reference_sql import INGEST_WEATHER, STATION_LINES
from agroclimate.session import run_dir, small_splits
from agroclimate.sinks import files
from agroclimate.sources import tables


def versions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The values that each day had one after another: first the stored ones, then those of every upload.

    ``rows`` are accepted station lines. Of lines with the same modification time the last one counts. A version lasts
    until an upload with other values; one that only repeats them, such as a resent history, makes none.
    """
    value = F.struct(*S.MEASURES, "file_id")
    sent = (rows.groupBy(*S.WEATHER_KEY, "modified_at").agg(F.max_by(value, F.struct("file_path", "line_no")).alias("_last"))
            .select(*S.WEATHER_KEY, "_last.*", F.col("modified_at").alias("valid_from")))
    none = {"file_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")}
    all_ = stored.select(*S.WEATHER_PUBLIC).withColumns(none).unionByName(sent)
    order = Window.partitionBy(*S.WEATHER_KEY).orderBy(F.asc_nulls_first("valid_from"))
    same = F.row_number().over(order) > 1
    for measure in S.MEASURES:
        same = same & F.col(measure).eqNullSafe(F.lag(measure).over(order))
    new = all_.withColumn("_same", same).where("not _same")
    return new.select(*S.WEATHER_KEY, F.row_number().over(order).cast("bigint").alias("version"), *S.MEASURES, "valid_from",
                      F.lead("valid_from").over(order).alias("valid_to"), "file_id")


def measurement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all stored and uploaded days to a new table and return it."""
    history = versions(tables.read_weather(spark, data_dir), incoming.keyed_station_rows(spark, data_dir))
    return files.write_parquet(history, f"{run_dir(spark, 'history')}/measurement_history")


MEASUREMENT_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({STATION_LINES}) WHERE reject_reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, date, modified_at ORDER BY file_path DESC, line_no DESC) = 1),
a AS (SELECT station_id, date, max_temp, min_temp, precipitation, modified_at AS valid_from, file_id FROM s UNION ALL
      SELECT station_id, date, max_temp, min_temp, precipitation, NULL, NULL FROM wx_store),
c AS (SELECT * FROM a WINDOW w AS (PARTITION BY station_id, date ORDER BY valid_from NULLS FIRST)
      QUALIFY row_number() OVER w = 1 OR max_temp <> lag(max_temp) OVER w OR min_temp <> lag(min_temp) OVER w
              OR precipitation <> lag(precipitation) OVER w)
SELECT station_id, date, row_number() OVER w AS version, max_temp, min_temp, precipitation, valid_from, lead(valid_from) OVER w AS valid_to, file_id
FROM c WINDOW w AS (PARTITION BY station_id, date ORDER BY valid_from NULLS FIRST)
"""


def one_spelling(weather: DataFrame) -> DataFrame:
    """Give the days of a station that appears in several letter cases the spelling that most of its rows have.

    Where several spellings have a day, the row of the best one among them stays whole. ``stored_as`` tells which it was.
    """
    best = Window.partitionBy("_key").orderBy(F.desc("_rows"), "stored_as")
    spellings = weather.groupBy(F.col("station_id").alias("stored_as")).agg(F.count(F.lit(1)).alias("_rows"))
    spellings = spellings.withColumn("_key", station_key("stored_as")).select(
        "stored_as", F.first("stored_as").over(best).alias("station_id"), F.row_number().over(best).alias("_place"))
    rows = weather.select(F.col("station_id").alias("stored_as"), "date", *S.MEASURES).join(spellings, "stored_as")
    return keep_first(rows, S.WEATHER_KEY, ["_place", *S.MEASURES]).select(*S.WEATHER_PUBLIC, "stored_as")


def merge_station_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station files, then write the weather table with one id for each station."""
    with small_splits(spark):
        appended = loads.ingest_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)
        weather = tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC).unionByName(appended)
        return files.write_parquet(one_spelling(weather), f"{run_dir(spark, 'spellings')}/weather")


MERGE_STATION_SPELLINGS_SQL = f"""
WITH t AS (SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store UNION ALL
           SELECT station_id, date, max_temp, min_temp, precipitation FROM ({INGEST_WEATHER})),
n AS (SELECT station_id AS stored_as, first(station_id) OVER w AS station_id, row_number() OVER w AS place
      FROM (SELECT station_id, count(*) AS n FROM t GROUP BY ALL) WINDOW w AS (PARTITION BY lower(station_id) ORDER BY n DESC, station_id))
SELECT n.station_id, date, max_temp, min_temp, precipitation, stored_as FROM t JOIN n ON t.station_id = stored_as
QUALIFY row_number() OVER (PARTITION BY n.station_id, date ORDER BY place) = 1
"""
