"""Load jobs: landing lines into the weather and yield tables, with quarantine and audit.

A load reads and parses the landing lines once and writes the typed rows.
From these it picks the first accepted line per key (earliest modification
time, then path, then line number), drops keys the table already holds and
appends the rest as a new load partition. Rejected lines go to a quarantine
folder with their reason. The numbers of appended and rejected rows come from
the writes themselves (``observe``), not from recomputation.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators import merge
from agroclimate.operators.dedup import LINE_ORDER, keep_first
from agroclimate.plans import incoming
from agroclimate.session import materialize, run_dir, run_timestamp
from agroclimate.sinks import files
from agroclimate.sinks import tables as T
from agroclimate.sources import files as files_in
from agroclimate.sources import landing, tables

QUARANTINE_COLUMNS = ["file_id", "file_path", "line_no", "line", "reject_reason"]


@dataclass
class LoadResult:
    """What one load did: the appended rows as stored, and its audit figures."""
    table_name: str
    appended: DataFrame
    rows_before: int
    rows_added: int
    lines_read: int
    lines_rejected: int
    started_at: _dt.datetime
    ended_at: _dt.datetime
    extra: dict = field(default_factory=dict)

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_added

    @property
    def lines_duplicate(self) -> int:
        return self.lines_read - self.lines_rejected - self.rows_added


def write_quarantine(parsed: DataFrame, path: str) -> dict[str, int]:
    """Write the rejected lines of ``parsed`` (distinct lines) and count what was read."""
    obs = Observation(f"quarantine_{uuid.uuid4().hex[:8]}")
    reason = F.col("reject_reason")
    (parsed.observe(obs, F.count(F.lit(1)).alias("lines_read"),
                    F.count_if(reason.isNotNull()).alias("lines_rejected"))
           .where(reason.isNotNull()).select(*QUARANTINE_COLUMNS)
           .write.mode("errorifexists").parquet(path))
    got = obs.get
    return {"lines_read": int(got["lines_read"]), "lines_rejected": int(got["lines_rejected"])}


def load_weather(lines: DataFrame, stored: DataFrame, loads_dir: str, quarantine_dir: str,
                 now: _dt.datetime | None = None, station: str = "path", flat: bool = False,
                 copies: bool = True) -> LoadResult:
    """Append new station-days from landing lines to a weather table.

    ``stored`` is the table as it stands (seven columns); ``loads_dir`` is the
    table's load folder. A rerun over the same lines appends nothing. Without
    ``copies`` no line is in ``lines`` twice, as when they come from files.
    """
    started = run_timestamp()
    now = now or started
    load_id = f"{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows_before = stored.count()
    parsed = landing.scan_station_files(lines, station=station, flat=flat, distinct=False)
    # Only rejected lines are needed as text again.
    typed = materialize(parsed.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))), "typed-lines")
    lines_read = (typed.select(*landing.LINE_ID).distinct() if copies else typed).count()
    bad = landing.distinct_lines(landing.rejected(typed)).select(*QUARANTINE_COLUMNS)
    lines_rejected = files.write_parquet_counted(bad, f"{quarantine_dir}/{load_id}")
    first = keep_first(landing.accepted(typed), S.WEATHER_KEY, LINE_ORDER)
    increment = materialize(first.select(*S.WEATHER_PUBLIC, *landing.LINE_ID), "weather-increment")
    new = merge.new_rows_of_increment(increment, stored, S.WEATHER_KEY)
    appended, added = T.append_load(incoming.with_audit(new.select(*S.WEATHER_PUBLIC), now), loads_dir, load_id)
    result = LoadResult("weather", appended, rows_before, added, lines_read, lines_rejected, started, run_timestamp())
    result.extra["typed"] = typed
    result.extra["increment"] = increment
    # Station-years with an accepted line, for refreshing their statistics.
    result.extra["touched"] = increment.select("station_id", F.year("date").alias("year")).distinct()
    return result


def yield_rows_to_append(stored: DataFrame, parsed: DataFrame, on_duplicate: str = "first") -> DataFrame:
    """Yield rows a load appends: per new year the first accepted line, or the mean of all of them."""
    ok = landing.accepted(parsed)
    if on_duplicate == "first":
        per_year = keep_first(ok, S.YIELD_KEY, LINE_ORDER).select("year", "corn_yield")
    elif on_duplicate == "mean":
        per_year = ok.groupBy("year").agg(F.avg("corn_yield").alias("corn_yield"))
    else:
        raise ValueError("on_duplicate must be 'first' or 'mean'")
    return merge.find_new_rows(per_year, stored, S.YIELD_KEY)


def load_yield(lines: DataFrame, stored: DataFrame, loads_dir: str, quarantine_dir: str,
               now: _dt.datetime | None = None, on_duplicate: str = "first") -> LoadResult:
    """Append new years from yield files to the yield table."""
    started = run_timestamp()
    now = now or started
    load_id = f"{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows_before = stored.count()
    typed = materialize(landing.scan_yield_files(lines), "typed-lines")
    counts = write_quarantine(typed, f"{quarantine_dir}/{load_id}")
    new = yield_rows_to_append(stored.select(*S.YIELD_KEY), typed, on_duplicate)
    appended, added = T.append_load(incoming.with_audit(new.select(*S.YIELD_PUBLIC), now), loads_dir, load_id)
    return LoadResult("crop_yield", appended, rows_before, added, counts["lines_read"], counts["lines_rejected"],
                      started, run_timestamp(), {"typed": typed})


def audit_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One audit row per load."""
    rows = [(r.table_name, r.rows_before, r.rows_added, r.rows_after, r.lines_rejected, r.started_at, r.ended_at)
            for r in results]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, "
                                       "rows_after bigint, rows_rejected bigint, started_at timestamp, "
                                       "ended_at timestamp")


def weather_audit_frame(spark: SparkSession, r: LoadResult) -> DataFrame:
    """The detailed audit row of one weather load."""
    elapsed = (r.ended_at - r.started_at).total_seconds()
    return spark.createDataFrame(
        [(r.rows_before, r.rows_added, r.rows_after, r.lines_read, r.lines_rejected, r.lines_duplicate,
          r.started_at, r.ended_at, elapsed)],
        "rows_before bigint, rows_added bigint, rows_after bigint, lines_read bigint, lines_rejected bigint, "
        "lines_duplicate bigint, started_at timestamp, ended_at timestamp, elapsed_seconds double")


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables. The stored tables are the base of each
# loadable table; loads, quarantine and audit go to a fresh folder of the run.


def write_audit(spark: SparkSession, results: list[LoadResult], path: str) -> None:
    """Keep the audit rows of a job beside its output."""
    audit_frame(spark, results).coalesce(1).write.mode("errorifexists").parquet(path)


def _weather_load(spark: SparkSession, data_dir: str, **kw) -> LoadResult:
    out = run_dir(spark, "weather-load")
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER.fieldNames())
    result = load_weather(tables.read_lines(spark, data_dir), stored, f"{out}/weather", f"{out}/quarantine", **kw)
    write_audit(spark, [result], f"{out}/audit")
    result.extra["run_dir"] = out
    return result


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every station file into the weather table; return the appended rows as stored."""
    return _weather_load(spark, data_dir).appended


def load_station_folder(spark: SparkSession, root: str, stored: DataFrame, out: str) -> DataFrame:
    """Load the station files of a folder into the weather table and tell what became of each of their lines.

    ``stored`` is the table as it stands; new rows, quarantine and audit go to folders under ``out``. Returns
    file_path, line_no, the parsed fields, reject_reason, and ``loaded``: true for the lines whose rows were appended.
    """
    result = load_weather(files_in.read_landing_files(spark, root), stored, f"{out}/weather", f"{out}/quarantine", copies=False)
    write_audit(spark, [result], f"{out}/audit")
    won = result.extra["increment"].join(result.appended.select(*S.WEATHER_KEY), S.WEATHER_KEY, "left_semi")
    lines = result.extra["typed"].join(won.select(*landing.LINE_ID, F.lit(True).alias("loaded")), landing.LINE_ID, "left")
    return lines.select("file_path", F.col("line_no").cast("long").alias("line_no"), *S.WEATHER_PUBLIC, "reject_reason",
                        F.coalesce("loaded", F.lit(False)).alias("loaded"))


def ingest_weather_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-path load: only files directly in ``wx_data/``, station named up to the first dot."""
    return _weather_load(spark, data_dir, station="stem", flat=True).appended


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row of a weather load: counts before and after, rejects, duplicates and timing."""
    return weather_audit_frame(spark, _weather_load(spark, data_dir))


def _yield_load(spark: SparkSession, data_dir: str, out: str, **kw) -> LoadResult:
    stored = tables.read_crop(spark, data_dir).select(*S.CROP_YIELD.fieldNames())
    result = load_yield(tables.read_lines(spark, data_dir), stored, f"{out}/crop_yield", f"{out}/quarantine", **kw)
    write_audit(spark, [result], f"{out}/audit/crop_yield")
    return result


def ingest_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yield files into the yield table (first value of a repeated year wins)."""
    return _yield_load(spark, data_dir, run_dir(spark, "yield-load")).appended


def ingest_yield_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yield files, averaging repeated years, appending only years not yet stored."""
    return _yield_load(spark, data_dir, run_dir(spark, "yield-load"), on_duplicate="mean").appended


def load_all(spark: SparkSession, data_dir: str) -> tuple[LoadResult, LoadResult]:
    """The yield load, then the weather load."""
    out = run_dir(spark, "load-all")
    crop = _yield_load(spark, data_dir, out)
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER.fieldNames())
    weather = load_weather(tables.read_lines(spark, data_dir), stored, f"{out}/weather", f"{out}/quarantine")
    write_audit(spark, [weather], f"{out}/audit/weather")
    return crop, weather


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yield load, then the weather load, in one job; one audit row per table."""
    return audit_frame(spark, list(load_all(spark, data_dir)))


def load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated station rows only when the weather table is empty; otherwise write nothing."""
    stored = tables.read_weather(spark, data_dir)
    if not stored.isEmpty():
        return spark.createDataFrame([], S.WEATHER).select(*S.WEATHER.fieldNames())
    out = run_dir(spark, "load-once")
    first = keep_first(incoming.keyed_station_rows(spark, data_dir), S.WEATHER_KEY, LINE_ORDER)
    rows = incoming.with_audit(first.select(*S.WEATHER_PUBLIC), run_timestamp())
    appended, _ = T.append_load(rows, f"{out}/weather", "initial")
    return appended
