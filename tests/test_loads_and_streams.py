"""Loads append only new keys and are idempotent; streams give the batch result after a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate import session
from agroclimate.plans import loads
from agroclimate.session import run_dir
from agroclimate.sinks import tables as T
from agroclimate.sources import landing
from agroclimate.streaming import loads as stream

T0 = dt.datetime(2024, 1, 1)


def test_second_load_appends_nothing(spark, small_dir):
    lines = spark.read.schema(S.BUCKET_LINES).parquet(f"{small_dir}/bucket_lines.parquet")
    base = spark.read.parquet(f"{small_dir}/wx_store.parquet").select(*S.WEATHER.fieldNames())
    out = run_dir(spark, "test-load")
    first = loads.load_weather(lines, base, f"{out}/weather", f"{out}/quarantine")
    assert first.rows_added > 0
    table = T.read_loadable(spark, base, f"{out}/weather")
    assert table.groupBy(*S.WEATHER_KEY).count().where("count > 1").count() == 0
    second = loads.load_weather(lines, table, f"{out}/weather", f"{out}/quarantine")
    assert second.rows_added == 0
    assert second.rows_before == first.rows_after
    assert first.lines_read - first.lines_rejected - first.rows_added == first.lines_duplicate


def test_load_result_does_not_depend_on_split(spark, small_dir):
    lines = spark.read.schema(S.BUCKET_LINES).parquet(f"{small_dir}/bucket_lines.parquet")
    base = spark.read.parquet(f"{small_dir}/wx_store.parquet").select(*S.WEATHER.fieldNames())
    out = run_dir(spark, "test-split")
    a = loads.load_weather(lines, base, f"{out}/a", f"{out}/qa").appended.select(*S.WEATHER_PUBLIC)
    b = loads.load_weather(lines.repartition(13).orderBy(F.rand(3)), base, f"{out}/b",
                           f"{out}/qb").appended.select(*S.WEATHER_PUBLIC)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _landing(spark, folder, rows):
    spark.createDataFrame(rows, S.BUCKET_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_after_restart_and_late_file(spark):
    # Made-up objects: a late file with an older modification time arrives after a newer one.
    newer = [(2, "wx_data/2024/S.txt", T0 + dt.timedelta(days=5), 1, "20000101\t9\t9\t9"),
             (2, "wx_data/2024/S.txt", T0 + dt.timedelta(days=5), 2, "20000102\t8\t8\t8")]
    older = [(1, "wx_data/S.txt", T0, 1, "20000101\t1\t1\t1"),
             (1, "wx_data/S.txt", T0, 2, "bad line"),
             (1, "wx_data/S.txt", T0, 1, "20000101\t1\t1\t1")]
    base = spark.createDataFrame([("S", dt.date(2000, 1, 2), 0.0, 0.0, 0.0, T0, T0)], S.WEATHER)
    folder = tempfile.mkdtemp(prefix="agro-stream-")
    landing_dir, out = f"{folder}/landing", f"{folder}/out"
    _landing(spark, landing_dir, newer)
    stream.stream_load(spark, landing_dir, base, out, "weather", max_files_per_trigger=1)
    _landing(spark, landing_dir, older)
    stream.stream_load(spark, landing_dir, base, out, "weather", max_files_per_trigger=1)
    got = {(r.station_id, r.date): r.max_temp for r in stream.appended_rows(spark, out, "weather").collect()}
    assert got == {("S", dt.date(2000, 1, 1)): 1.0}
    audit = sorted((r.lines_read, r.lines_rejected, r.rows_added) for r in stream.batch_audit(spark, out).collect())
    assert audit == [(2, 0, 1), (2, 1, 0)]
    # A third run over the same files processes nothing new.
    stream.stream_load(spark, landing_dir, base, out, "weather", max_files_per_trigger=1)
    assert stream.appended_rows(spark, out, "weather").count() == 1

    up = f"{folder}/upsert"
    stream.stream_upsert(spark, landing_dir, base, up, max_files_per_trigger=1)
    table = {(r.station_id, r.date): r.max_temp for r in stream.upserted_table(spark, up, base).collect()}
    assert table == {("S", dt.date(2000, 1, 1)): 9.0, ("S", dt.date(2000, 1, 2)): 8.0}


def test_refreshed_statistics_do_not_depend_on_batches(spark):
    # Made-up objects: a later upload holds an earlier, incomplete version of the only complete day of 2000.
    complete = [(2, "wx_data/2024/S.txt", T0 + dt.timedelta(days=5), 1, "20000101\t9\t9\t9"),
                (2, "wx_data/2024/S.txt", T0 + dt.timedelta(days=5), 2, "20010101\t4\t2\t1")]
    incomplete = [(1, "wx_data/S.txt", T0, 1, "20000101\t1\t-9999\t1")]
    base = spark.createDataFrame([], S.WEATHER)
    results = []
    for batches in ([complete, incomplete], [complete + incomplete]):
        folder = tempfile.mkdtemp(prefix="agro-refresh-")
        for rows in batches:
            _landing(spark, f"{folder}/landing", rows)
            stream.stream_load(spark, f"{folder}/landing", base, f"{folder}/out", "weather",
                               after_batch=lambda b, i: stream.refresh_stats_batch(b, i, f"{folder}/out", base))
        for year in (1999, 2000):  # with and without a stored row for the year
            stored = spark.createDataFrame([("S", year, 5.0, 5.0, 5.0, T0, T0)], S.WEATHER_STATS)
            table = stream.stats_table(spark, f"{folder}/out", stored)
            results.append(sorted((r.year, r.avg_max_temp) for r in table.collect()))
    assert results == [[(1999, 5.0), (2001, 4.0)], [(2000, 5.0), (2001, 4.0)]] * 2


def test_refresh_knows_the_station_years_from_the_load(spark):
    # A made-up object. The refresh gets no lines, so it can't parse them a second time.
    base, folder = spark.createDataFrame([], S.WEATHER), tempfile.mkdtemp(prefix="agro-touched-")
    _landing(spark, f"{folder}/landing", [(1, "wx_data/S.txt", T0, 1, "20000101\t9\t9\t9")])
    stream.stream_load(spark, f"{folder}/landing", base, f"{folder}/out", "weather",
                       after_batch=lambda b, i: stream.refresh_stats_batch(b.limit(0), i, f"{folder}/out", base))
    table = stream.stats_table(spark, f"{folder}/out", spark.createDataFrame([], S.WEATHER_STATS))
    assert [(r.station_id, r.year, r.avg_max_temp) for r in table.collect()] == [("S", 2000, 9.0)]


def test_yield_stream_compares_only_lines_of_yield_files(spark, monkeypatch):
    # Made-up objects: one of each kind.
    compared, distinct = [], landing.distinct_lines
    monkeypatch.setattr(landing, "distinct_lines", lambda lines: compared.extend(r.file_path for r in lines.collect()) or distinct(lines))
    folder = tempfile.mkdtemp(prefix="agro-yields-")
    _landing(spark, f"{folder}/landing", [(1, "wx_data/S.txt", T0, 1, "20000101\t9\t9\t9"), (2, "yld_data/y.txt", T0, 1, "2000\t5")])
    stream.stream_load(spark, f"{folder}/landing", spark.createDataFrame([], S.CROP_YIELD), f"{folder}/out", "yield")
    assert compared == ["yld_data/y.txt"]
    assert [r.year for r in stream.appended_rows(spark, f"{folder}/out", "yield").collect()] == [2000]


def test_small_splits_give_tasks_less_to_read(spark, monkeypatch):
    name = "spark.sql.files.maxPartitionBytes"
    path, before = f"{run_dir(spark, 'test-splits')}/data", spark.conf.get(name)
    spark.range(0, 800, 1, 8).write.parquet(path)
    monkeypatch.setattr(session, "SPLIT_BYTES", 4096)
    usual = spark.read.parquet(path).rdd.getNumPartitions()
    with session.small_splits(spark):
        assert spark.read.parquet(path).rdd.getNumPartitions() == 8 > usual
    assert spark.conf.get(name) == before


def test_compaction_folds_the_log_into_a_new_base(spark):
    # Made-up objects for one station.
    folder = tempfile.mkdtemp(prefix="agro-compact-")
    landing_dir, out = f"{folder}/landing", f"{folder}/out"
    base = spark.createDataFrame([("S", dt.date(2000, 1, 2), 0.0, 0.0, 0.0, T0, T0)], S.WEATHER)
    _landing(spark, landing_dir, [(1, "wx_data/S.txt", T0, 1, "20000101\t1\t1\t1"),
                                  (1, "wx_data/S.txt", T0, 2, "20000102\t2\t2\t2")])
    stream.stream_load(spark, landing_dir, base, out, "weather")
    new_base = stream.compact(spark, base, stream.appended_rows(spark, out, "weather"), f"{folder}/base_v2")
    got = sorted((str(r.date), r.max_temp) for r in new_base.collect())
    assert got == [("2000-01-01", 1.0), ("2000-01-02", 0.0)]


def test_small_increment_probes_the_stored_table(spark, medium_dir):
    from agroclimate.session import materialize
    lines = spark.read.schema(S.BUCKET_LINES).parquet(f"{medium_dir}/bucket_lines.parquet")
    one_file = lines.where(F.col("file_id") == lines.where(F.col("file_path").startswith("wx_data/2024/"))
                           .agg(F.min("file_id")).scalar())
    small = materialize(one_file, "test-increment-lines")
    base = spark.read.parquet(f"{medium_dir}/wx_store.parquet").select(*S.WEATHER.fieldNames())
    out = run_dir(spark, "test-probe")
    probed = loads.load_weather(small, base, f"{out}/a", f"{out}/qa")
    # The increment was written once and is read back from the shared folder.
    assert "weather-increment" in probed.extra["increment"]._jdf.queryExecution().executedPlan().toString()
    direct = merge_direct(spark, small, base)
    got = probed.appended.select(*S.WEATHER_PUBLIC)
    assert got.exceptAll(direct).count() == 0 and direct.exceptAll(got).count() == 0


def merge_direct(spark, lines, base):
    from agroclimate.operators import merge
    from agroclimate.operators.dedup import LINE_ORDER, keep_first
    from agroclimate.sources import landing
    keyed = landing.accepted_station_lines(landing.station_file_lines(lines))
    first = keep_first(keyed, S.WEATHER_KEY, LINE_ORDER).select(*S.WEATHER_PUBLIC)
    return merge.find_new_rows(first, base, S.WEATHER_KEY)


def test_a_finished_step_leaves_no_shuffle_files(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session.dropped_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == "false"
    folders = [str(folder) for folder in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}
    before = files()
    session.materialize(spark.range(1000).repartition(3), "numbers")
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
