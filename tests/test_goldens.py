"""Small worked examples: missing-value modes, keyed writes, pages, labels and JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions import labels
from agroclimate.operators import filters, merge, stats

D = dt.date


def weather(spark, rows):
    return spark.createDataFrame(rows, "station_id string, date date, max_temp double, min_temp double, "
                                       "precipitation double")


@pytest.fixture()
def days(spark):
    return weather(spark, [
        ("A", D(1985, 1, 1), 100.0, 0.0, 10.0),
        ("A", D(1985, 1, 2), 200.0, -9999.0, 20.0),
        ("A", D(1985, 1, 3), -9999.0, 50.0, 30.0),
        ("A", D(1985, 1, 4), 300.0, 100.0, -9999.0),
        ("A", D(1987, 6, 1), 250.0, 150.0, 0.0),
        ("B", D(1986, 3, 1), -9999.0, -9999.0, -9999.0),
        ("B", D(1987, 3, 1), -10.0, -50.0, -9999.0),
    ])


def as_map(df):
    return {(r.station_id, r.year): (r.avg_max_temp, r.avg_min_temp, r.total_precipitation) for r in df.collect()}


def test_listwise_drops_incomplete_days_and_empty_groups(days):
    assert as_map(stats.yearly_stats(days, "listwise")) == {
        ("A", 1985): (100.0, 0.0, 10.0), ("A", 1987): (250.0, 150.0, 0.0)}


def test_max_gated_dense_grid(days):
    got = as_map(stats.yearly_stats(days, "max_gated", dense=True))
    assert got == {
        ("A", 1985): (200.0, -3299.6666666666665, 60.0), ("A", 1986): (None, None, None),
        ("A", 1987): (250.0, 150.0, 0.0), ("B", 1985): (None, None, None),
        ("B", 1986): (None, None, None), ("B", 1987): (-10.0, -50.0, None)}


def test_per_measure(days):
    assert as_map(stats.yearly_stats(days, "per_measure")) == {
        ("A", 1985): (200.0, 50.0, 60.0), ("A", 1987): (250.0, 150.0, 0.0),
        ("B", 1986): (None, None, None), ("B", 1987): (-10.0, -50.0, None)}


def test_nan_and_null_count_as_missing(spark):
    df = weather(spark, [("A", D(2000, 1, 1), float("nan"), 1.0, 1.0), ("A", D(2000, 1, 2), 5.0, None, 1.0),
                         ("A", D(2000, 1, 3), 7.0, 3.0, 2.0)])
    assert as_map(stats.yearly_stats(df, "listwise")) == {("A", 2000): (7.0, 3.0, 2.0)}


def test_converted_units(days):
    got = {(r.station_id, r.year): (r.avg_max_temp_c, r.total_precipitation_cm)
           for r in stats.yearly_stats(days, "listwise", convert_units=True).collect()}
    assert got == {("A", 1985): (10.0, 0.1), ("A", 1987): (25.0, 0.0)}


def test_empty_table_gives_empty_grid_and_null_range(spark):
    empty = weather(spark, [])
    assert stats.station_year_grid(empty).count() == 0
    assert stats.year_range(empty).collect()[0] == (None, None)
    assert stats.yearly_stats(empty, "max_gated", dense=True).count() == 0


def test_grid_has_stations_times_years(days):
    grid = stats.station_year_grid(days)
    assert grid.count() == 2 * 3


# Keyed writes: the target is (a, 1, old), (b, 2, old); the input arrives in order.
KV = "key string, value double, note string, seq int"


@pytest.fixture()
def kv(spark):
    target = spark.createDataFrame([("a", 1.0, "old"), ("b", 2.0, "old")], "key string, value double, note string")
    source = spark.createDataFrame([("a", 10.0, "new", 1), ("a", None, "new", 2), ("B", 20.0, "new", 3),
                                    ("c", 30.0, "new", 4), ("c", 31.0, "new", 5)], KV)
    return target, source


def table(df):
    return sorted((r.key, r.value, r.note) for r in df.collect())


def test_insert_ignore(kv):
    target, source = kv
    new = merge.insert_ignore(target, source, ["key"], ["seq"]).select("key", "value", "note")
    assert table(target.unionByName(new)) == [("B", 20.0, "new"), ("a", 1.0, "old"), ("b", 2.0, "old"),
                                              ("c", 30.0, "new")]


def test_upsert_last_wins_and_null_is_a_value(kv):
    target, source = kv
    merged = merge.upsert(target, source, ["key"], ["value"], ["seq"])
    assert table(merged) == [("B", 20.0, "new"), ("a", None, "old"), ("b", 2.0, "old"), ("c", 31.0, "new")]
    counts = {r.action: r.keys for r in merge.change_counts(merged).collect()}
    assert counts == {"created": 2, "updated": 1}


def test_upsert_case_insensitive(kv):
    target, source = kv
    merged = merge.upsert(target, source, ["key"], ["value"], ["seq"], case_insensitive=["key"])
    assert table(merged) == [("a", None, "old"), ("b", 20.0, "old"), ("c", 31.0, "new")]


def test_upsert_case_insensitive_fails_on_ambiguous_target(spark, kv):
    _, source = kv
    target = spark.createDataFrame([("a", 1.0, "old"), ("A", 2.0, "old")], "key string, value double, note string")
    with pytest.raises(Exception, match="case-insensitive"):
        merge.upsert(target, source, ["key"], ["value"], ["seq"], case_insensitive=["key"]).collect()


@pytest.mark.parametrize("fields", [[], ["nope"], ["key"]])
def test_upsert_rejects_bad_update_fields(kv, fields):
    target, source = kv
    with pytest.raises(ValueError):
        merge.upsert(target, source, ["key"], fields, ["seq"])


def test_upsert_empty_source_is_a_no_op(spark, kv):
    target, _ = kv
    empty = spark.createDataFrame([], KV)
    merged = merge.upsert(target, empty, ["key"], ["value"], ["seq"])
    assert table(merged) == table(target)
    assert merged.where(F.col("action").isNotNull()).count() == 0


def test_upsert_audit_times(spark):
    t0 = dt.datetime(2020, 1, 1)
    now = dt.datetime(2024, 5, 1, 12, 0)
    target = spark.createDataFrame([("a", 1.0, t0, t0)], "key string, value double, created timestamp, updated timestamp")
    source = spark.createDataFrame([("a", 2.0, 1), ("z", 3.0, 2)], "key string, value double, seq int")
    merged = {r.key: r for r in merge.upsert(target, source, ["key"], ["value"], ["seq"],
                                            audit=("created", "updated"), now=now).collect()}
    assert (merged["a"].created, merged["a"].updated) == (t0, now)
    assert (merged["z"].created, merged["z"].updated) == (now, now)


def test_duplicate_yield_years_first_or_mean(spark):
    from agroclimate.plans.loads import yield_rows_to_append
    # Two accepted lines for the same year in one made-up yield file.
    parsed = spark.createDataFrame(
        [(1, "yld_data/y.txt", dt.datetime(2023, 1, 1), 1, 2000, 10.0, None),
         (1, "yld_data/y.txt", dt.datetime(2023, 1, 1), 2, 2000, 20.0, None)],
        "file_id long, file_path string, modified_at timestamp, line_no int, year int, corn_yield double, "
        "reject_reason string")
    stored = spark.createDataFrame([], "year int")
    assert yield_rows_to_append(stored, parsed, "first").collect()[0].corn_yield == 10.0
    assert yield_rows_to_append(stored, parsed, "mean").collect()[0].corn_yield == 15.0


def test_labels(spark):
    w = weather(spark, [("1234", D(2024, 3, 5), 50.0, 34.0, 22.0)])
    assert w.select(labels.weather_label()).first()[0] == "1234-2024-03-05:34.0,50.0,22.0"
    s = spark.createDataFrame([("1234", 2024, 50.0, None, 22.5)],
                              "station_id string, year int, avg_max_temp double, avg_min_temp double, "
                              "total_precipitation double")
    assert s.select(labels.stats_label()).first()[0] == "1234-2024:None,50.0,22.5"
    y = spark.createDataFrame([(2023, 100.0), (2024, 100.1)], "year int, corn_yield double")
    assert [r[0] for r in y.orderBy("year").select(labels.yield_label()).collect()] == ["2023 : 100.0",
                                                                                        "2024 : 100.1"]


def test_labels_print_like_the_shortest_round_trip(spark, medium_dir):
    # Every stored statistic prints as Python prints the same double.
    st = spark.read.parquet(f"{medium_dir}/stats_store.parquet")
    for r in st.select("avg_max_temp", labels.number_text("avg_max_temp").alias("t")).collect():
        assert r.t == ("None" if r.avg_max_temp is None else repr(r.avg_max_temp))


def test_json_keeps_nulls(spark):
    s = spark.createDataFrame([("X", 2001, 1.5, None, 3.0)],
                              "station_id string, year int, avg_max_temp double, avg_min_temp double, "
                              "total_precipitation double")
    doc = json.loads(s.select(labels.row_json(S.STATS_PUBLIC)).first()[0])
    assert doc == {"station_id": "X", "year": 2001, "avg_max_temp": 1.5, "avg_min_temp": None,
                   "total_precipitation": 3.0}


def test_get_by_key_fails_on_none_or_several(spark):
    w = weather(spark, [("A", D(2000, 1, 1), 1.0, 1.0, 1.0), ("A", D(2000, 1, 1), 1.0, 1.0, 1.0)])
    assert filters.get_by_key(w.limit(1), {"station_id": "A"}, S.WEATHER_PUBLIC).count() == 1
    with pytest.raises(Exception, match="found 2"):
        filters.get_by_key(w, {"station_id": "A"}, S.WEATHER_PUBLIC).collect()
    with pytest.raises(Exception, match="found 0"):
        filters.get_by_key(w, {"station_id": "Z"}, S.WEATHER_PUBLIC).collect()


def test_filter_optional_ignores_empty_parameters(spark):
    w = weather(spark, [("A", D(2000, 1, 1), 1.0, 1.0, 1.0), ("B", D(2000, 1, 2), 1.0, 1.0, 1.0)])
    assert filters.filter_optional(w, {"station_id": "", "date": None}).count() == 2
    assert filters.filter_optional(w, {"station_id": "B", "date": ""}).count() == 1
    assert filters.filter_optional(w, {"station_id": "b"}).count() == 0


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_upsert_shuffle_plan_gives_the_same_table(kv, no_broadcast):
    target, source = kv
    merged = merge.upsert(target, source, ["key"], ["value"], ["seq"])
    assert "BroadcastExchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert table(merged) == [("B", 20.0, "new"), ("a", None, "old"), ("b", 2.0, "old"), ("c", 31.0, "new")]
    assert {r.action: r.keys for r in merge.change_counts(merged).collect()} == {"created": 2, "updated": 1}


def test_upsert_has_one_plan_whatever_the_sizes(kv):
    from agroclimate.session import materialize
    target, source = kv
    merged = merge.upsert(materialize(target, "test-target"), materialize(source, "test-source"),
                          ["key"], ["value"], ["seq"])
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join FullOuter") == 1
    assert table(merged) == [("B", 20.0, "new"), ("a", None, "old"), ("b", 2.0, "old"), ("c", 31.0, "new")]
    assert {r.action: r.keys for r in merge.change_counts(merged).collect()} == {"created": 2, "updated": 1}
