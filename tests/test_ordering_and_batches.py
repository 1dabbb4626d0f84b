"""Distributed positions, and the ordered batch upsert against a sequential replay."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators.ordering import with_positions
from agroclimate.plans.batches import replay_batches


def test_positions_are_a_total_order_even_with_a_hot_key(spark):
    # One key holds half of the rows.
    df = spark.range(5000).select(F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(
        F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"), F.col("id"))
    got = with_positions(df, ["k", "id"], partitions=7).toPandas()
    assert sorted(got.position) == list(range(1, 5001))
    want = got.sort_values(["k", "id"]).position.tolist()
    assert want == list(range(1, 5001))


def _sequential(stored, rows, size):
    """The batch upsert run literally: ordered rows in batches, last per key within a batch."""
    table = {k: dict(v) for k, v in stored.items()}
    counts = []
    for start in range(0, len(rows), size):
        batch = {}
        for r in rows[start:start + size]:
            batch[r["key"]] = r
        created = updated = 0
        for key, r in batch.items():
            if key in table:
                table[key]["max_temp"], table[key]["min_temp"] = r["max_temp"], r["min_temp"]
                updated += 1
            else:
                table[key] = {m: r[m] for m in S.MEASURES}
                created += 1
        counts.append((start // size, created, updated))
    return table, counts


def test_batch_replay_equals_sequential(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        station = rnd.choice(["S1", "S2", "S3"])
        day = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        rows.append({"modified_at": t0 + dt.timedelta(minutes=i // 37), "file_path": f"wx_data/f{i // 37}.txt",
                     "line_no": i % 37 + 1, "station_id": station, "date": day,
                     "max_temp": float(rnd.randrange(100)), "min_temp": float(rnd.randrange(100)),
                     "precipitation": float(rnd.randrange(100)), "key": (station, day)})
    stored = {("S1", dt.date(2000, 1, d)): {"max_temp": -1.0, "min_temp": -2.0, "precipitation": -3.0}
              for d in range(1, 11)}
    ordered = sorted(rows, key=lambda r: (r["modified_at"], r["file_path"], r["line_no"]))
    want, want_counts = _sequential(stored, ordered, 30)

    src = spark.createDataFrame([{k: v for k, v in r.items() if k != "key"} for r in rows])
    base = spark.createDataFrame([(k[0], k[1], v["max_temp"], v["min_temp"], v["precipitation"])
                                  for k, v in stored.items()],
                                 "station_id string, date date, max_temp double, min_temp double, "
                                 "precipitation double")
    table, counts = replay_batches(base, src, batch_size=30)
    got = {(r.station_id, r.date): {"max_temp": r.max_temp, "min_temp": r.min_temp,
                                    "precipitation": r.precipitation} for r in table.collect()}
    assert got == want
    assert sorted(tuple(r) for r in counts.collect()) == want_counts
