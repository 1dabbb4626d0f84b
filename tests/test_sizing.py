"""Range counts follow the size estimate."""

from __future__ import annotations

from agroclimate.operators.ordering import range_count
from agroclimate.operators.sizing import estimated_bytes


def test_range_count_never_below_shuffle_parallelism(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/wx_store.parquet")
    assert range_count(df) >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_range_count_grows_with_the_estimate(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/bucket_lines.parquet")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1024b")
    try:
        assert range_count(df) >= estimated_bytes(df) // 1024
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
