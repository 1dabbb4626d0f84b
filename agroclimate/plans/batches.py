"""The ordered batch upsert, computed exactly but in parallel.

The batch upsert walks the input in order, 100 rows at a time; within a
batch the last row per key wins; a stored key gets that row's temperatures
and an absent key is created with all of its values. Its result depends only
on each key's own rows and the batch each row falls in:

* the final temperatures are those of the key's last row overall;
* a key that was not stored keeps the precipitation of the last row of the
  first batch that carried it;
* per batch, a key counts as created in its first batch when it was not
  stored, and as updated otherwise.

So the replay needs a global row number (for the batch index), two grouped
aggregations and one merge join; no batch is processed on its own. The rows per
key and batch and the merged table are written once, and the counts are taken
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.operators.dedup import LINE_ORDER
from agroclimate.operators.ordering import with_positions
from agroclimate.plans import incoming
from agroclimate.session import materialize, run_dir
from agroclimate.sinks import files
from agroclimate.sources import tables

BATCH_SIZE = 100


def replay_batches(stored: DataFrame, rows: DataFrame, batch_size: int = BATCH_SIZE,
                   update_fields=("max_temp", "min_temp")) -> tuple[DataFrame, DataFrame]:
    """The table after the ordered batch upsert, and the created/updated counts per batch.

    ``rows`` are distinct input rows with the line order columns; ``stored``
    has the public weather columns and unique keys.
    """
    keys = S.WEATHER_KEY
    seq = with_positions(rows.select(*LINE_ORDER, *keys, *S.MEASURES), LINE_ORDER, name="_seq")
    seq = seq.withColumn("_batch", F.floor((F.col("_seq") - 1) / batch_size))
    per_batch = materialize(seq.groupBy(*keys, "_batch").agg(
        F.max_by(F.struct(*S.MEASURES), F.col("_seq")).alias("_last")), "batch-rows")
    per_key = per_batch.groupBy(*keys).agg(
        F.min("_batch").alias("_first_batch"),
        F.max_by(F.col("_last"), F.col("_batch")).alias("_final"),
        F.min_by(F.col("_last"), F.col("_batch")).alias("_first"))
    t = stored.select(*S.WEATHER_PUBLIC, F.lit(True).alias("_in_t"))
    s = per_key.select(*keys, "_final", "_first", "_first_batch", F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    out = [F.col(k) for k in keys]
    for m in S.MEASURES:
        if m in update_fields:
            out.append(F.when(in_s, F.col(f"_final.{m}")).otherwise(F.col(m)).alias(m))
        else:
            out.append(F.when(in_t, F.col(m)).otherwise(F.col(f"_first.{m}")).alias(m))
    merged = materialize(j.select(*out, F.when(~in_t, F.col("_first_batch")).alias("_created_in")), "batch-upsert")

    # Every key of a batch is created or updated there.
    keys_of = per_batch.groupBy("_batch").agg(F.count(F.lit(1)).alias("_keys"))
    created = merged.where("_created_in is not null").groupBy(F.col("_created_in").alias("_batch")).agg(
        F.count(F.lit(1)).alias("_created"))
    n = F.coalesce("_created", F.lit(0)).cast("bigint")
    counts = keys_of.join(created, "_batch", "left").select(
        F.col("_batch").cast("bigint").alias("batch"), n.alias("created"), (F.col("_keys") - n).alias("updated"))
    return merged.drop("_created_in"), counts


def upsert_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table after replaying the ordered 100-row batch upsert of all accepted lines."""
    rows = incoming.distinct_accepted_rows(spark, data_dir)
    stored = tables.read_weather(spark, data_dir).select(*S.WEATHER_PUBLIC)
    table, counts = replay_batches(stored, rows)
    files.write_parquet(counts, f"{run_dir(spark, 'batch-upsert')}/batch_counts")
    return table
