"""Keyed writes on plain Parquet tables, expressed as joins.

``insert_ignore`` adds rows whose key is not stored (stored rows win, then the
first input row). ``upsert`` copies ``update_fields`` onto matched keys and
inserts new keys (the last input row wins), reporting each key's ``action``.
Both treat the whole input as one batch, so results never depend on how the
input is split. Merged tables are always written to a new location: Spark
cannot overwrite a Parquet path it is reading.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.functions.keys import station_key
from agroclimate.operators.dedup import LINE_ORDER, keep_first, keep_last

CREATED = "created"
UPDATED = "updated"


def _now(now: _dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def find_new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target (every such row, repeats kept)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def new_rows_of_increment(increment: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a stored increment whose key the target lacks.

    ``increment`` should be materialized (its size then comes from its files).
    The target is narrowed to the keys the increment hits with a semi-join
    whose build side is the increment, so a small increment is probed by
    broadcast and the stored table is never shuffled; the anti-join then runs
    between two frames of the increment's size.
    """
    keys = list(keys)
    hits = target.select(*keys).join(increment.select(*keys), keys, "left_semi")
    return increment.join(hits, keys, "left_anti")


def match_existing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key arrives in the source, each once."""
    return target.join(source.select(*keys), list(keys), "left_semi")


def insert_ignore(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Rows to append: the first source row of every key the target lacks.

    Applying the result and running again with the same source appends nothing.
    """
    return find_new_rows(keep_first(source, keys, order_by), target, keys)


def check_update_fields(columns: Sequence[str], keys: Sequence[str], update_fields: Sequence[str]) -> None:
    """Reject an empty, unknown or key update-field list before any work."""
    if not update_fields:
        raise ValueError("update_fields must name at least one column")
    unknown = [c for c in update_fields if c not in columns]
    if unknown:
        raise ValueError(f"unknown update fields: {unknown}")
    on_key = [c for c in update_fields if c in keys]
    if on_key:
        raise ValueError(f"key columns cannot be update fields: {on_key}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_fields: Sequence[str],
           order_by: Sequence[str] | None = LINE_ORDER, case_insensitive: Sequence[str] = (),
           now: _dt.datetime | Column | None = None,
           audit: tuple[str, str] | None = None) -> DataFrame:
    """The whole table after an update-or-insert, with an ``action`` column.

    * matched keys take ``update_fields`` from the winning source row and keep
      every other stored value (NULL is a legitimate new value);
    * unmatched source keys are inserted with all of the winner's values;
    * stored keys absent from the source are unchanged (``action`` NULL).

    The winner per key is the last source row by ``order_by`` (``None`` when
    the source already has unique keys). Keys listed in ``case_insensitive``
    match after lower-casing; a matched row keeps its stored spelling, and two
    stored rows sharing a lower-cased key fail the job. With ``audit`` naming
    the (created, updated) timestamp columns, inserted rows get ``now`` in both
    and updated rows a new updated time.
    """
    columns = target.columns
    check_update_fields(columns, keys, update_fields)
    missing = [c for c in keys if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks key columns {missing}")
    match = [f"_m_{i}" for i in range(len(keys))]

    def match_cols(df: DataFrame) -> DataFrame:
        return df.select("*", *[(station_key(k) if k in case_insensitive else F.col(k)).alias(m)
                                for k, m in zip(keys, match)])

    src = match_cols(source)
    if order_by is not None:
        src = keep_last(src, match, order_by)
    tgt = match_cols(target)
    stored_once = F.lit(True)
    if case_insensitive:
        # Two stored rows on one lower-cased key would make the match ambiguous. The check decides whether a row
        # counts as stored, which every output needs, and leaves the match key as the window has dealt it.
        n = F.count(F.lit(1)).over(Window.partitionBy(*match))
        tgt = tgt.withColumn("_n", n)
        stored_once = F.when(F.col("_n") > 1, F.raise_error(
            F.lit("stored rows share a case-insensitive key")).cast("boolean")).otherwise(F.lit(True))
    t = tgt.select(*[F.col(c).alias(f"_t_{c}") for c in columns], *match, stored_once.alias("_in_t"))
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in columns if c in src.columns], *match,
                   F.lit(True).alias("_in_s"))
    j = t.join(s, match, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    stamp = _now(now)
    out = []
    for c in columns:
        stored = F.col(f"_t_{c}")
        incoming = F.col(f"_s_{c}") if c in src.columns else F.lit(None)
        if audit and c == audit[0]:
            value = F.when(in_t, stored).otherwise(stamp)
        elif audit and c == audit[1]:
            value = F.when(in_s, stamp).otherwise(stored)
        elif c in update_fields:
            value = F.when(in_s, incoming).otherwise(stored)
        else:
            # Keys keep their stored spelling; other columns keep their stored value.
            value = F.when(in_t, stored).otherwise(incoming)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    action = F.when(in_t & in_s, F.lit(UPDATED)).when(in_s, F.lit(CREATED))
    return j.select(*out, action.alias("action"))


def change_counts(merged: DataFrame) -> DataFrame:
    """Totals of created and updated keys of a merge (rows with an action)."""
    return (merged.where(F.col("action").isNotNull())
                  .groupBy("action").agg(F.count(F.lit(1)).alias("keys")))

