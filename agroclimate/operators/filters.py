"""Optional equality filters and key lookups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_optional(df: DataFrame, params: Mapping[str, object]) -> DataFrame:
    """AND the equality filters that were given; ``None`` or empty-string parameters are ignored.

    Values are compared with the column's own type, so the filter reaches the
    Parquet reader as a pushed predicate.
    """
    out = df
    for name, value in params.items():
        if value is None or value == "":
            continue
        out = out.where(F.col(name) == F.lit(value).cast(df.schema[name].dataType))
        if name == "date" and "year" in df.columns and "year" not in params:
            # A date also names its year partition.
            out = out.where(F.col("year") == F.year(F.lit(value).cast("date")))
    return out


def filter_station_year(df: DataFrame, station_id: str, year: int) -> DataFrame:
    """One station's days within one calendar year, as a date range the reader can prune on.

    On a table partitioned by ``year`` the year itself is also compared, so
    only that year's folder is listed and read.
    """
    cond = ((F.col("station_id") == F.lit(station_id))
            & F.col("date").between(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31))))
    if "year" in df.columns:
        cond = cond & (F.col("year") == F.lit(year))
    return df.where(cond)


def get_by_key(df: DataFrame, key: Mapping[str, object], columns: Sequence[str]) -> DataFrame:
    """Exactly one row matching ``key``; the job fails naming the count on none or several.

    Evaluated lazily as one global aggregate: the count and one candidate row
    are carried together, so no match list is ever gathered.
    """
    matches = filter_optional(df, key)
    agg = matches.agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*columns)).alias("_row"))
    one = F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("expected exactly one row for the key, found "), F.col("_n").cast("string"))).cast("boolean"))
    return agg.where(one).select("_row.*")
