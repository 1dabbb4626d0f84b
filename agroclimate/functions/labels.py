"""Human-readable labels and JSON documents of stored rows.

Numbers print as the JVM prints a double: the shortest decimal that reads back
to the same value, with at least one digit after the point, and no exponent for
magnitudes from 0.001 to below 10^7. NULL prints as ``None``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column | str) -> Column:
    """A double as text, ``None`` when NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double").cast("string"), F.lit("None"))


def weather_label(station: str = "station_id", date: str = "date") -> Column:
    """``station-yyyy-MM-dd:min,max,precipitation``."""
    return F.concat(F.col(station), F.lit("-"), F.date_format(date, "yyyy-MM-dd"), F.lit(":"),
                    number_text("min_temp"), F.lit(","), number_text("max_temp"), F.lit(","),
                    number_text("precipitation"))


def stats_label() -> Column:
    """``station-year:avg_min,avg_max,total_precipitation``."""
    return F.concat(F.col("station_id"), F.lit("-"), F.col("year").cast("string"), F.lit(":"),
                    number_text("avg_min_temp"), F.lit(","), number_text("avg_max_temp"), F.lit(","),
                    number_text("total_precipitation"))


def yield_label() -> Column:
    """``year : corn_yield``."""
    return F.concat(F.col("year").cast("string"), F.lit(" : "), number_text("corn_yield"))


def row_json(columns: Sequence[str]) -> Column:
    """One JSON object per row with exactly ``columns`` as keys, NULL values kept."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
