"""Parse landing lines into station and yield rows, marking every bad line.

The landing data holds one row per line of every uploaded object
(``file_id, file_path, modified_at, line_no, line``). Station files live under
``wx_data/`` at any depth and hold four tab-separated fields per line with the
station id only in the file name; yield files live under ``yld_data/`` and hold
year and corn yield. Both parsers are single projections over one scan, with
the object-path test pushed into the Parquet reader as a prefix filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate import schemas as S
from agroclimate.functions import parsing as P

LINE_ID = ["file_id", "line_no"]

# Reject reasons, in the order they are tested.
BAD_STATION = "bad_station"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
BAD_YEAR = "bad_year"


def station_file_lines(lines: DataFrame, flat: bool = False) -> DataFrame:
    """Lines of station files: under ``wx_data/`` and ending in ``.txt``.

    ``flat`` keeps only files directly in the folder.
    """
    test = (P.is_flat_data_file if flat else P.is_data_file)("file_path", S.STATION_PREFIX, S.DATA_SUFFIX)
    return lines.where(test)


def yield_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of yield files: under ``yld_data/`` and ending in ``.txt``."""
    return lines.where(P.is_data_file("file_path", S.YIELD_PREFIX, S.DATA_SUFFIX))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landing line; repeated copies of a line share (file_id, line_no)."""
    return lines.dropDuplicates(LINE_ID)


# A whole accepted station line: four space-padded fields separated by single
# tabs, an eight-digit date and three plain decimals, then one optional CR.
_NUM = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"
ACCEPTED_STATION_LINE = r"^ *[0-9]{8} *\t" + _NUM + r"\t" + _NUM + r"\t" + _NUM + r"\r?\z"


def _station_id(station: str):
    return (P.station_from_stem if station == "stem" else P.station_from_path)("file_path")


def _station_fields(station: str):
    """Station id, the acceptance test, and the typed fields of accepted lines.

    Acceptance is one regular expression over the line plus a calendar check
    and the station-id length; the fields then come from a single split. For
    accepted lines this is exactly the outcome of every per-field check.
    """
    sid = _station_id(station)
    parts = P.split_tabs("line")
    date = F.try_to_date(P.trimmed_piece(parts, 1), "yyyyMMdd")
    ok = ((F.char_length(sid) >= 1) & (F.char_length(sid) <= S.MAX_STATION_ID_LENGTH)
          & F.col("line").rlike(ACCEPTED_STATION_LINE) & date.isNotNull())
    measures = [P.trimmed_piece(parts, i + 2).try_cast("double").alias(m) for i, m in enumerate(S.MEASURES)]
    return sid, parts, ok, date, measures


def _reject_reason(sid, parts):
    """The first failing check of a line that is not accepted."""
    return (F.when((F.char_length(sid) == 0) | (F.char_length(sid) > S.MAX_STATION_ID_LENGTH), F.lit(BAD_STATION))
            .when(F.size(parts) != 4, F.lit(FIELD_COUNT))
            .when(P.compact_date(P.trimmed_piece(parts, 1)).isNull(), F.lit(BAD_DATE))
            .otherwise(F.lit(BAD_NUMBER)))


def parse_station_lines(lines: DataFrame, station: str = "path") -> DataFrame:
    """Typed station rows with a ``reject_reason`` (NULL for accepted lines).

    ``station="path"`` names the station by the file name without ``.txt``;
    ``station="stem"`` by the file name up to its first dot. The first failing
    test names the reason: ``bad_station`` (empty or over 30 characters),
    ``field_count`` (not exactly four fields), ``bad_date`` (not a real
    yyyyMMdd date) or ``bad_number`` (a measure that is not a plain decimal, so
    ``NaN``, ``NA`` and empty fields fail). Rejected lines carry NULL values.
    The detailed checks run only for lines that fail the acceptance test.
    """
    sid, parts, ok, date, measures = _station_fields(station)
    typed = lines.select("file_id", "file_path", "modified_at", "line_no", "line",
                         sid.alias("station_id"), ok.alias("_ok"), parts.alias("_parts"),
                         date.alias("_date"), *measures)
    reason = F.when(~F.col("_ok"), _reject_reason(F.col("station_id"), F.col("_parts")))
    return typed.select(
        "file_id", "file_path", "modified_at", "line_no", "line", "station_id",
        F.when(F.col("_ok"), F.col("_date")).alias("date"),
        *[F.when(F.col("_ok"), F.col(m)).alias(m) for m in S.MEASURES],
        reason.alias("reject_reason"))


def accepted_station_lines(lines: DataFrame, station: str = "path") -> DataFrame:
    """Accepted station lines only, parsed, without computing reject reasons.

    Same rule as ``reject_reason IS NULL`` of :func:`parse_station_lines`, but
    the filter that reaches the scan is a single regular expression and a
    date check, so pushing it down costs little.
    """
    sid, _, ok, date, measures = _station_fields(station)
    return lines.where(ok).select("file_id", "file_path", "modified_at", "line_no",
                                  sid.alias("station_id"), date.alias("date"), *measures)


def rejected_station_lines(lines: DataFrame, station: str = "path") -> DataFrame:
    """Only the lines that fail the acceptance test, with their reject reason.

    Filtering before anything else keeps later deduplication and detailed
    checks to the (few) bad lines.
    """
    _, _, ok, _, _ = _station_fields(station)
    return parse_station_lines(lines.where(~F.coalesce(ok, F.lit(False))), station=station)


def parse_yield_lines(lines: DataFrame) -> DataFrame:
    """Typed yield rows with a ``reject_reason`` (NULL for accepted lines).

    A line must hold exactly two fields (``field_count``), a year of digits only
    up to 32767 (``bad_year``) and a plain decimal yield (``bad_number``).
    """
    parts = P.split_tabs("line")
    year_text = P.trimmed_piece(parts, 1)
    yield_text = P.trimmed_piece(parts, 2)
    # Leading zeros are allowed, so compare the significant digits only.
    significant = F.regexp_replace(year_text, r"^0+(?=[0-9])", "")
    year_ok = (F.coalesce(year_text.rlike(P.DIGITS_PATTERN), F.lit(False))
               & (F.char_length(significant) <= 5)
               & (significant.try_cast("int") <= S.MAX_YEAR))
    year = F.when(year_ok, significant.try_cast("int"))
    corn = P.decimal_or_null(yield_text)
    reason = (F.when(F.size(parts) != 2, F.lit(FIELD_COUNT))
              .when(year.isNull(), F.lit(BAD_YEAR))
              .when(corn.isNull(), F.lit(BAD_NUMBER)))
    typed = lines.select("file_id", "file_path", "modified_at", "line_no", "line",
                         year.alias("year"), corn.alias("corn_yield"), reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return typed.select("file_id", "file_path", "modified_at", "line_no", "line",
                        F.when(ok, F.col("year")).alias("year"),
                        F.when(ok, F.col("corn_yield")).alias("corn_yield"), "reject_reason")


def scan_station_files(lines: DataFrame, station: str = "path", flat: bool = False,
                       distinct: bool = True) -> DataFrame:
    """Every station-file line, parsed, with its reject reason.

    With ``distinct=False`` repeated copies of a line are kept; callers that
    collapse lines per key anyway skip the extra shuffle that way.
    """
    src = station_file_lines(lines, flat=flat)
    src = distinct_lines(src) if distinct else src
    return parse_station_lines(src, station=station)


def scan_yield_files(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Every yield-file line, parsed, with its reject reason."""
    src = yield_file_lines(lines)
    src = distinct_lines(src) if distinct else src
    return parse_yield_lines(src)


def accepted(parsed: DataFrame) -> DataFrame:
    """Lines that passed every check."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that failed a check, with the raw text and reason."""
    return parsed.where(F.col("reject_reason").isNotNull())
