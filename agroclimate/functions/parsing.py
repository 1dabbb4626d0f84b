"""Column expressions that turn raw landing lines into typed fields.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing raises on bad input. Regular expressions anchor with
``\\z`` because Java's ``$`` also matches before a trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional '.' followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# Exactly eight digits, the compact yyyyMMdd form.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files), nothing else."""
    line = _col(line)
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def split_tabs(line: Column | str) -> Column:
    """Split a line (one trailing CR removed) on every tab; an empty line gives one piece."""
    return F.split(strip_one_cr(line), "\t", -1)


def piece(parts: Column, i: int) -> Column:
    """The i-th piece (1-based) of a split line, NULL when absent."""
    return F.get(parts, i - 1)


def trimmed_piece(parts: Column, i: int) -> Column:
    """The i-th piece trimmed of spaces, NULL when absent."""
    return F.trim(piece(parts, i))


def is_decimal(text: Column) -> Column:
    """True when text is an optional sign, digits and optional '.' digits."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(text: Column) -> Column:
    """The number written in ``text`` as DOUBLE, NULL unless it is a plain decimal."""
    return F.when(is_decimal(text), text.try_cast("double"))


def integer_or_null(text: Column, type_: str = "int") -> Column:
    """Text trimmed of spaces read as an optionally signed integer; NULL otherwise or out of range."""
    t = F.trim(text)
    return F.when(F.coalesce(t.rlike(INTEGER_PATTERN), F.lit(False)), t.try_cast(type_))


def compact_date(text: Column) -> Column:
    """A yyyyMMdd text as DATE when it is exactly eight digits forming a real date, else NULL."""
    return F.when(F.coalesce(text.rlike(COMPACT_DATE_PATTERN), F.lit(False)),
                  F.try_to_date(text, "yyyyMMdd"))


def file_name(path: Column | str) -> Column:
    """The last segment of an object path."""
    return F.substring_index(_col(path), "/", -1)


def station_from_path(path: Column | str, suffix: str = ".txt") -> Column:
    """Station id: the file name without its final suffix, kept exactly (``a.b.txt`` -> ``a.b``)."""
    name = file_name(path)
    return F.when(name.endswith(suffix),
                  F.substring(name, F.lit(1), F.char_length(name) - len(suffix))).otherwise(name)


def station_from_stem(path: Column | str) -> Column:
    """Station id by the stem rule: the file name up to its first dot (``a.b.txt`` -> ``a``)."""
    return F.substring_index(file_name(path), ".", 1)


def is_data_file(path: Column | str, prefix: str, suffix: str = ".txt") -> Column:
    """Objects under ``prefix`` (any depth) whose name ends with ``suffix``; case-sensitive."""
    path = _col(path)
    return path.startswith(prefix) & path.endswith(suffix)


def is_flat_data_file(path: Column | str, prefix: str, suffix: str = ".txt") -> Column:
    """Objects directly under ``prefix``: no further '/' after it."""
    path = _col(path)
    rest = F.substring(path, F.lit(len(prefix) + 1), F.lit(1 << 30))
    return is_data_file(path, prefix, suffix) & ~rest.contains("/")
