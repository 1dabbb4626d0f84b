"""Lookup parameters in key form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroclimate.functions import parsing as P


def station_key(c: Column | str) -> Column:
    """Station id in Unicode simple lower case, letter by letter, spaces kept; NULL stays NULL.

    ``lower`` alone writes the dotted capital I as two characters and picks the sigma by its place in the word.
    """
    return F.lower(F.translate(F.col(c) if isinstance(c, str) else c, "\u0130\u03a3", "i\u03c3"))


def year_key(c: Column | str) -> Column:
    """Year text trimmed and read as an integer when it is only (signed) digits; NULL otherwise."""
    return P.integer_or_null(F.col(c) if isinstance(c, str) else c, "int")


def given(c: Column | str) -> Column:
    """True when a text parameter was sent and is not empty."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))
