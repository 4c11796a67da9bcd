"""Cleaning rules for delivered records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a delivered venue id: space, tab,
# carriage return and line feed.
VENUE_ID_PADDING = " \t\r\n"

# A clean venue id is an upper-case V followed by ASCII digits only.
VENUE_ID_PATTERN = r"^V[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_venue_id(col: Column | str = "venue_id") -> Column:
    """Strip outer spaces, tabs and line breaks, then upper-case."""
    return F.upper(F.trim(_c(col), F.lit(VENUE_ID_PADDING)))


def is_valid_venue_id(cleaned: Column | str) -> Column:
    """True when a cleaned id is 'V' and digits; null ids are invalid."""
    c = _c(cleaned)
    return F.coalesce(c.rlike(VENUE_ID_PATTERN), F.lit(False))


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into SQL NULL; other values pass through."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))
