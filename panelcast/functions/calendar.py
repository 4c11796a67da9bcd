"""Calendar fields of a week-ending date.

Calendar year and month are paired with the ISO week, as the model's inputs
have always been: 2023-01-01 is year 2023, month 1, week 52.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week(date: Column | str = "date") -> Column:
    return F.weekofyear(_c(date)).cast("int")


def is_sunday(date: Column | str = "date") -> Column:
    """True when the date is a Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_c(date)) == F.lit(1)


def calendar_columns(date: Column | str = "date") -> dict[str, Column]:
    d = _c(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week_of_year": iso_week(d),
    }
