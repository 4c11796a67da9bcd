"""Two rounding rules used by the reports and the forecast.

``round_half_even`` scales by ``10**places``, rounds to the nearest whole
number with halves to even and scales back, all in double precision.
``round_shortest`` rounds the exact binary value of a double, which is how
the forecast's emitted predictions are rounded. Spark's ``round`` (halves up)
and ``bround`` (halves even on the decimal form) match neither in general.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_shortest(col: Column | str, places: int) -> Column:
    """Round the exact binary value of a double to ``places`` decimals.

    ``format_number`` formats the exact value with halves to even; grouping
    commas are removed before the text is read back as a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))
