"""Suggested staff hours from predicted revenue.

One staff hour is planned per 500 of revenue, with a floor of 20 hours. The
band's bounds are 90% and 110% of the unrounded hours, each rounded to one
place, so the lower bound can sit below the floor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.rounding import round_half_even

REVENUE_PER_STAFF_HOUR = 500.0
MIN_STAFF_HOURS = 20.0
BAND_LOW = 0.9
BAND_HIGH = 1.1


def suggested_hours(
    predicted: Column | str,
    revenue_per_hour: Column | float = REVENUE_PER_STAFF_HOUR,
    floor_hours: float = MIN_STAFF_HOURS,
) -> Column:
    """Unrounded hours: ``max(predicted / rate, floor)``; null stays null."""
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    h = p / F.lit(revenue_per_hour)
    return F.when(h < F.lit(floor_hours), F.lit(floor_hours)).otherwise(h)


def staffing_band_columns(
    predicted: Column | str = "predicted_revenue",
    revenue_per_hour: Column | float = REVENUE_PER_STAFF_HOUR,
    floor_hours: float = MIN_STAFF_HOURS,
    low: float = BAND_LOW,
    high: float = BAND_HIGH,
) -> dict[str, Column]:
    """Centre, min and max of the band as named columns."""
    h = suggested_hours(predicted, revenue_per_hour, floor_hours)
    return {
        "suggested_staff_hours_centre": round_half_even(h, 1),
        "suggested_staff_hours_min": round_half_even(h * F.lit(low), 1),
        "suggested_staff_hours_max": round_half_even(h * F.lit(high), 1),
    }
