"""Column expressions built from Spark's own functions.

Everything here returns a ``Column`` so it runs inside whole-stage code
generation; nothing crosses into Python per row.
"""

from panelcast.functions.calendar import calendar_columns, iso_week, is_sunday
from panelcast.functions.cleaning import clean_venue_id, is_valid_venue_id, nan_to_null
from panelcast.functions.rounding import round_half_even, round_shortest
from panelcast.functions.staffing import staffing_band_columns

__all__ = [
    "calendar_columns",
    "clean_venue_id",
    "iso_week",
    "is_sunday",
    "is_valid_venue_id",
    "nan_to_null",
    "round_half_even",
    "round_shortest",
    "staffing_band_columns",
]
