"""Table readers and writers with declared schemas."""

from panelcast.sources.tables import (
    read_forecast_scores,
    read_holdout_scores,
    read_panel_csv,
    read_table,
    read_venue_week_updates,
    read_venue_weeks,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "read_forecast_scores",
    "read_holdout_scores",
    "read_panel_csv",
    "read_table",
    "read_venue_week_updates",
    "read_venue_weeks",
    "table_path",
    "write_csv",
    "write_table",
]
