"""Declared schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw weekly feed as delivered.
VENUE_WEEKS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("staff_hours", T.DoubleType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("local_event", T.IntegerType()),
        T.StructField("promotion", T.IntegerType()),
        T.StructField("opening_hours", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

# Later deliveries: corrections, missing weeks and withdrawals.
VENUE_WEEK_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("staff_hours", T.DoubleType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("local_event", T.IntegerType()),
        T.StructField("promotion", T.IntegerType()),
        T.StructField("opening_hours", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Saved scores of a backtest.
HOLDOUT_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("staff_hours", T.DoubleType()),
        T.StructField("predicted_revenue", T.DoubleType()),
    ]
)

# Saved 12-week forecasts.
FORECAST_SCORES = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("predicted_revenue", T.DoubleType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("local_event", T.IntegerType()),
        T.StructField("promotion", T.IntegerType()),
        T.StructField("opening_hours", T.IntegerType()),
        T.StructField("staff_hours", T.DoubleType()),
    ]
)

# The curated panel: one row per (venue_id, date).
PANEL_COLUMNS = [
    "date",
    "venue_id",
    "revenue",
    "staff_hours",
    "weather_score",
    "local_event",
    "promotion",
    "opening_hours",
    "week_of_year",
]

PANEL = T.StructType([f for f in VENUE_WEEKS.fields if f.name in PANEL_COLUMNS])
PANEL = T.StructType(sorted(PANEL.fields, key=lambda f: PANEL_COLUMNS.index(f.name)))

# The ten model inputs, in the model's order.
FEATURE_COLUMNS = [
    "year",
    "month",
    "week_of_year",
    "weather_score",
    "local_event",
    "promotion",
    "opening_hours",
    "staff_hours",
    "revenue_lag_1",
    "revenue_ma_4",
]

# Inputs that do not contain the scored week's own revenue.
LEAK_FREE_FEATURE_COLUMNS = [
    "year",
    "month",
    "week_of_year",
    "weather_score",
    "local_event",
    "promotion",
    "opening_hours",
    "revenue_lag_1",
    "revenue_ma_4_prior",
]

BAND_COLUMNS = [
    "suggested_staff_hours_centre",
    "suggested_staff_hours_min",
    "suggested_staff_hours_max",
]

FORECAST_COLUMNS = [
    "date",
    "venue_id",
    "predicted_revenue",
    "weather_score",
    "local_event",
    "promotion",
    "opening_hours",
    "staff_hours",
    *BAND_COLUMNS,
]


def _with_band(fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*fields, *[T.StructField(c, T.DoubleType()) for c in BAND_COLUMNS]])


# Dashboard file of scored weeks: actuals, the prediction and its band.
SCORED_WITH_BAND = _with_band(
    [f for f in HOLDOUT_SCORES.fields if f.name != "score_id"]
)

# Dashboard file of forecasts: the forecast columns and the band.
FORECAST_WITH_BAND = _with_band(
    [f for f in FORECAST_SCORES.fields if f.name != "forecast_id"]
)
