"""Model features over each venue's series.

A venue's series is its panel rows in date order. Windows count rows, not
weeks: after a missing week the previous row is an older week, and gaps are
not filled. All window columns share one partitioning and one sort, so the
whole feature table costs a single shuffle by venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.sources.schemas import FEATURE_COLUMNS, PANEL_COLUMNS


def venue_window(key: str = "venue_id", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add calendar ``year``, ``month`` and ISO ``week_of_year``."""
    return df.withColumns(calendar_columns(date))


def with_revenue_lag(df: DataFrame, lag: int = 1, target: str = "revenue") -> DataFrame:
    """Add the previous row's revenue (null on a venue's first row)."""
    return df.withColumn(f"{target}_lag_{lag}", F.lag(target, lag).over(venue_window()))


def with_moving_average(
    df: DataFrame, window: int = 4, include_current: bool = True, target: str = "revenue"
) -> DataFrame:
    """Mean revenue of up to ``window`` rows.

    With ``include_current`` the frame ends at the current row (as the model
    was trained); otherwise it covers the ``window`` rows before it and is
    null on a venue's first row.
    """
    if include_current:
        frame = venue_window().rowsBetween(-(window - 1), 0)
        name = f"{target}_ma_{window}"
    else:
        frame = venue_window().rowsBetween(-window, -1)
        name = f"{target}_ma_{window}_prior"
    return df.withColumn(name, F.avg(target).over(frame))


def panel_features(panel: DataFrame, include_prior_average: bool = False) -> DataFrame:
    """The panel plus year, month, derived ISO week, lag and moving average."""
    w = venue_window()
    cols = {
        **calendar_columns("date"),
        "revenue_lag_1": F.lag("revenue", 1).over(w),
        "revenue_ma_4": F.avg("revenue").over(w.rowsBetween(-3, 0)),
    }
    if include_prior_average:
        cols["revenue_ma_4_prior"] = F.avg("revenue").over(w.rowsBetween(-4, -1))
    out = panel.withColumns(cols)
    extra = ["revenue_ma_4_prior"] if include_prior_average else []
    return out.select(
        *PANEL_COLUMNS, "year", "month", "revenue_lag_1", "revenue_ma_4", *extra
    )


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Remove rows lacking the lag or the moving average."""
    return features.dropna(subset=["revenue_lag_1", "revenue_ma_4"])


def feature_matrix(complete: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Keys, the label and the model inputs in order, plus them as an array."""
    return complete.select(
        "venue_id",
        "date",
        "revenue",
        *features,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
    )
