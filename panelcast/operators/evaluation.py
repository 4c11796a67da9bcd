"""Scored weeks: staffing bands, gaps and prediction error.

Every per-venue report is a grouped aggregate with partial aggregation, and
every top-k is a per-partition top-k merged at the end, so no report ever
sorts or gathers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import clean_venue_id, nan_to_null
from panelcast.functions.staffing import REVENUE_PER_STAFF_HOUR, staffing_band_columns

# Added to the actual revenue in percentage-error denominators.
MAPE_EPSILON = 1e-6
TOP_K = 10
RECENT_WEEKS = 12


def load_scored_weeks(raw: DataFrame) -> DataFrame:
    """Saved scores with NaN read as null and exact repeats once.

    Rows with one ``score_id`` are exact copies, so a plain ``distinct``
    (a hash aggregate that combines copies before the shuffle) removes them.
    """
    return raw.withColumns(
        {c: nan_to_null(c) for c in ("revenue", "staff_hours", "predicted_revenue")}
    ).distinct()


def with_band(df: DataFrame, predicted: str = "predicted_revenue") -> DataFrame:
    return df.withColumns(staffing_band_columns(predicted))


def staff_gap_column() -> Column:
    """Worked minus suggested hours; positive means overstaffed."""
    return F.col("staff_hours") - F.col("suggested_staff_hours_centre")


def with_staff_gap(scored: DataFrame) -> DataFrame:
    return with_band(scored).withColumn("staff_gap", staff_gap_column())


def abs_pct_error_column(actual: str = "revenue", predicted: str = "predicted_revenue") -> Column:
    y, p = F.col(actual), F.col(predicted)
    return F.abs(y - p) / (F.abs(y) + F.lit(MAPE_EPSILON))


def with_abs_pct_error(scored: DataFrame) -> DataFrame:
    return scored.withColumn("abs_pct_error", abs_pct_error_column())


def error_aggregates(actual: str, predicted: str) -> list[Column]:
    """MAE, RMSE and MAPE as aggregates. The MAPE divides by the actual, not its absolute value."""
    e = F.col(actual) - F.col(predicted)
    return [
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(e / (F.col(actual) + F.lit(MAPE_EPSILON))))).alias("mape"),
    ]


def error_metrics(
    scored: DataFrame, actual: str = "revenue", predicted: str = "predicted_revenue"
) -> DataFrame:
    """One row: n, MAE, RMSE and MAPE over rows with both values present."""
    both = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n"), *error_aggregates(actual, predicted))


def mape_by_venue(scored: DataFrame) -> DataFrame:
    err = with_abs_pct_error(scored)
    return (
        err.groupBy("venue_id")
        .agg(
            F.count("abs_pct_error").alias("n_weeks"),
            (F.lit(100.0) * F.avg("abs_pct_error")).alias("mape_percent"),
        )
        .orderBy(F.asc_nulls_last("mape_percent"), "venue_id")
    )


def venue_overview(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("venue_id")
        .agg(
            F.count_distinct("date").alias("n_weeks"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("predicted_revenue").alias("avg_predicted_revenue"),
            F.avg("staff_hours").alias("avg_staff_hours"),
        )
        .orderBy(F.desc_nulls_last("avg_revenue"), "venue_id")
    )


def staff_gap_summary(scored: DataFrame) -> DataFrame:
    gaps = with_staff_gap(scored)
    return (
        gaps.groupBy("venue_id")
        .agg(
            F.avg("staff_gap").alias("avg_gap"),
            F.min("staff_gap").alias("min_gap"),
            F.max("staff_gap").alias("max_gap"),
        )
        .orderBy(F.asc_nulls_last("avg_gap"), "venue_id")
    )


def parity_points(scored: DataFrame) -> DataFrame:
    """Actual/predicted pairs and the largest value in either column.

    The maximum is a one-row global aggregate, broadcast back onto the pairs.
    """
    pairs = scored.where(
        F.col("revenue").isNotNull() & F.col("predicted_revenue").isNotNull()
    ).select("score_id", "revenue", "predicted_revenue")
    end = pairs.agg(
        F.greatest(F.max("revenue"), F.max("predicted_revenue")).alias("diagonal_end")
    )
    return pairs.crossJoin(F.broadcast(end))


def example_venue(scored: DataFrame) -> DataFrame:
    """The least venue id among rows on the earliest date; no row when empty."""
    first = scored.agg(F.min(F.struct("date", "venue_id")).alias("first"))
    return first.where(F.col("first").isNotNull()).select(
        F.col("first.venue_id").alias("venue_id")
    )


def for_venue(scored: DataFrame, venue: str | None) -> DataFrame:
    """Rows of one venue, matched exactly; by default the example venue.

    The default is found by a one-row aggregate and applied as a one-row
    broadcast join, so the venue never passes through the driver.
    """
    if venue is not None:
        return scored.where(F.col("venue_id") == F.lit(venue))
    pick = example_venue(scored)
    return scored.join(F.broadcast(pick), "venue_id")


def venue_actual_vs_predicted(scored: DataFrame, venue: str | None = None) -> DataFrame:
    rows = for_venue(scored, venue)
    return rows.select("score_id", "date", "venue_id", "revenue", "predicted_revenue").orderBy(
        "date", "score_id"
    )


def latest_staffing(scored: DataFrame, venue: str | None = None, n: int = TOP_K) -> DataFrame:
    rows = with_band(for_venue(scored, venue))
    return rows.select(
        "score_id",
        "date",
        "venue_id",
        "revenue",
        "predicted_revenue",
        "staff_hours",
        "suggested_staff_hours_min",
        "suggested_staff_hours_centre",
        "suggested_staff_hours_max",
    ).orderBy(F.desc("date"), F.desc("score_id")).limit(n)


def recent_staffing_band(
    scored: DataFrame, venue: str | None = None, n: int = RECENT_WEEKS
) -> DataFrame:
    rows = with_band(for_venue(scored, venue))
    newest = rows.orderBy(F.desc("date"), F.desc("score_id")).limit(n)
    return newest.select(
        "score_id",
        "date",
        "staff_hours",
        "suggested_staff_hours_min",
        "suggested_staff_hours_centre",
        "suggested_staff_hours_max",
    ).orderBy("date", "score_id")


def venue_drilldown(scored: DataFrame, venue: str | None = None) -> DataFrame:
    rows = with_abs_pct_error(with_staff_gap(for_venue(scored, venue)))
    return rows.select(
        "score_id",
        "date",
        "revenue",
        "predicted_revenue",
        "abs_pct_error",
        "staff_hours",
        "suggested_staff_hours_min",
        "suggested_staff_hours_centre",
        "suggested_staff_hours_max",
        "staff_gap",
    ).orderBy("date", "score_id")


def _top_gaps(scored: DataFrame, largest: bool, n: int) -> DataFrame:
    gaps = with_staff_gap(scored).where(F.col("staff_gap").isNotNull())
    gap_order = F.desc("staff_gap") if largest else F.asc("staff_gap")
    order = [gap_order, F.asc("date"), F.asc("venue_id"), F.asc("score_id")]
    top = gaps.orderBy(*order).limit(n)
    # At most n rows remain: numbering them in one partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "score_id",
        "date",
        "venue_id",
        "revenue",
        "staff_hours",
        "suggested_staff_hours_centre",
        "staff_gap",
    ).orderBy("rank")


def top_overstaffed(scored: DataFrame, n: int = TOP_K) -> DataFrame:
    return _top_gaps(scored, True, n)


def top_understaffed(scored: DataFrame, n: int = TOP_K) -> DataFrame:
    return _top_gaps(scored, False, n)


def load_forecasts(raw: DataFrame) -> DataFrame:
    """Saved forecasts with NaN read as null and exact repeats once."""
    return raw.withColumns(
        {c: nan_to_null(c) for c in ("predicted_revenue", "weather_score", "staff_hours")}
    ).distinct()


def forecast_staffing(forecasts: DataFrame) -> DataFrame:
    return with_band(forecasts)


def venue_staffing_plan(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Staffing bands of forecasts at each venue's own median revenue per staff hour.

    Forecasts find their venue by the cleaned id. Venues without weeks of positive revenue and
    hours get the general rate.
    """
    worked = panel.where((F.col("revenue") > 0) & (F.col("staff_hours") > 0))
    rates = worked.groupBy(F.col("venue_id").alias("venue")).agg(
        F.median(F.col("revenue") / F.col("staff_hours")).alias("own_rate")
    )
    rate = F.coalesce("own_rate", F.lit(REVENUE_PER_STAFF_HOUR))
    planned = forecasts.join(rates, clean_venue_id("venue_id") == F.col("venue"), "left")
    return planned.select(
        "forecast_id",
        "date",
        "venue_id",
        "predicted_revenue",
        rate.alias("revenue_per_staff_hour"),
        *[c.alias(n) for n, c in staffing_band_columns("predicted_revenue", rate).items()],
    )


def forecast_follow_up(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Saved forecasts beside the week's actual figures, where the panel has the week.

    Venue ids of forecasts are cleaned like those of the panel. Each of several forecasts of
    a week gives a row.
    """
    asked = forecasts.select(
        "forecast_id", "date", clean_venue_id("venue_id").alias("venue_id"), "predicted_revenue"
    )
    actual = panel.select("date", "venue_id", "revenue", "staff_hours")
    rows = with_abs_pct_error(with_staff_gap(asked.join(actual, ["date", "venue_id"])))
    return rows.select(
        "forecast_id",
        "date",
        "venue_id",
        "revenue",
        "staff_hours",
        "predicted_revenue",
        "abs_pct_error",
        "suggested_staff_hours_centre",
        "staff_gap",
    )


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    banded = with_band(forecasts)
    return (
        banded.groupBy("venue_id")
        .agg(
            F.count_distinct("date").alias("weeks"),
            F.avg("predicted_revenue").alias("avg_future_revenue"),
            F.avg("suggested_staff_hours_centre").alias("avg_future_staff"),
        )
        .orderBy(F.desc_nulls_last("avg_future_revenue"), "venue_id")
    )


def venue_forecast_series(forecasts: DataFrame, venue: str | None = None) -> DataFrame:
    if venue is not None:
        rows = forecasts.where(F.col("venue_id") == F.lit(venue))
    else:
        first = forecasts.agg(F.min(F.struct("date", "venue_id")).alias("first"))
        pick = first.where(F.col("first").isNotNull()).select(
            F.col("first.venue_id").alias("venue_id")
        )
        rows = forecasts.join(F.broadcast(pick), "venue_id")
    return rows.select("forecast_id", "date", "venue_id", "predicted_revenue").orderBy(
        "date", "forecast_id"
    )
