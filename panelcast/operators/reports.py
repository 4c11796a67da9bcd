"""Panel reports: demand drivers, variation, series shape and calendars.

All reports are grouped aggregates (partial aggregation before the shuffle)
or narrow projections. Ordered outputs sort only what they return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns

# Labels of the 0/1 flags in the driver reports.
PROMOTION_LABELS = {0: "No promotion", 1: "Promotion"}
EVENT_LABELS = {0: "No event", 1: "Event"}

# Seasonal demand: summer months lift demand, the winter months around the
# new year lower it.
SUMMER_MONTHS = [6, 7, 8]
WINTER_MONTHS = [11, 12, 1]
SUMMER_FACTOR = 1.2
WINTER_FACTOR = 0.85
WEATHER_UPLIFT = 0.15
PROMOTION_UPLIFT = 0.20
EVENT_UPLIFT = 0.25

# Takings this many times above or below a venue's median look like keying errors.
SUSPECT_FACTOR = 10.0


def _label(col: str, labels: dict[int, str]) -> Column:
    expr = None
    for value, text in labels.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def mean_revenue_by(panel: DataFrame, key: str) -> DataFrame:
    """Rows and mean revenue per non-null value of ``key``."""
    return (
        panel.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_weeks"), F.avg("revenue").alias("avg_revenue"))
    )


def promotion_effect(panel: DataFrame) -> DataFrame:
    out = mean_revenue_by(panel, "promotion")
    return out.select(
        "promotion", _label("promotion", PROMOTION_LABELS).alias("label"), "n_weeks", "avg_revenue"
    ).orderBy("promotion")


def event_effect(panel: DataFrame) -> DataFrame:
    out = mean_revenue_by(panel, "local_event")
    return out.select(
        "local_event", _label("local_event", EVENT_LABELS).alias("label"), "n_weeks", "avg_revenue"
    ).orderBy("local_event")


def weather_effect(panel: DataFrame) -> DataFrame:
    return mean_revenue_by(panel, "weather_score").orderBy("weather_score")


def region_effect(panel: DataFrame) -> DataFrame:
    return mean_revenue_by(panel, "region_code").orderBy("region_code")


def venue_variation(panel: DataFrame) -> DataFrame:
    """Per venue: rows, mean, sample deviation and coefficient of variation."""
    out = panel.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg("revenue").alias("avg_revenue"),
        F.stddev_samp("revenue").alias("stddev_revenue"),
    )
    cv = F.when(
        F.col("stddev_revenue").isNotNull() & (F.col("avg_revenue") != 0),
        F.col("stddev_revenue") / F.col("avg_revenue"),
    )
    return out.withColumn("cv", cv).orderBy(F.desc_nulls_last("cv"), "venue_id")


def preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest (venue_id, date)."""
    return panel.orderBy("venue_id", "date").limit(n)


def revenue_timeline(panel: DataFrame) -> DataFrame:
    """Every venue's points by date; revenues of one date are not summed."""
    return panel.select("date", "venue_id", "revenue").orderBy("date", "venue_id")


def revenue_by_venue(panel: DataFrame) -> DataFrame:
    """One row per venue with its dates and revenues in date order."""
    series = panel.groupBy("venue_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "revenue"))).alias("s")
    )
    return series.select(
        "venue_id",
        F.transform("s", lambda x: x["date"]).alias("dates"),
        F.transform("s", lambda x: x["revenue"]).alias("revenues"),
    )


def series_gap_report(panel: DataFrame) -> DataFrame:
    """Missing weeks per venue between its first and last week.

    Gaps come from the distance to the previous row in one window pass; the
    aggregate that follows reuses the window's partitioning by venue.
    """
    w = Window.partitionBy("venue_id").orderBy("date")
    gaps = panel.select(
        "venue_id",
        "date",
        (F.date_diff("date", F.lag("date").over(w)) / F.lit(7) - F.lit(1)).alias("gap"),
    )
    out = gaps.groupBy("venue_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.coalesce(F.max("gap"), F.lit(0.0)).alias("longest_gap"),
    )
    expected = (F.floor(F.date_diff("last_date", "first_date") / F.lit(7)) + 1).cast("long")
    return out.select(
        "venue_id",
        "first_date",
        "last_date",
        "n_weeks",
        expected.alias("expected_weeks"),
        (expected - F.col("n_weeks")).alias("missing_weeks"),
        F.greatest(F.floor("longest_gap"), F.lit(0)).cast("long").alias("longest_gap_weeks"),
    )


def like_for_like_growth(panel: DataFrame) -> DataFrame:
    """Takings per date against 364 days earlier, of venues that traded on both dates.

    The earlier week is found in a window over the venue, so the panel is shuffled by venue
    once and not joined with itself. Growth is null where the earlier takings sum to zero.
    """
    day = F.unix_date("date")
    year_before = Window.partitionBy("venue_id").orderBy(day).rangeBetween(-364, -364)
    pairs = panel.select(
        "date", "revenue", F.first("revenue").over(year_before).alias("revenue_year_before")
    )
    sums = (
        pairs.where(F.col("revenue_year_before").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_venues"),
            F.sum("revenue").alias("revenue"),
            F.sum("revenue_year_before").alias("revenue_year_before"),
        )
    )
    before = F.col("revenue_year_before")
    growth = F.when(before != 0, F.col("revenue") / before - 1)
    return sums.withColumn("growth", growth).orderBy("date")


def suspect_takings(panel: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Weeks whose revenue is over ``factor`` times the venue's median, or under its ``factor``-th part.

    ``panel`` also has the ``record_id`` and ``source_file`` of each row. Only revenue above zero
    counts, for the median too: closed weeks and refunds are no keying errors.
    """
    if not factor > 1:
        raise ValueError("factor must be above 1")
    trading = panel.where(F.col("revenue") > 0)
    typical = F.median("revenue").over(Window.partitionBy("venue_id"))
    revenue, usual = F.col("revenue"), F.col("typical_revenue")
    return (
        trading.withColumn("typical_revenue", typical)
        .where((revenue > F.lit(factor) * usual) | (revenue < usual / F.lit(factor)))
        .select(
            "venue_id",
            "date",
            "record_id",
            "source_file",
            "revenue",
            "typical_revenue",
            (revenue / usual).alias("ratio"),
        )
        .orderBy("venue_id", "date")
    )


def calendar_features(panel: DataFrame) -> DataFrame:
    return panel.select("venue_id", "date", *[c.alias(n) for n, c in calendar_columns().items()])


def season_factor(date: Column | str = "date") -> Column:
    m = F.month(F.col(date) if isinstance(date, str) else date)
    return (
        F.when(m.isin(SUMMER_MONTHS), F.lit(SUMMER_FACTOR))
        .when(m.isin(WINTER_MONTHS), F.lit(WINTER_FACTOR))
        .otherwise(F.lit(1.0))
    )


def demand_multiplier_column() -> Column:
    return (
        season_factor("date")
        * (F.lit(1.0) + F.lit(WEATHER_UPLIFT) * F.col("weather_score"))
        * (F.lit(1.0) + F.lit(PROMOTION_UPLIFT) * F.col("promotion"))
        * (F.lit(1.0) + F.lit(EVENT_UPLIFT) * F.col("local_event"))
    )


def demand_multiplier(panel: DataFrame) -> DataFrame:
    return panel.select("venue_id", "date", demand_multiplier_column().alias("demand_multiplier"))


def _sunday_sequence(start: Column, end: Column) -> Column:
    """Every Sunday from ``start`` to ``end`` inclusive; null when none."""
    first = F.next_day(F.date_sub(start, 1), "SUN")
    return F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 7 DAYS")))


def weekly_spine(
    panel: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Every venue crossed with every Sunday of a range (default: the panel's)."""
    venues = panel.select("venue_id").distinct()
    if start_date is None or end_date is None:
        bounds = panel.agg(F.min("date").alias("start"), F.max("date").alias("end"))
        if start_date is not None:
            bounds = bounds.withColumn("start", F.lit(start_date).cast("date"))
        if end_date is not None:
            bounds = bounds.withColumn("end", F.lit(end_date).cast("date"))
    else:
        bounds = panel.sparkSession.range(1).select(
            F.lit(start_date).cast("date").alias("start"), F.lit(end_date).cast("date").alias("end")
        )
    # One row of bounds is broadcast; each venue then generates its own weeks.
    grid = venues.crossJoin(F.broadcast(bounds))
    return grid.select(
        "venue_id", F.explode(_sunday_sequence(F.col("start"), F.col("end"))).alias("date")
    )
