"""Seeded weekly panels generated on the executors.

Given a grid of (venue_id, date) rows, every draw is derived from a hash of
the seed, the venue, the date and the draw's name, so a row's values do not
depend on partitioning, row order or the size of the grid. Used to build
panels of any size with a known generating process: for load tests and for
judging model accuracy where the true demand drivers are known.

The generating process: a base revenue per venue (uniform whole number
15000 to 29999); weather 0, 0.5 or 1 with probabilities 0.3, 0.4 and 0.3;
promotion with probability 0.2; local event with probability 0.15; opening
hours uniform 60 to 89 (no effect on revenue); revenue = base x demand
multiplier x Normal(1, 0.08), to 2 places; staff hours = max(20, revenue / 500
+ Normal(0, 5)), to 1 place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import iso_week
from panelcast.functions.rounding import round_half_even
from panelcast.operators.reports import (
    EVENT_UPLIFT,
    PROMOTION_UPLIFT,
    WEATHER_UPLIFT,
    season_factor,
)
from panelcast.sources.schemas import PANEL_COLUMNS

# Parameters of the generating process.
BASE_REVENUE_LOW = 15000
BASE_REVENUE_HIGH = 29999
WEATHER_POOR_P = 0.3
WEATHER_FAIR_P = 0.4
PROMOTION_P = 0.2
EVENT_P = 0.15
OPENING_HOURS_LOW = 60
OPENING_HOURS_HIGH = 89
REVENUE_NOISE_SD = 0.08
STAFF_NOISE_SD = 5.0
STAFF_FLOOR = 20.0
REVENUE_PER_STAFF_HOUR = 500.0


def uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) from the first 32 bits of an MD5 hash."""
    parts = [F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys], F.lit(name)]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (head + F.lit(0.5)) / F.lit(float(2**32))


def normal(seed: int, name: str, *keys: Column | str) -> Column:
    """A standard normal draw (Box-Muller over two hash-derived uniforms)."""
    u1 = uniform(seed, f"{name}:1", *keys)
    u2 = uniform(seed, f"{name}:2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _integer_between(u: Column, low: int, high: int) -> Column:
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def generate_panel(grid: DataFrame, seed: int = 42) -> DataFrame:
    """A synthetic panel over ``grid`` (one row per venue_id and date)."""
    keys = ("venue_id", "date")
    base = _integer_between(uniform(seed, "base", "venue_id"), BASE_REVENUE_LOW, BASE_REVENUE_HIGH)
    w = uniform(seed, "weather", *keys)
    weather = (
        F.when(w < F.lit(WEATHER_POOR_P), F.lit(0.0))
        .when(w < F.lit(WEATHER_POOR_P + WEATHER_FAIR_P), F.lit(0.5))
        .otherwise(F.lit(1.0))
    )
    drawn = grid.select(
        "venue_id",
        "date",
        base.alias("base"),
        weather.alias("weather_score"),
        (uniform(seed, "promotion", *keys) < F.lit(PROMOTION_P)).cast("int").alias("promotion"),
        (uniform(seed, "event", *keys) < F.lit(EVENT_P)).cast("int").alias("local_event"),
        _integer_between(
            uniform(seed, "opening", *keys), OPENING_HOURS_LOW, OPENING_HOURS_HIGH
        ).alias("opening_hours"),
        normal(seed, "revenue", *keys).alias("z_revenue"),
        normal(seed, "staff", *keys).alias("z_staff"),
    )
    expected = (
        F.col("base")
        * season_factor("date")
        * (F.lit(1.0) + F.lit(WEATHER_UPLIFT) * F.col("weather_score"))
        * (F.lit(1.0) + F.lit(PROMOTION_UPLIFT) * F.col("promotion"))
        * (F.lit(1.0) + F.lit(EVENT_UPLIFT) * F.col("local_event"))
    )
    revenue = expected * (F.lit(1.0) + F.lit(REVENUE_NOISE_SD) * F.col("z_revenue"))
    hours = revenue / F.lit(REVENUE_PER_STAFF_HOUR) + F.lit(STAFF_NOISE_SD) * F.col("z_staff")
    hours = F.when(hours < F.lit(STAFF_FLOOR), F.lit(STAFF_FLOOR)).otherwise(hours)
    return drawn.select(
        "date",
        "venue_id",
        round_half_even(revenue, 2).alias("revenue"),
        round_half_even(hours, 1).alias("staff_hours"),
        "weather_score",
        "local_event",
        "promotion",
        "opening_hours",
        iso_week("date").alias("week_of_year"),
    ).select(*PANEL_COLUMNS)
