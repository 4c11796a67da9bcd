import datetime as dt

import pytest

from panelcast.functions.calendar import calendar_columns, is_sunday
from panelcast.functions.cleaning import clean_venue_id, is_valid_venue_id
from panelcast.functions.rounding import round_half_even, round_shortest
from panelcast.functions.staffing import staffing_band_columns


@pytest.mark.parametrize(
    "predicted, expected",
    [
        (-5.0, (20.0, 18.0, 22.0)),
        (9999.0, (20.0, 18.0, 22.0)),
        (10125.0, (20.2, 18.2, 22.3)),
        (10375.0, (20.8, 18.7, 22.8)),
        (25000.0, (50.0, 45.0, 55.0)),
        (22712.07, (45.4, 40.9, 50.0)),
        (None, (None, None, None)),
    ],
)
def test_staffing_band(spark, predicted, expected):
    df = spark.createDataFrame([(predicted,)], "predicted_revenue double")
    row = df.select(*[c.alias(n) for n, c in staffing_band_columns().items()]).first()
    assert (
        row.suggested_staff_hours_centre,
        row.suggested_staff_hours_min,
        row.suggested_staff_hours_max,
    ) == expected


def test_rounding_rules(spark):
    df = spark.createDataFrame([(20.045,), (20.15,), (18507.8125,), (0.125,)], "x double")
    rows = df.select(
        round_half_even("x", 2).alias("e2"),
        round_half_even("x", 1).alias("e1"),
        round_shortest("x", 2).alias("s2"),
        round_shortest("x", 1).alias("s1"),
    ).collect()
    assert rows[0].e2 == 20.05 and rows[0].s2 == 20.05
    assert rows[1].e1 == 20.2 and rows[1].s1 == 20.1
    assert rows[2].s2 == 18507.81
    assert rows[3].s2 == 0.12


def test_round_shortest_keeps_large_and_negative_values(spark):
    df = spark.createDataFrame([(-1234567.875,), (None,)], "x double")
    rows = df.select(round_shortest("x", 2).alias("r")).collect()
    assert rows[0].r == -1234567.88
    assert rows[1].r is None


def test_calendar_pairs_year_with_iso_week(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1),), (dt.date(2024, 12, 29),), (dt.date(2024, 12, 28),)], "date date"
    )
    rows = df.select(
        *[c.alias(n) for n, c in calendar_columns().items()], is_sunday().alias("sun")
    ).collect()
    assert (rows[0].year, rows[0].month, rows[0].week_of_year, rows[0].sun) == (2023, 1, 52, True)
    assert (rows[1].year, rows[1].month, rows[1].week_of_year) == (2024, 12, 52)
    assert rows[2].sun is False


def test_venue_id_cleaning(spark):
    ids = [" v12\t", "V3\n", "\r\nV07 ", "V", "W1", "V1a", "V١", None, "V 1"]
    df = spark.createDataFrame([(i,) for i in ids], "venue_id string")
    rows = df.select(
        clean_venue_id("venue_id").alias("c"), is_valid_venue_id(clean_venue_id("venue_id")).alias("ok")
    ).collect()
    assert [r.c for r in rows[:3]] == ["V12", "V3", "V07"]
    assert [r.ok for r in rows] == [True, True, True, False, False, False, False, False, False]
