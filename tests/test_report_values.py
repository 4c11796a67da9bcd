"""Values and order of the simple reports, worked out by hand on small tables."""

import datetime as dt

import pytest

from panelcast.operators import evaluation as ev
from panelcast.operators import features as feat
from panelcast.operators import reports
from tests.fixtures import TINY_PANEL, tiny_panel

D = dt.date.fromisoformat
SCORED = "score_id long, date date, venue_id string, revenue double, staff_hours double, predicted_revenue double"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores: V1 has missing figures and two scores of one week."""
    return spark.createDataFrame(
        [
            (1, D("2024-01-07"), "V1", 10000.0, 30.0, 11000.0),
            (2, D("2024-01-14"), "V1", 12000.0, None, 15000.0),
            (3, D("2024-01-14"), "V1", None, 40.0, 16000.0),
            (4, D("2024-01-21"), "V1", 14000.0, 20.0, None),
            (5, D("2024-01-07"), "V2", 50000.0, 100.0, 40000.0),
            (6, D("2024-01-14"), "V2", 30000.0, 10.0, 60000.0),
            (7, D("2024-01-07"), "V3", None, None, 5000.0),
        ],
        SCORED,
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    """Made-up forecasts, two of them for one week."""
    return spark.createDataFrame(
        [
            (1, D("2024-02-11"), "V2", 20000.0),
            (2, D("2024-02-04"), "V2", 5000.0),
            (3, D("2024-02-04"), "V2", 35000.0),
            (4, D("2024-02-04"), "V3", 90000.0),
            (5, D("2024-02-11"), "V4", None),
        ],
        "forecast_id long, date date, venue_id string, predicted_revenue double",
    )


def test_feature_matrix_has_the_inputs_in_the_models_order(spark):
    complete = feat.drop_incomplete(feat.panel_features(tiny_panel(spark)))
    found = {(r.venue_id, r.date): r for r in feat.feature_matrix(complete).collect()}
    assert len(found) == 7
    row = found["A", D("2024-12-08")]
    assert row.revenue == 14000
    assert row.features == [2024, 12, 49, 1.0, 1, 0, 62, 27, 12000, 12000]
    assert list(row)[3:-1] == row.features


def test_demand_multiplier_combines_season_and_drivers(spark):
    days = [
        (D("2024-07-07"), 1.0, 1, 1), (D("2024-04-07"), 0.0, 0, 0), (D("2024-12-01"), 0.5, 0, 1),
        (D("2024-04-14"), None, 0, 0),
    ]
    panel = spark.createDataFrame(
        [("V1", *d) for d in days], "venue_id string, date date, weather_score double, local_event int, promotion int"
    )
    found = {r.date: r.demand_multiplier for r in reports.demand_multiplier(panel).collect()}
    assert found == {
        D("2024-07-07"): pytest.approx(1.2 * 1.15 * 1.25 * 1.2),
        D("2024-04-07"): 1.0,
        D("2024-12-01"): pytest.approx(0.85 * 1.075 * 1.2),
        D("2024-04-14"): None,
    }


def test_panel_listings(spark):
    panel = tiny_panel(spark).orderBy("revenue")
    by_venue = sorted(TINY_PANEL, key=lambda r: (r[1], r[0]))
    assert [(r[1], str(r[0])) for r in rows(reports.preview(panel))] == [(r[1], r[0]) for r in by_venue[:5]]
    assert rows(reports.preview(panel))[0] == (D("2024-11-24"), *TINY_PANEL[0][1:])
    by_date = sorted((D(r[0]), r[1], r[2]) for r in TINY_PANEL)
    assert rows(reports.revenue_timeline(panel)) == by_date
    series = {r.venue_id: (r.dates, r.revenues) for r in reports.revenue_by_venue(panel).collect()}
    assert series["B"] == ([D("2024-12-01"), D("2024-12-08"), D("2024-12-22")], [8000.0, 9000.0, 7000.0])
    assert series["C"] == ([D("2024-12-29")], [30000.0]) and len(series) == 3


def test_venue_overview_counts_dates_and_skips_missing_figures(scored):
    assert rows(ev.venue_overview(scored)) == [
        ("V2", 2, 40000.0, 50000.0, 55.0),
        ("V1", 3, 12000.0, 14000.0, 30.0),
        ("V3", 1, None, 5000.0, None),
    ]


def test_parity_points_end_at_the_largest_value_of_complete_pairs(scored):
    assert sorted(rows(ev.parity_points(scored))) == [
        (1, 10000.0, 11000.0, 60000.0),
        (2, 12000.0, 15000.0, 60000.0),
        (5, 50000.0, 40000.0, 60000.0),
        (6, 30000.0, 60000.0, 60000.0),
    ]


def test_top_understaffed_starts_with_the_least_gap(scored):
    found = ev.top_understaffed(scored, 3).collect()
    assert [(r.rank, r.score_id, r.suggested_staff_hours_centre, r.staff_gap) for r in found] == [
        (1, 6, 120.0, -110.0),
        (2, 1, 22.0, 8.0),  # equal gaps: the earlier week first
        (3, 3, 32.0, 8.0),
    ]


def test_one_venues_scored_weeks(scored):
    assert rows(ev.venue_actual_vs_predicted(scored)) == [
        (1, D("2024-01-07"), "V1", 10000.0, 11000.0),
        (2, D("2024-01-14"), "V1", 12000.0, 15000.0),
        (3, D("2024-01-14"), "V1", None, 16000.0),
        (4, D("2024-01-21"), "V1", 14000.0, None),
    ]
    assert rows(ev.latest_staffing(scored, n=3)) == [
        (4, D("2024-01-21"), "V1", 14000.0, None, 20.0, None, None, None),
        (3, D("2024-01-14"), "V1", None, 16000.0, 40.0, 28.8, 32.0, 35.2),
        (2, D("2024-01-14"), "V1", 12000.0, 15000.0, None, 27.0, 30.0, 33.0),
    ]
    assert rows(ev.recent_staffing_band(scored, n=2)) == [
        (3, D("2024-01-14"), 40.0, 28.8, 32.0, 35.2),
        (4, D("2024-01-21"), 20.0, None, None, None),
    ]
    assert [r[0] for r in rows(ev.recent_staffing_band(scored, "V2"))] == [5, 6]


def test_forecast_reports(forecasts):
    assert rows(ev.forecast_summary(forecasts)) == [
        ("V3", 1, 90000.0, 180.0),
        ("V2", 2, 20000.0, pytest.approx((20 + 40 + 70) / 3)),
        ("V4", 1, None, None),
    ]
    assert rows(ev.venue_forecast_series(forecasts)) == [
        (2, D("2024-02-04"), "V2", 5000.0),
        (3, D("2024-02-04"), "V2", 35000.0),
        (1, D("2024-02-11"), "V2", 20000.0),
    ]
    assert [r[0] for r in rows(ev.venue_forecast_series(forecasts, "V4"))] == [5]
