"""Operators on the hand-made panel, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import evaluation as ev
from panelcast.operators import features as feat
from panelcast.operators import reports, split
from tests.fixtures import tiny_panel

D = dt.date.fromisoformat


def by_venue(rows, col):
    out = {}
    for r in rows:
        out.setdefault(r.venue_id, []).append(r[col])
    return out


def test_lag_and_moving_averages(spark):
    panel = tiny_panel(spark)
    f = feat.panel_features(panel, include_prior_average=True).orderBy("venue_id", "date").collect()
    assert by_venue(f, "revenue_lag_1") == {
        "A": [None, 10000, 12000, 14000, 16000, 18000],
        "B": [None, 8000, 9000],
        "C": [None],
    }
    assert by_venue(f, "revenue_ma_4") == {
        "A": [10000, 11000, 12000, 13000, 15000, 17000],
        "B": [8000, 8500, 8000],
        "C": [30000],
    }
    assert by_venue(f, "revenue_ma_4_prior") == {
        "A": [None, 10000, 11000, 12000, 13000, 15000],
        "B": [None, 8000, 8500],
        "C": [None],
    }


def test_split_cuts_through_a_date(spark):
    complete = feat.drop_incomplete(feat.panel_features(tiny_panel(spark)))
    parts = split.chronological_split(complete).collect()
    assert len(parts) == 7
    test = sorted((r.venue_id, r.date) for r in parts if r.is_test)
    assert test == [("A", D("2024-12-29")), ("B", D("2024-12-22"))]


def test_split_is_complete_disjoint_and_ordered(spark):
    panel = tiny_panel(spark)
    # Rows repeated on other dates make every date hold several venues.
    more = panel.withColumn("venue_id", F.concat("venue_id", F.lit("x")))
    complete = feat.drop_incomplete(feat.panel_features(panel.unionByName(more)))
    parts = split.chronological_split(complete).collect()
    n = len(parts)
    train = [r for r in parts if not r.is_test]
    test = [r for r in parts if r.is_test]
    assert len(train) == int(0.8 * n) and len(train) + len(test) == n
    assert max((r.date, r.venue_id) for r in train) < min((r.date, r.venue_id) for r in test)


def test_errors_and_gaps_with_lag_as_prediction(spark):
    complete = feat.drop_incomplete(feat.panel_features(tiny_panel(spark)))
    scored = complete.select(
        F.monotonically_increasing_id().alias("score_id"),
        "date",
        "venue_id",
        "revenue",
        "staff_hours",
        F.col("revenue_lag_1").alias("predicted_revenue"),
    )
    m = ev.error_metrics(scored).first()
    assert (round(m.mae, 2), round(m.rmse, 2), round(m.mape, 2)) == (1857.14, 1889.82, 14.89)
    gaps = {r.venue_id: r for r in ev.staff_gap_summary(scored).collect()}
    assert (round(gaps["A"].avg_gap, 2), gaps["A"].min_gap, gaps["A"].max_gap) == (4.2, 3, 5)
    assert (gaps["B"].avg_gap, gaps["B"].min_gap, gaps["B"].max_gap) == (1.5, 1, 2)
    mape = {r.venue_id: round(r.mape_percent, 2) for r in ev.mape_by_venue(scored).collect()}
    assert mape == {"A": 12.91, "B": 19.84}


EXPECTED_FORECAST = {
    ("A", "2025-01-05"): (18500.00, 37.0, 33.3, 40.7),
    ("A", "2025-01-12"): (18312.50, 36.6, 33.0, 40.3),
    ("A", "2025-01-19"): (18507.81, 37.0, 33.3, 40.7),
    ("B", "2024-12-29"): (7500.00, 20.0, 18.0, 22.0),
    ("B", "2025-01-05"): (7687.50, 20.0, 18.0, 22.0),
    ("B", "2025-01-12"): (7742.19, 20.0, 18.0, 22.0),
    ("C", "2025-01-05"): (30000.00, 60.0, 54.0, 66.0),
    ("C", "2025-01-12"): (30000.00, 60.0, 54.0, 66.0),
    ("C", "2025-01-19"): (30000.00, 60.0, 54.0, 66.0),
}


def _as_dict(rows):
    return {
        (r.venue_id, r.date.isoformat()): (
            r.predicted_revenue,
            r.suggested_staff_hours_centre,
            r.suggested_staff_hours_min,
            r.suggested_staff_hours_max,
        )
        for r in rows
    }


def test_series_gaps_and_spine(spark):
    panel = tiny_panel(spark)
    gaps = {r.venue_id: r for r in reports.series_gap_report(panel).collect()}
    assert (gaps["B"].expected_weeks, gaps["B"].missing_weeks, gaps["B"].longest_gap_weeks) == (4, 1, 1)
    assert (gaps["A"].missing_weeks, gaps["C"].expected_weeks) == (0, 1)
    spine = reports.weekly_spine(panel, "2023-01-01", "2024-12-31")
    assert spine.where(F.col("venue_id") == "A").count() == 105
    assert reports.weekly_spine(panel, "2023-01-02", "2023-01-03").count() == 0
    assert reports.weekly_spine(panel, "2023-02-01", "2023-01-01").count() == 0


def test_top_gaps_break_ties_by_date_then_venue(spark):
    # Made-up scored weeks with equal gaps.
    rows = [
        (1, D("2024-01-14"), "V2", 1.0, 30.0, 5000.0),
        (2, D("2024-01-07"), "V3", 1.0, 30.0, 5000.0),
        (3, D("2024-01-07"), "V1", 1.0, 30.0, 5000.0),
        (4, D("2024-01-07"), "V4", 1.0, None, 5000.0),
    ]
    scored = spark.createDataFrame(
        rows, "score_id long, date date, venue_id string, revenue double, "
        "staff_hours double, predicted_revenue double"
    )
    top = ev.top_overstaffed(scored, 2).collect()
    assert [(r.rank, r.score_id) for r in top] == [(1, 3), (2, 2)]


def test_example_venue_and_drilldowns(spark):
    # Made-up scored weeks, with nulls, a zero and a negative actual.
    rows = [
        (1, D("2024-03-10"), "V2", 100.0, 30.0, 110.0),
        (2, D("2024-03-03"), "V9", 0.0, 30.0, 1.0),
        (3, D("2024-03-03"), "V10", -50.0, None, None),
        (4, D("2024-03-10"), "V10", None, 25.0, 9000.0),
    ]
    scored = spark.createDataFrame(
        rows, "score_id long, date date, venue_id string, revenue double, "
        "staff_hours double, predicted_revenue double"
    )
    assert ev.example_venue(scored).collect()[0].venue_id == "V10"
    assert ev.example_venue(scored.limit(0)).count() == 0
    drill = ev.venue_drilldown(scored).collect()
    assert [r.score_id for r in drill] == [3, 4]
    assert drill[0].abs_pct_error is None and drill[1].staff_gap == 5.0
    ape = {r.score_id: r.abs_pct_error for r in ev.with_abs_pct_error(scored).collect()}
    assert ape[2] == pytest.approx(1e6)


def test_split_matches_a_sorted_list(spark, data_root):
    from panelcast.plans.panel_reports import load_panel

    complete = feat.drop_incomplete(feat.panel_features(load_panel(spark, f"{data_root}/sf0.001")))
    for fraction in (0.0, 0.37, 0.8, 1.0):
        rows = split.chronological_split(complete, fraction).collect()
        ordered = sorted(rows, key=lambda r: (r.date, r.venue_id))
        trained = int(fraction * len(rows))
        assert [r.is_test for r in ordered] == [i >= trained for i in range(len(rows))]
    assert split.chronological_split(complete.limit(0)).count() == 0


def test_running_totals_positions(spark):
    from panelcast.operators.ranking import running_totals

    df = spark.createDataFrame([(f"v{i:04d}", i % 3) for i in range(500)], "k string, w long")
    rows = running_totals(df, ["k"], "w", partitions=7).orderBy("k").collect()
    total = 0
    for r in rows:
        assert r.cum_before == total
        total += r.w
        assert r.cum_incl == total
