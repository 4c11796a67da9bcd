"""Growth, suspect takings, version history, driver effects and staffing plans on small panels."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import drivers, reports
from panelcast.operators import evaluation as ev
from tests.fixtures import tiny_panel

D = dt.date.fromisoformat


def test_growth_counts_only_venues_with_both_weeks(spark):
    rows = [
        (D("2023-01-01"), "V1", 100.0), (D("2023-12-31"), "V1", 150.0),
        (D("2023-01-01"), "V2", 300.0), (D("2023-12-31"), "V2", 250.0),
        (D("2023-12-31"), "V3", 999.0), (D("2023-01-08"), "V1", 0.0), (D("2024-01-07"), "V1", 5.0),
        (D("2024-01-14"), "V1", 5.0),
    ]
    found = reports.like_for_like_growth(spark.createDataFrame(rows, "date date, venue_id string, revenue double"))
    assert [tuple(r) for r in found.collect()] == [
        (D("2023-12-31"), 2, 400.0, 400.0, 0.0),
        (D("2024-01-07"), 1, 5.0, 0.0, None),
    ]


def test_suspect_takings_are_far_from_the_median_of_trading_weeks(spark):
    revenues = [100.0, 110.0, 0.0, -900.0, 1200.0, 9.0, 90.0, 105.0]
    rows = [(D("2024-01-07") + dt.timedelta(7 * i), "V1", r, i, "drop.csv") for i, r in enumerate(revenues)]
    rows.append((D("2024-01-07"), "V2", 1e9, 99, None))
    panel = spark.createDataFrame(
        rows, "date date, venue_id string, revenue double, record_id long, source_file string"
    )
    found = reports.suspect_takings(panel).collect()
    assert [(r.record_id, r.typical_revenue) for r in found] == [(4, 102.5), (5, 102.5)]
    assert found[0].ratio == pytest.approx(1200 / 102.5)
    assert reports.suspect_takings(panel, 11.5).count() == 1
    with pytest.raises(ValueError):
        reports.suspect_takings(panel, 1.0)


def panel_with_effects(spark, noise, promotion=None):
    """Made-up weeks of venues of very different size, with known effects."""
    rng = np.random.default_rng(3)
    rows = []
    for venue in range(6):
        for week in range(40 + 20 * venue):
            date = D("2022-01-02") + dt.timedelta(7 * week)
            weather, event = float(rng.choice([0, 0.5, 1])), int(rng.integers(2))
            promoted = int(rng.integers(2)) if promotion is None else promotion
            log = venue + 0.1 * date.month + 0.3 * date.year % 5 + 0.2 * weather - 0.1 * event + 0.4 * promoted
            rows.append((date, f"V{venue}", float(np.exp(log + noise * rng.normal())), weather, event, promoted))
    rows.append((D("2022-01-02"), "V99", 1e9, 1.0, 1, 1 if promotion is None else promotion))
    rows.append((D("2022-01-02"), "V0", -5.0, 1.0, 1, 1))
    rows.append((D("2022-01-02"), "V0", 5.0, None, 1, 1))
    return rows, spark.createDataFrame(
        rows, "date date, venue_id string, revenue double, weather_score double, local_event int, promotion int"
    )


def test_driver_effects_equal_least_squares_with_all_constants(spark):
    rows, panel = panel_with_effects(spark, noise=0.3)
    used = [r for r in rows if r[2] > 0 and r[3] is not None]
    keys = [[r[1] for r in used], [r[0].year for r in used], [r[0].month for r in used]]
    dummies = [np.array([[k == v for v in sorted(set(key))] for k in key], float) for key in keys]
    design = np.column_stack([np.array([r[3:] for r in used], float), *dummies])
    expected = np.linalg.lstsq(design, np.log([r[2] for r in used]), rcond=None)[0][:3]
    found = drivers.driver_effects(panel.repartition(5)).collect()
    assert [r.driver for r in found] == drivers.DRIVERS and {r.n_weeks for r in found} == {len(used)}
    assert [r.effect for r in found] == pytest.approx(list(np.expm1(expected)), rel=1e-8)


def test_effects_that_the_weeks_do_not_determine_are_null(spark):
    _, panel = panel_with_effects(spark, noise=0.0, promotion=1)
    found = {r.driver: r.effect for r in drivers.driver_effects(panel).collect()}
    assert found["promotion"] is None and found["weather_score"] == pytest.approx(np.expm1(0.2))
    same = panel.withColumn("promotion", F.col("local_event"))
    found = {r.driver: r.effect for r in drivers.driver_effects(same).collect()}
    assert found["promotion"] is None and found["local_event"] is None
    assert found["weather_score"] == pytest.approx(np.expm1(0.2))
    single = drivers.driver_effects(panel.where("venue_id = 'V99'")).collect()
    assert [(r.n_weeks, r.effect) for r in single] == [(1, None)] * 3
    assert [(r.n_weeks, r.effect) for r in drivers.driver_effects(panel.limit(0)).collect()] == [(0, None)] * 3


def test_staffing_plan_uses_each_venues_own_rate(spark):
    forecasts = spark.createDataFrame(
        [(1, D("2025-01-05"), " a", 33000.0), (2, D("2025-01-05"), "Z", 30000.0), (3, D("2025-01-05"), "A", None)],
        "forecast_id long, date date, venue_id string, predicted_revenue double",
    )
    found = {r.forecast_id: r for r in ev.venue_staffing_plan(forecasts, tiny_panel(spark)).collect()}
    rate = np.median([10000 / 20, 12000 / 25, 14000 / 27, 16000 / 33, 18000 / 35, 20000 / 41])
    assert found[1].revenue_per_staff_hour == pytest.approx(rate) and found[1].venue_id == " a"
    assert found[1].suggested_staff_hours_centre == round(33000 / rate, 1)
    assert tuple(found[2])[4:] == (500.0, 60.0, 54.0, 66.0)
    assert tuple(found[3])[5:] == (None, None, None)
