"""Queries with their parameters set, and the forecast backtest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators import model as mdl
from panelcast.plans import export, panel_reports, score_reports
from tests.fixtures import tiny_panel

SMALL = mdl.ForestSettings(num_trees=6, max_depth=4)


@pytest.mark.parametrize(
    "query", ["venue_actual_vs_predicted", "latest_staffing", "recent_staffing_band", "venue_drilldown"]
)
def test_scored_weeks_of_a_chosen_venue(spark, data_root, query):
    tables = f"{data_root}/sf0.001"
    scored = score_reports.load_scored_weeks(spark, tables)
    venue = scored.agg(F.max("venue_id")).first()[0]
    own = {r.score_id for r in scored.where(F.col("venue_id") == venue).collect()}
    got = [r.score_id for r in getattr(score_reports, query)(spark, tables, venue).collect()]
    assert got and set(got) <= own
    assert getattr(score_reports, query)(spark, tables, "no such venue").count() == 0


def test_forecasts_of_a_chosen_venue(spark, data_root):
    tables = f"{data_root}/sf0.001"
    venue = score_reports.load_forecasts(spark, tables).agg(F.max("venue_id")).first()[0]
    rows = score_reports.venue_forecast_series(spark, tables, venue).collect()
    assert rows and {r.venue_id for r in rows} == {venue}


def test_spine_range_and_horizon(spark, data_root):
    tables = f"{data_root}/sf0.001"
    venues = panel_reports.latest_state(spark, tables).count()
    spine = panel_reports.weekly_spine(spark, tables, "2023-01-01", "2023-01-15")
    assert spine.count() == 3 * venues
    assert panel_reports.naive_recursive_forecast(spark, tables, 2).count() == 2 * venues
    assert panel_reports.naive_recursive_forecast(spark, tables, 0).count() == 0


def test_importances_as_csv(spark, scratch_dir):
    rows = [("b", 0.25, 2), ("a", 0.75, 1)]
    importances = spark.createDataFrame(rows, "feature string, importance double, rank int")
    export.export_importances(importances, scratch_dir)
    again = export.export_importances(importances, scratch_dir)
    assert [tuple(r) for r in again.collect()] == [("a", 0.75), ("b", 0.25)]


def test_forest_does_not_depend_on_the_number_of_partitions(spark):
    panel = tiny_panel(spark)
    weights = [
        mdl.forest_of(mdl.train(p, settings=SMALL).model).featureImportances
        for p in (panel.repartition(2), panel.repartition(5))
    ]
    assert weights[0] == weights[1]
