"""Physical plans: Spark-native expressions, pruned scans, no global windows."""

import re

from panelcast.operators import features as feat
from panelcast.operators import reports
from panelcast.plans import panel_reports, score_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_and_reports_stay_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (
        panel_reports.panel_features(spark, tables),
        panel_reports.promotion_effect(spark, tables),
        score_reports.staff_gap_summary(spark, tables),
        panel_reports.naive_recursive_forecast(spark, tables),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_growth_reads_five_columns_once(spark, data_root):
    plan = _plan(panel_reports.like_for_like_growth(spark, f"{data_root}/sf0.001"))
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read == {"date", "venue_id", "revenue", "loaded_at", "record_id"}


def test_features_use_one_exchange_by_venue(spark, data_root):
    panel = panel_reports.load_panel(spark, f"{data_root}/sf0.001")
    plan = _plan(feat.panel_features(panel, include_prior_average=True))
    # One shuffle curates the feed (keyed by venue-week, after a map-side
    # partial aggregate); one more by venue serves all three window columns.
    assert len(re.findall(r"Exchange hashpartitioning\(venue_id#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(venue_id#\d+, date#\d+, \d+\)", plan)) == 1
    assert "partial_max_by" in plan
    assert "SinglePartition" not in plan


def test_venue_filter_reaches_the_scan(spark, data_root):
    scored = score_reports.load_scored_weeks(spark, f"{data_root}/sf0.001")
    plan = _plan(scored.where("venue_id = 'V1'"))
    assert "PushedFilters: [IsNotNull(venue_id), EqualTo(venue_id,V1)]" in plan


def test_top_k_is_planned_as_take_ordered(spark, data_root):
    plan = _plan(score_reports.top_overstaffed(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_spine_generates_per_venue(spark, data_root):
    panel = panel_reports.load_panel(spark, f"{data_root}/sf0.001")
    plan = _plan(reports.weekly_spine(panel))
    assert "CartesianProduct" not in plan


def test_reports_read_only_the_columns_they_need(spark, data_root):
    plan = _plan(panel_reports.promotion_effect(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    for unused in ("staff_hours", "weather_score", "opening_hours", "comment", "source_file"):
        assert unused not in schema
    for used in ("revenue", "promotion", "loaded_at", "record_id"):
        assert used in schema
