"""Queries over saved backtest scores and saved forecasts.

The scored weeks are the saved scores with exact repeats once and NaN read as
null; venue ids are kept exactly as stored, so per-venue reports group on
them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation as ev
from panelcast.operators import ingest, upsert
from panelcast.plans.ingest import MERGED_PANEL_CTE
from panelcast.plans.panel_sql import CURATED_PANEL_CTE
from panelcast.sources.tables import (
    read_forecast_scores,
    read_holdout_scores,
    read_venue_week_updates,
    read_venue_weeks,
)


def load_scored_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.load_scored_weeks(read_holdout_scores(spark, tables_dir))


def load_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.load_forecasts(read_forecast_scores(spark, tables_dir))


SCORED_WEEKS_CTE = """
scored AS (
  SELECT DISTINCT score_id, date, venue_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(staff_hours) THEN NULL ELSE staff_hours END AS staff_hours,
         CASE WHEN isnan(predicted_revenue) THEN NULL ELSE predicted_revenue END
           AS predicted_revenue
  FROM holdout_scores
),
banded AS (
  SELECT *,
         CASE WHEN predicted_revenue / 500.0 < 20 THEN 20.0::DOUBLE
              ELSE predicted_revenue / 500.0 END AS h
  FROM scored
),
band AS (
  SELECT score_id, date, venue_id, revenue, staff_hours, predicted_revenue,
         round_even(h * 10, 0) / 10 AS suggested_staff_hours_centre,
         round_even((h * 0.9::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_min,
         round_even((h * 1.1::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_max,
         staff_hours - round_even(h * 10, 0) / 10 AS staff_gap,
         abs(revenue - predicted_revenue) / (abs(revenue) + 0.000001) AS abs_pct_error
  FROM banded
),
example AS (
  SELECT venue_id FROM scored ORDER BY date, venue_id LIMIT 1
)
"""

FORECASTS_CTE = """
forecasts AS (
  SELECT DISTINCT forecast_id, date, venue_id,
         CASE WHEN isnan(predicted_revenue) THEN NULL ELSE predicted_revenue END
           AS predicted_revenue,
         CASE WHEN isnan(weather_score) THEN NULL ELSE weather_score END AS weather_score,
         local_event, promotion, opening_hours,
         CASE WHEN isnan(staff_hours) THEN NULL ELSE staff_hours END AS staff_hours
  FROM forecast_scores
),
fh AS (
  SELECT *, CASE WHEN predicted_revenue / 500.0 < 20 THEN 20.0::DOUBLE
                 ELSE predicted_revenue / 500.0 END AS h
  FROM forecasts
),
fband AS (
  SELECT forecast_id, date, venue_id, predicted_revenue, weather_score, local_event, promotion,
         opening_hours, staff_hours,
         round_even(h * 10, 0) / 10 AS suggested_staff_hours_centre,
         round_even((h * 0.9::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_min,
         round_even((h * 1.1::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_max
  FROM fh
)
"""

LOAD_SCORED_WEEKS_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, revenue, staff_hours, predicted_revenue FROM scored"""


def staffing_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = load_scored_weeks(spark, tables_dir)
    return ev.with_band(scored).select(
        "score_id",
        "date",
        "venue_id",
        "predicted_revenue",
        "suggested_staff_hours_centre",
        "suggested_staff_hours_min",
        "suggested_staff_hours_max",
    )


STAFFING_BAND_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, predicted_revenue, suggested_staff_hours_centre,
       suggested_staff_hours_min, suggested_staff_hours_max
FROM band"""


def staff_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = load_scored_weeks(spark, tables_dir)
    return ev.with_staff_gap(scored).select(
        "score_id",
        "date",
        "venue_id",
        "revenue",
        "staff_hours",
        "suggested_staff_hours_centre",
        "staff_gap",
    )


STAFF_GAP_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, revenue, staff_hours, suggested_staff_hours_centre, staff_gap
FROM band"""


def abs_pct_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = load_scored_weeks(spark, tables_dir)
    return ev.with_abs_pct_error(scored).select(
        "score_id", "date", "venue_id", "revenue", "predicted_revenue", "abs_pct_error"
    )


ABS_PCT_ERROR_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, revenue, predicted_revenue, abs_pct_error FROM band"""


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.error_metrics(load_scored_weeks(spark, tables_dir))


ERROR_METRICS_SQL = f"""WITH {SCORED_WEEKS_CTE},
b AS (SELECT revenue AS y, predicted_revenue AS p FROM scored
      WHERE revenue IS NOT NULL AND predicted_revenue IS NOT NULL)
SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs((y - p) / (y + 0.000001))) AS mape
FROM b"""


def mape_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.mape_by_venue(load_scored_weeks(spark, tables_dir))


MAPE_BY_VENUE_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT venue_id, count(abs_pct_error) AS n_weeks, 100 * avg(abs_pct_error) AS mape_percent
FROM band GROUP BY venue_id"""


def venue_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.venue_overview(load_scored_weeks(spark, tables_dir))


VENUE_OVERVIEW_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT venue_id, count(DISTINCT date) AS n_weeks, avg(revenue) AS avg_revenue,
       avg(predicted_revenue) AS avg_predicted_revenue, avg(staff_hours) AS avg_staff_hours
FROM scored GROUP BY venue_id"""


def staff_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.staff_gap_summary(load_scored_weeks(spark, tables_dir))


STAFF_GAP_SUMMARY_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT venue_id, avg(staff_gap) AS avg_gap, min(staff_gap) AS min_gap, max(staff_gap) AS max_gap
FROM band GROUP BY venue_id"""


def parity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parity_points(load_scored_weeks(spark, tables_dir))


PARITY_POINTS_SQL = f"""WITH {SCORED_WEEKS_CTE},
b AS (SELECT score_id, revenue, predicted_revenue FROM scored
      WHERE revenue IS NOT NULL AND predicted_revenue IS NOT NULL)
SELECT score_id, revenue, predicted_revenue,
       (SELECT greatest(max(revenue), max(predicted_revenue)) FROM b) AS diagonal_end
FROM b"""


def example_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.example_venue(load_scored_weeks(spark, tables_dir))


EXAMPLE_VENUE_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT venue_id FROM example"""


def venue_actual_vs_predicted(
    spark: SparkSession, tables_dir: str, venue: str | None = None
) -> DataFrame:
    return ev.venue_actual_vs_predicted(load_scored_weeks(spark, tables_dir), venue)


VENUE_ACTUAL_VS_PREDICTED_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, revenue, predicted_revenue
FROM scored WHERE venue_id = (SELECT venue_id FROM example)
ORDER BY date, score_id"""


def latest_staffing(
    spark: SparkSession, tables_dir: str, venue: str | None = None
) -> DataFrame:
    return ev.latest_staffing(load_scored_weeks(spark, tables_dir), venue)


LATEST_STAFFING_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, venue_id, revenue, predicted_revenue, staff_hours,
       suggested_staff_hours_min, suggested_staff_hours_centre, suggested_staff_hours_max
FROM band WHERE venue_id = (SELECT venue_id FROM example)
ORDER BY date DESC, score_id DESC LIMIT 10"""


def recent_staffing_band(
    spark: SparkSession, tables_dir: str, venue: str | None = None
) -> DataFrame:
    return ev.recent_staffing_band(load_scored_weeks(spark, tables_dir), venue)


RECENT_STAFFING_BAND_SQL = f"""WITH {SCORED_WEEKS_CTE},
r AS (SELECT * FROM band WHERE venue_id = (SELECT venue_id FROM example)
      ORDER BY date DESC, score_id DESC LIMIT 12)
SELECT score_id, date, staff_hours, suggested_staff_hours_min, suggested_staff_hours_centre,
       suggested_staff_hours_max
FROM r ORDER BY date, score_id"""


def venue_drilldown(
    spark: SparkSession, tables_dir: str, venue: str | None = None
) -> DataFrame:
    return ev.venue_drilldown(load_scored_weeks(spark, tables_dir), venue)


VENUE_DRILLDOWN_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT score_id, date, revenue, predicted_revenue, abs_pct_error, staff_hours,
       suggested_staff_hours_min, suggested_staff_hours_centre, suggested_staff_hours_max,
       staff_gap
FROM band WHERE venue_id = (SELECT venue_id FROM example)
ORDER BY date, score_id"""


def top_overstaffed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.top_overstaffed(load_scored_weeks(spark, tables_dir))


TOP_OVERSTAFFED_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY staff_gap DESC, date, venue_id, score_id) AS INTEGER)
         AS rank,
       score_id, date, venue_id, revenue, staff_hours, suggested_staff_hours_centre, staff_gap
FROM band WHERE staff_gap IS NOT NULL
ORDER BY staff_gap DESC, date, venue_id, score_id LIMIT 10"""


def top_understaffed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.top_understaffed(load_scored_weeks(spark, tables_dir))


TOP_UNDERSTAFFED_SQL = f"""WITH {SCORED_WEEKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY staff_gap, date, venue_id, score_id) AS INTEGER) AS rank,
       score_id, date, venue_id, revenue, staff_hours, suggested_staff_hours_centre, staff_gap
FROM band WHERE staff_gap IS NOT NULL
ORDER BY staff_gap, date, venue_id, score_id LIMIT 10"""


def forecast_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.forecast_staffing(load_forecasts(spark, tables_dir))


FORECAST_STAFFING_SQL = f"""WITH {FORECASTS_CTE}
SELECT * FROM fband"""


def venue_staffing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing bands of the saved forecasts at each venue's own revenue per staff hour."""
    panel = ingest.curate_panel(read_venue_weeks(spark, tables_dir), ["revenue", "staff_hours"])
    return ev.venue_staffing_plan(load_forecasts(spark, tables_dir), panel)


VENUE_STAFFING_PLAN_SQL = f"""WITH {CURATED_PANEL_CTE}, {FORECASTS_CTE},
rates AS (
  SELECT venue_id AS venue, median(revenue / staff_hours) AS own_rate
  FROM panel WHERE revenue > 0 AND staff_hours > 0 GROUP BY venue_id
),
planned AS (
  SELECT f.*, coalesce(own_rate, 500.0::DOUBLE) AS rate
  FROM forecasts f LEFT JOIN rates
    ON venue = upper(trim(f.venue_id, ' ' || chr(9) || chr(10) || chr(13)))
),
hours AS (
  SELECT *, CASE WHEN predicted_revenue / rate < 20 THEN 20.0::DOUBLE
                 ELSE predicted_revenue / rate END AS own_hours
  FROM planned
)
SELECT forecast_id, date, venue_id, predicted_revenue, rate AS revenue_per_staff_hour,
       round_even(own_hours * 10, 0) / 10 AS suggested_staff_hours_centre,
       round_even((own_hours * 0.9::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_min,
       round_even((own_hours * 1.1::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_max
FROM hours"""


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.forecast_summary(load_forecasts(spark, tables_dir))


FORECAST_SUMMARY_SQL = f"""WITH {FORECASTS_CTE}
SELECT venue_id, count(DISTINCT date) AS weeks, avg(predicted_revenue) AS avg_future_revenue,
       avg(suggested_staff_hours_centre) AS avg_future_staff
FROM fband GROUP BY venue_id"""


def venue_forecast_series(
    spark: SparkSession, tables_dir: str, venue: str | None = None
) -> DataFrame:
    return ev.venue_forecast_series(load_forecasts(spark, tables_dir), venue)


VENUE_FORECAST_SERIES_SQL = f"""WITH {FORECASTS_CTE},
pick AS (SELECT venue_id FROM forecasts ORDER BY date, venue_id LIMIT 1)
SELECT forecast_id, date, venue_id, predicted_revenue FROM forecasts
WHERE venue_id = (SELECT venue_id FROM pick)
ORDER BY date, forecast_id"""


def forecast_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved forecasts against the takings delivered since, corrections included."""
    feed = ingest.curate_panel_state(read_venue_weeks(spark, tables_dir))
    merged = upsert.merge_updates(feed, read_venue_week_updates(spark, tables_dir))
    return ev.forecast_follow_up(load_forecasts(spark, tables_dir), ingest.panel_from_state(merged))


FORECAST_FOLLOW_UP_SQL = f"""WITH {MERGED_PANEL_CTE}, {FORECASTS_CTE}
SELECT f.forecast_id, p.date, p.venue_id, p.revenue, p.staff_hours, f.predicted_revenue,
       abs(p.revenue - f.predicted_revenue) / (abs(p.revenue) + 0.000001) AS abs_pct_error,
       f.suggested_staff_hours_centre,
       p.staff_hours - f.suggested_staff_hours_centre AS staff_gap
FROM fband f JOIN panel p
  ON p.date = f.date AND p.venue_id = upper(trim(f.venue_id, ' ' || chr(9) || chr(10) || chr(13)))"""
