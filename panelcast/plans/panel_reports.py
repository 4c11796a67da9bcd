"""Queries over the curated panel: drivers, variation, series and features.

Each query curates the raw feed on the fly (one pre-aggregated shuffle) and
runs one operator over it; reference SQL beside each query states the same
result in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import baseline, drivers, ingest, profiling, reports, split, state
from panelcast.plans.panel_sql import CURATED_PANEL_CTE, FEATURES_CTE
from panelcast.sources.tables import read_venue_weeks

# Panel measures a forecast starting state needs.
STATE_INPUTS = ["revenue", "opening_hours", "staff_hours"]


def load_panel(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """The curated panel computed from the raw feed.

    ``columns`` names the measures a query needs (keys are always kept); the
    feed scan then reads only those.
    """
    return ingest.curate_panel(read_venue_weeks(spark, tables_dir), columns)


def promotion_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_effect(load_panel(spark, tables_dir, ["revenue", "promotion"]))


PROMOTION_EFFECT_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT promotion,
       CASE promotion WHEN 0 THEN 'No promotion' WHEN 1 THEN 'Promotion' END AS label,
       count(*) AS n_weeks, avg(revenue) AS avg_revenue
FROM panel WHERE promotion IS NOT NULL GROUP BY promotion"""


def event_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_effect(load_panel(spark, tables_dir, ["revenue", "local_event"]))


EVENT_EFFECT_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT local_event,
       CASE local_event WHEN 0 THEN 'No event' WHEN 1 THEN 'Event' END AS label,
       count(*) AS n_weeks, avg(revenue) AS avg_revenue
FROM panel WHERE local_event IS NOT NULL GROUP BY local_event"""


def weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_effect(load_panel(spark, tables_dir, ["revenue", "weather_score"]))


WEATHER_EFFECT_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT weather_score, count(*) AS n_weeks, avg(revenue) AS avg_revenue
FROM panel WHERE weather_score IS NOT NULL GROUP BY weather_score"""


def region_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly revenue per trading region, every venue-week counted once."""
    raw = read_venue_weeks(spark, tables_dir)
    return reports.region_effect(ingest.curate_panel(raw, ["revenue"], ("region_code",)))


REGION_EFFECT_SQL = """WITH
cleaned AS (
  SELECT record_id, date, loaded_at, region_code,
         upper(trim(venue_id, ' ' || chr(9) || chr(10) || chr(13))) AS venue_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM venue_weeks
),
kept AS (
  SELECT region_code, revenue FROM cleaned
  WHERE dayofweek(date) = 0 AND regexp_full_match(venue_id, 'V[0-9]+') AND revenue IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY venue_id, date
                             ORDER BY loaded_at DESC, record_id DESC) = 1
)
SELECT region_code, count(*) AS n_weeks, avg(revenue) AS avg_revenue
FROM kept WHERE region_code IS NOT NULL GROUP BY region_code"""


def venue_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.venue_variation(load_panel(spark, tables_dir, ["revenue"]))


VENUE_VARIATION_SQL = f"""WITH {CURATED_PANEL_CTE},
v AS (SELECT venue_id, count(*) AS n_weeks, avg(revenue) AS avg_revenue,
             stddev_samp(revenue) AS stddev_revenue
      FROM panel GROUP BY venue_id)
SELECT venue_id, n_weeks, avg_revenue, stddev_revenue,
       CASE WHEN stddev_revenue IS NOT NULL AND avg_revenue <> 0
            THEN stddev_revenue / avg_revenue END AS cv
FROM v"""


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.like_for_like_growth(load_panel(spark, tables_dir, ["revenue"]))


LIKE_FOR_LIKE_GROWTH_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT now.date, count(*) AS n_venues, sum(now.revenue) AS revenue,
       sum(before.revenue) AS revenue_year_before,
       CASE WHEN sum(before.revenue) <> 0
            THEN sum(now.revenue) / sum(before.revenue) - 1 END AS growth
FROM panel now JOIN panel before
  ON before.venue_id = now.venue_id AND before.date = now.date - 364
GROUP BY now.date"""


def suspect_takings(
    spark: SparkSession, tables_dir: str, factor: float = reports.SUSPECT_FACTOR
) -> DataFrame:
    """Panel weeks far out of line with the venue's usual takings, with the record to ask about."""
    raw = read_venue_weeks(spark, tables_dir)
    panel = ingest.curate_panel(raw, ["revenue"], ("record_id", "source_file"))
    return reports.suspect_takings(panel, factor)


SUSPECT_TAKINGS_SQL = """WITH
cleaned AS (
  SELECT record_id, date, loaded_at, source_file,
         upper(trim(venue_id, ' ' || chr(9) || chr(10) || chr(13))) AS venue_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
  FROM venue_weeks
),
kept AS (
  SELECT * FROM cleaned
  WHERE dayofweek(date) = 0 AND regexp_full_match(venue_id, 'V[0-9]+') AND revenue IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY venue_id, date
                             ORDER BY loaded_at DESC, record_id DESC) = 1
),
usual AS (
  SELECT venue_id, median(revenue) AS typical_revenue FROM kept WHERE revenue > 0 GROUP BY venue_id
)
SELECT venue_id, date, record_id, source_file, revenue, typical_revenue,
       revenue / typical_revenue AS ratio
FROM kept JOIN usual USING (venue_id)
WHERE revenue > 0 AND (revenue > 10 * typical_revenue OR revenue < typical_revenue / 10)"""


def driver_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What weather, events and promotions each add to revenue, other things being equal."""
    return drivers.driver_effects(load_panel(spark, tables_dir, ["revenue", *drivers.DRIVERS]))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(load_panel(spark, tables_dir))


PREVIEW_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT * FROM panel ORDER BY venue_id, date LIMIT 5"""


def revenue_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_timeline(load_panel(spark, tables_dir, ["revenue"]))


REVENUE_TIMELINE_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT date, venue_id, revenue FROM panel ORDER BY date, venue_id"""


def revenue_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_venue(load_panel(spark, tables_dir, ["revenue"]))


REVENUE_BY_VENUE_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT venue_id, list(date ORDER BY date) AS dates, list(revenue ORDER BY date) AS revenues
FROM panel GROUP BY venue_id"""


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_gap_report(load_panel(spark, tables_dir, []))


SERIES_GAP_REPORT_SQL = f"""WITH {CURATED_PANEL_CTE},
g AS (SELECT venue_id, date,
             date_diff('day', lag(date) OVER (PARTITION BY venue_id ORDER BY date), date) / 7 - 1
               AS gap
      FROM panel),
a AS (SELECT venue_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_weeks,
             coalesce(max(gap), 0) AS longest_gap
      FROM g GROUP BY venue_id)
SELECT venue_id, first_date, last_date, n_weeks,
       CAST(date_diff('day', first_date, last_date) // 7 + 1 AS BIGINT) AS expected_weeks,
       CAST(date_diff('day', first_date, last_date) // 7 + 1 - n_weeks AS BIGINT) AS missing_weeks,
       CAST(greatest(floor(longest_gap), 0) AS BIGINT) AS longest_gap_weeks
FROM a"""


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.calendar_features(load_panel(spark, tables_dir, []))


CALENDAR_FEATURES_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT venue_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM panel"""


def demand_multiplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_multiplier(
        load_panel(spark, tables_dir, ["weather_score", "promotion", "local_event"])
    )


DEMAND_MULTIPLIER_SQL = f"""WITH {CURATED_PANEL_CTE}
SELECT venue_id, date,
       (CASE WHEN month(date) IN (6, 7, 8) THEN 1.2::DOUBLE
             WHEN month(date) IN (11, 12, 1) THEN 0.85::DOUBLE ELSE 1.0::DOUBLE END)
       * (1.0::DOUBLE + 0.15::DOUBLE * weather_score)
       * (1.0::DOUBLE + 0.2::DOUBLE * promotion)
       * (1.0::DOUBLE + 0.25::DOUBLE * local_event) AS demand_multiplier
FROM panel"""


def weekly_spine(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    return reports.weekly_spine(load_panel(spark, tables_dir, []), start_date, end_date)


WEEKLY_SPINE_SQL = f"""WITH {CURATED_PANEL_CTE},
b AS (SELECT min(date) AS s, max(date) AS e FROM panel),
v AS (SELECT DISTINCT venue_id FROM panel),
d AS (SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP),
                                         INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT venue_id, date FROM v, d WHERE dayofweek(date) = 0"""


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_summary(load_panel(spark, tables_dir))


_NUMERIC_LONG = f"""WITH {CURATED_PANEL_CTE},
l AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT CAST(revenue AS DOUBLE) AS revenue, CAST(staff_hours AS DOUBLE) AS staff_hours,
                    CAST(weather_score AS DOUBLE) AS weather_score,
                    CAST(local_event AS DOUBLE) AS local_event,
                    CAST(promotion AS DOUBLE) AS promotion,
                    CAST(opening_hours AS DOUBLE) AS opening_hours,
                    CAST(week_of_year AS DOUBLE) AS week_of_year FROM panel)
    ON revenue, staff_hours, weather_score, local_event, promotion, opening_hours, week_of_year
    INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL
),
names AS (SELECT * FROM (VALUES ('revenue'), ('staff_hours'), ('weather_score'),
                                ('local_event'), ('promotion'), ('opening_hours'),
                                ('week_of_year')) t(column_name))"""

NUMERIC_SUMMARY_SQL = (
    _NUMERIC_LONG
    + """,
s AS (SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS mn, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75, max(value) AS mx
      FROM l GROUP BY column_name)
SELECT names.column_name, CAST(coalesce(n, 0) AS BIGINT) AS count, mean, stddev,
       mn AS min, p25, p50, p75, mx AS max
FROM names LEFT JOIN s USING (column_name)"""
)


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_summary_approx(load_panel(spark, tables_dir))


def panel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.panel_features(load_panel(spark, tables_dir))


PANEL_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT date, venue_id, revenue, staff_hours, weather_score, local_event, promotion,
       opening_hours, week_of_year, year, month, revenue_lag_1, revenue_ma_4
FROM features"""


def revenue_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.with_revenue_lag(load_panel(spark, tables_dir, ["revenue"])).select(
        "venue_id", "date", "revenue", "revenue_lag_1"
    )


REVENUE_LAG_SQL = f"""WITH {FEATURES_CTE}
SELECT venue_id, date, revenue, revenue_lag_1 FROM features"""


def revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.with_moving_average(load_panel(spark, tables_dir, ["revenue"])).select(
        "venue_id", "date", "revenue", "revenue_ma_4"
    )


REVENUE_MOVING_AVERAGE_SQL = f"""WITH {FEATURES_CTE}
SELECT venue_id, date, revenue, revenue_ma_4 FROM features"""


def revenue_trailing_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = load_panel(spark, tables_dir, ["revenue"])
    return feat.with_moving_average(panel, include_current=False).select(
        "venue_id", "date", "revenue", "revenue_ma_4_prior"
    )


REVENUE_TRAILING_AVERAGE_SQL = f"""WITH {FEATURES_CTE}
SELECT venue_id, date, revenue, revenue_ma_4_prior FROM features"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.drop_incomplete(feat.panel_features(load_panel(spark, tables_dir)))


DROP_INCOMPLETE_SQL = f"""WITH {FEATURES_CTE}
SELECT date, venue_id, revenue, staff_hours, weather_score, local_event, promotion,
       opening_hours, week_of_year, year, month, revenue_lag_1, revenue_ma_4
FROM complete"""


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = feat.drop_incomplete(feat.panel_features(load_panel(spark, tables_dir)))
    return feat.feature_matrix(complete)


FEATURE_MATRIX_SQL = f"""WITH {FEATURES_CTE}
SELECT venue_id, date, revenue, year, month, week_of_year, weather_score, local_event, promotion,
       opening_hours, staff_hours, revenue_lag_1, revenue_ma_4,
       [CAST(year AS DOUBLE), CAST(month AS DOUBLE), CAST(week_of_year AS DOUBLE), weather_score,
        CAST(local_event AS DOUBLE), CAST(promotion AS DOUBLE), CAST(opening_hours AS DOUBLE),
        staff_hours, revenue_lag_1, revenue_ma_4] AS features
FROM complete"""


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = feat.drop_incomplete(feat.panel_features(load_panel(spark, tables_dir)))
    return split.chronological_split(complete)


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {FEATURES_CTE}
SELECT venue_id, date, is_test FROM split"""


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.latest_state(load_panel(spark, tables_dir, STATE_INPUTS))


LATEST_STATE_BODY = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY venue_id) AS n_rows
  FROM panel
),
latest AS (
  SELECT venue_id,
         max(date) FILTER (WHERE rn = 1) AS last_date,
         max(revenue) FILTER (WHERE rn = 1) AS last_revenue,
         max(opening_hours) FILTER (WHERE rn = 1) AS last_opening_hours,
         max(staff_hours) FILTER (WHERE rn = 1) AS last_staff_hours,
         list(revenue ORDER BY date) FILTER (WHERE rn <= 4) AS last_four_revenues,
         CAST(max(n_rows) AS BIGINT) AS n_rows
  FROM ranked GROUP BY venue_id
)"""

LATEST_STATE_SQL = f"""WITH {CURATED_PANEL_CTE}, {LATEST_STATE_BODY}
SELECT * FROM latest"""


def next_week_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    start = state.latest_state(load_panel(spark, tables_dir, STATE_INPUTS))
    return state.next_week_inputs(start)


NEXT_WEEK_INPUTS_SQL = f"""WITH {CURATED_PANEL_CTE}, {LATEST_STATE_BODY},
n AS (SELECT *, CAST(last_date + INTERVAL 7 DAY AS DATE) AS d FROM latest)
SELECT venue_id, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, 0.5::DOUBLE AS weather_score,
       0 AS local_event, 0 AS promotion, last_opening_hours AS opening_hours,
       last_staff_hours AS staff_hours, last_revenue AS revenue_lag_1,
       list_sum(last_four_revenues) / len(last_four_revenues) AS revenue_ma_4
FROM n"""


def naive_recursive_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = fc.HORIZON
) -> DataFrame:
    start = state.latest_state(load_panel(spark, tables_dir, STATE_INPUTS))
    return fc.naive_recursive_forecast(start, horizon)


def baseline_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = feat.drop_incomplete(feat.panel_features(load_panel(spark, tables_dir)))
    return baseline.baseline_holdout_accuracy(complete)


BASELINE_HOLDOUT_ACCURACY_SQL = f"""WITH {FEATURES_CTE},
t AS (SELECT revenue AS y, 0.5 * revenue_lag_1 + 0.5 * revenue_ma_4 AS p FROM split WHERE is_test)
SELECT (SELECT count(*) FROM split WHERE NOT is_test) AS n_train,
       (SELECT count(*) FROM split WHERE is_test) AS n_test,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs((y - p) / (y + 0.000001))) AS mape
FROM t"""


def panel_staff_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = feat.drop_incomplete(feat.panel_features(load_panel(spark, tables_dir)))
    return baseline.panel_staff_gap_summary(complete)


PANEL_STAFF_GAP_SUMMARY_SQL = f"""WITH {FEATURES_CTE},
t AS (SELECT venue_id, staff_hours, 0.5 * revenue_lag_1 + 0.5 * revenue_ma_4 AS p
      FROM split WHERE is_test),
h AS (SELECT venue_id, staff_hours,
             CASE WHEN p / 500.0 < 20 THEN 20.0 ELSE p / 500.0 END AS hrs FROM t),
g AS (SELECT venue_id, staff_hours - round_even(hrs * 10, 0) / 10 AS gap FROM h)
SELECT venue_id, count(gap) AS n_weeks, avg(gap) AS avg_gap, min(gap) AS min_gap,
       max(gap) AS max_gap
FROM g GROUP BY venue_id"""


NAIVE_RECURSIVE_FORECAST_SQL = f"""WITH RECURSIVE {CURATED_PANEL_CTE}, {LATEST_STATE_BODY},
roll(venue_id, step, d, last, buf, oh, sh, p) AS (
  SELECT venue_id, 0, last_date, last_revenue, last_four_revenues, last_opening_hours,
         last_staff_hours, CAST(NULL AS DOUBLE)
  FROM latest
  UNION ALL
  SELECT venue_id, step + 1, CAST(d + INTERVAL 7 DAY AS DATE), nxt,
         CASE WHEN len(buf) >= 4 THEN list_append(buf[2:], nxt) ELSE list_append(buf, nxt) END,
         oh, sh, nxt
  FROM (SELECT *, 0.5::DOUBLE * last + 0.5::DOUBLE * (list_sum(buf) / len(buf)) AS nxt
        FROM roll WHERE step < 12) s
),
emitted AS (
  SELECT venue_id, d AS date, CAST(printf('%.2f', p) AS DOUBLE) AS predicted_revenue, oh, sh
  FROM roll WHERE step > 0
),
h AS (
  SELECT *, CASE WHEN predicted_revenue / 500.0 < 20 THEN 20.0::DOUBLE
                 ELSE predicted_revenue / 500.0 END AS hrs
  FROM emitted
)
SELECT date, venue_id, predicted_revenue, 0.5::DOUBLE AS weather_score, 0 AS local_event,
       0 AS promotion, oh AS opening_hours, sh AS staff_hours,
       round_even(hrs * 10, 0) / 10 AS suggested_staff_hours_centre,
       round_even((hrs * 0.9::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_min,
       round_even((hrs * 1.1::DOUBLE) * 10, 0) / 10 AS suggested_staff_hours_max
FROM h"""
