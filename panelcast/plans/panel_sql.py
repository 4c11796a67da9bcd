"""DuckDB text of the curated panel, shared by the panel queries' reference SQL.

``CURATED_PANEL_CTE`` is a WITH-list that ends in a view named ``panel``:
ids trimmed of spaces, tabs and line breaks and upper-cased, the ISO week
recomputed, NaN read as null, records rejected when not on a Sunday, with a
malformed id or without revenue, then the latest load per venue-week (ties to
the larger record id).
"""

CURATED_PANEL_CTE = """
cleaned AS (
  SELECT record_id, date,
         upper(trim(venue_id, ' ' || chr(9) || chr(10) || chr(13))) AS venue_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(staff_hours) THEN NULL ELSE staff_hours END AS staff_hours,
         CASE WHEN isnan(weather_score) THEN NULL ELSE weather_score END AS weather_score,
         local_event, promotion, opening_hours,
         CAST(weekofyear(date) AS INTEGER) AS week_of_year,
         loaded_at
  FROM venue_weeks
),
accepted AS (
  SELECT * FROM cleaned
  WHERE dayofweek(date) = 0
    AND regexp_full_match(venue_id, 'V[0-9]+')
    AND revenue IS NOT NULL
),
panel AS (
  SELECT date, venue_id, revenue, staff_hours, weather_score, local_event,
         promotion, opening_hours, week_of_year
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY venue_id, date
                             ORDER BY loaded_at DESC, record_id DESC) = 1
)
"""

FEATURES_CTE = (
    CURATED_PANEL_CTE
    + """,
features AS (
  SELECT *,
         CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month,
         lag(revenue) OVER (PARTITION BY venue_id ORDER BY date) AS revenue_lag_1,
         avg(revenue) OVER (PARTITION BY venue_id ORDER BY date
                            ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS revenue_ma_4,
         avg(revenue) OVER (PARTITION BY venue_id ORDER BY date
                            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS revenue_ma_4_prior
  FROM panel
),
complete AS (
  SELECT * FROM features WHERE revenue_lag_1 IS NOT NULL AND revenue_ma_4 IS NOT NULL
),
split AS (
  SELECT *,
         row_number() OVER (ORDER BY date, venue_id) > floor(0.8 * count(*) OVER ()) AS is_test
  FROM complete
)
"""
)
