"""Profiles of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import profiling
from panelcast.sources.tables import read_venue_weeks


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(read_venue_weeks(spark, tables_dir))


def _profile_entry(i: int, name: str, type_name: str, nan_aware: bool) -> str:
    value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if nan_aware else name
    return (
        f"SELECT '{name}' AS column_name, {i} AS position, '{type_name}' AS data_type, "
        f"count(*) AS row_count, count({value}) AS non_null_count FROM venue_weeks"
    )


_FEED_TYPES = [
    ("record_id", "bigint"),
    ("date", "date"),
    ("venue_id", "string"),
    ("region_code", "string"),
    ("revenue", "double"),
    ("staff_hours", "double"),
    ("weather_score", "double"),
    ("local_event", "int"),
    ("promotion", "int"),
    ("opening_hours", "int"),
    ("week_of_year", "int"),
    ("loaded_at", "timestamp"),
    ("source_file", "string"),
    ("comment", "string"),
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_entry(i + 1, n, t, t == "double") for i, (n, t) in enumerate(_FEED_TYPES)
)


def duplicate_week_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_week_check(read_venue_weeks(spark, tables_dir))


DUPLICATE_WEEK_CHECK_SQL = """WITH
k AS (
  SELECT upper(trim(venue_id, ' ' || chr(9) || chr(10) || chr(13))) AS venue_id, date, record_id,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM venue_weeks
)
SELECT venue_id, date, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT revenue) AS n_revenues, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM k GROUP BY venue_id, date HAVING count(DISTINCT record_id) > 1"""
