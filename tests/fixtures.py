"""Hand-made inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import schemas

# A small panel: A fills the four-row window, B skips a week and ends early,
# C has a single row.
TINY_PANEL = [
    ("2024-11-24", "A", 10000.0, 20.0, 0.0, 0, 0, 60, 47),
    ("2024-12-01", "A", 12000.0, 25.0, 0.5, 0, 1, 61, 48),
    ("2024-12-08", "A", 14000.0, 27.0, 1.0, 1, 0, 62, 49),
    ("2024-12-15", "A", 16000.0, 33.0, 0.5, 0, 0, 63, 50),
    ("2024-12-22", "A", 18000.0, 35.0, 0.0, 0, 1, 64, 51),
    ("2024-12-29", "A", 20000.0, 41.0, 1.0, 1, 1, 65, 52),
    ("2024-12-01", "B", 8000.0, 20.0, 0.5, 0, 0, 70, 48),
    ("2024-12-08", "B", 9000.0, 22.0, 0.5, 0, 0, 71, 49),
    ("2024-12-22", "B", 7000.0, 21.0, 0.0, 0, 0, 72, 51),
    ("2024-12-29", "C", 30000.0, 58.0, 1.0, 0, 1, 80, 52),
]


def tiny_panel(spark: SparkSession) -> DataFrame:
    rows = [(dt.date.fromisoformat(r[0]), *r[1:]) for r in TINY_PANEL]
    return spark.createDataFrame(rows, schemas.PANEL)


def feed_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw feed rows from short tuples.

    Each tuple is (record_id, date, venue_id, revenue, loaded_at); the other
    columns take plain values. The rows are made up for the test.
    """
    full = []
    for record_id, date, venue, revenue, loaded in rows:
        full.append(
            (
                record_id,
                dt.date.fromisoformat(date),
                venue,
                "R01",
                revenue,
                30.0,
                0.5,
                0,
                0,
                70,
                1,
                dt.datetime.fromisoformat(loaded).replace(tzinfo=dt.timezone.utc),
                "drop/weekly/test.csv",
                None,
            )
        )
    return spark.createDataFrame(full, schemas.VENUE_WEEKS)


def update_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Update rows from (update_id, date, venue_id, revenue, loaded_at, is_deleted).

    Made up for the test.
    """
    full = []
    for update_id, date, venue, revenue, loaded, deleted in rows:
        full.append(
            (
                update_id,
                dt.date.fromisoformat(date),
                venue,
                "R01",
                revenue,
                None if deleted else 31.0,
                None if deleted else 1.0,
                None if deleted else 1,
                None if deleted else 0,
                None if deleted else 71,
                1,
                deleted,
                dt.datetime.fromisoformat(loaded).replace(tzinfo=dt.timezone.utc),
                "drop/updates/test.csv",
            )
        )
    return spark.createDataFrame(full, schemas.VENUE_WEEK_UPDATES)
