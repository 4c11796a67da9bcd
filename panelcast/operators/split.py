"""Chronological train/test split that counts rows.

Rows are ordered by date, then venue id. The first ``k = floor(f * n)`` rows
train and the rest are held out, so the cut can pass through a date. Two values decide every
row: the date on which the cut falls, and the first venue held out on it. The rows
per date give the first; only that date's venues are ranked, in a distributed way, for the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ranking import running_totals

TRAIN_FRACTION = 0.8


def split_rows(complete: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return ``complete`` with a boolean ``is_test`` column.

    The rows are checkpointed, so pass only the columns that are needed.
    """
    rows = complete.checkpoint()
    by_date = Window.orderBy("date")
    # One row for each week in the data.
    dated = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n")).select(
        "date",
        (F.sum("n").over(by_date) - F.col("n")).alias("before"),
        F.sum("n").over(by_date).alias("until"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    k = F.floor(F.lit(float(train_fraction)) * F.col("total"))
    cut = dated.where(F.col("until") > k).select("date", (k - F.col("before")).alias("trained"))
    first = cut.orderBy("date").first()
    if first is None:
        return rows.withColumn("is_test", F.lit(False))
    on_cut = F.col("date") == F.lit(first["date"])
    ranked = running_totals(rows.where(on_cut).select("venue_id"), ["venue_id"])
    venue = ranked.where(F.col("cum_before") == first["trained"]).first()["venue_id"]
    later = F.col("date") > F.lit(first["date"])
    return rows.withColumn("is_test", later | (on_cut & (F.col("venue_id") >= F.lit(venue))))


def chronological_split(complete: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Keys and the test flag of every complete feature row."""
    return split_rows(complete.select("venue_id", "date"), train_fraction)
