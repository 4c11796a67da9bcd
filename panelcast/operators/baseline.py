"""The naive baseline: half last week's revenue, half the recent mean.

It needs no training, so it measures how much a model adds, and it serves as a
stand-in scorer wherever the data flow around a model is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.evaluation import error_metrics, with_staff_gap
from panelcast.operators.forecast import naive_scorer
from panelcast.operators.split import split_rows


def baseline_holdout_accuracy(complete: DataFrame) -> DataFrame:
    """n_train, n_test and the baseline's error on the held-out rows."""
    parts = split_rows(complete)
    counts = parts.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
        F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
    )
    test = naive_scorer(parts.where(F.col("is_test")))
    return counts.crossJoin(error_metrics(test).drop("n"))


def panel_staff_gap_summary(complete: DataFrame) -> DataFrame:
    """Per venue with held-out rows: staffing gaps against the baseline's band."""
    test = naive_scorer(split_rows(complete).where(F.col("is_test")))
    gaps = with_staff_gap(test)
    return gaps.groupBy("venue_id").agg(
        F.count("staff_gap").alias("n_weeks"),
        F.avg("staff_gap").alias("avg_gap"),
        F.min("staff_gap").alias("min_gap"),
        F.max("staff_gap").alias("max_gap"),
    )
