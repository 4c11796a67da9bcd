"""The seeded panel generator: repeatable draws with the stated distributions."""

import datetime as dt

from pyspark.sql import functions as F

from tests.panel_generator import generate_panel
from panelcast.operators.reports import weekly_spine
from tests.fixtures import tiny_panel


def _grid(spark, venues: int):
    rows = [(f"V{i}", dt.date(2023, 1, 1)) for i in range(1, venues + 1)]
    seed_rows = spark.createDataFrame(rows, "venue_id string, date date")
    return weekly_spine(seed_rows, "2023-01-01", "2024-12-31")


def test_draws_do_not_depend_on_partitioning(spark):
    grid = _grid(spark, 20)
    a = sorted(tuple(r) for r in generate_panel(grid.repartition(1)).collect())
    b = sorted(tuple(r) for r in generate_panel(grid.repartition(7, "date")).collect())
    assert a == b and len(a) == 20 * 105
    c = sorted(tuple(r) for r in generate_panel(grid, seed=7).collect())
    assert a != c


def test_distributions_and_ranges(spark):
    panel = generate_panel(_grid(spark, 200))
    n = panel.count()
    stats = panel.agg(
        F.avg((F.col("weather_score") == 0).cast("double")).alias("poor"),
        F.avg((F.col("weather_score") == 0.5).cast("double")).alias("fair"),
        F.avg("promotion").alias("promo"),
        F.avg("local_event").alias("event"),
        F.min("opening_hours").alias("oh_min"),
        F.max("opening_hours").alias("oh_max"),
        F.min("staff_hours").alias("staff_min"),
        F.corr("revenue", "staff_hours").alias("corr"),
    ).first()
    assert n == 200 * 105
    assert abs(stats.poor - 0.3) < 0.02 and abs(stats.fair - 0.4) < 0.02
    assert abs(stats.promo - 0.2) < 0.02 and abs(stats.event - 0.15) < 0.02
    assert (stats.oh_min, stats.oh_max) == (60, 89)
    assert stats.staff_min >= 20 and stats.corr > 0.8
    base = panel.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"))
    assert base.where("n != 105").count() == 0


def test_grid_from_a_panel(spark):
    grid = weekly_spine(tiny_panel(spark))
    assert generate_panel(grid).count() == 3 * 6


def test_forest_recovers_the_generating_process(spark):
    from panelcast.operators import model as mdl

    panel = generate_panel(_grid(spark, 30))
    run = mdl.train(panel, settings=mdl.ForestSettings(num_trees=20, max_depth=6))
    metrics = mdl.holdout_metrics(run).first()
    ranks = {r.feature: r.rank for r in mdl.feature_importance(run).collect()}
    assert metrics.mape < 10
    assert ranks["staff_hours"] == 1
