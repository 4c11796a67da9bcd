"""Forest properties: importances, prediction range, reload, forecasting.

A small forest keeps these tests quick; the properties do not depend on its
size.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import model as mdl
from panelcast.plans.panel_reports import load_panel

SMALL = mdl.ForestSettings(num_trees=12, max_depth=5)


@pytest.fixture(scope="module")
def run(spark, data_root):
    return mdl.train(load_panel(spark, f"{data_root}/sf0.001"), settings=SMALL)


def test_importances_sum_to_one(run):
    rows = mdl.feature_importance(run).collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert sorted(r.feature for r in rows) == sorted(mdl.FEATURE_COLUMNS)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_predictions_within_training_range_and_bands_ordered(run):
    lo, hi = run.train.agg(F.min("revenue"), F.max("revenue")).first()
    preds = mdl.holdout_predictions(run).collect()
    assert len(preds) == run.test.count() > 0
    assert all(lo <= r.predicted_revenue <= hi for r in preds)
    assert all(
        r.suggested_staff_hours_min <= r.suggested_staff_hours_centre <= r.suggested_staff_hours_max
        for r in preds
    )
    m = mdl.holdout_metrics(run).first()
    assert m.mae <= m.rmse and m.n_train + m.n_test == run.split.count()


def test_save_load_gives_identical_predictions(run, scratch_dir):
    path = f"{scratch_dir}/model"
    mdl.save_model(run.model, path)
    mdl.save_model(run.model, path)  # replacing a stored model is allowed
    reloaded = mdl.load_model(path)
    a = mdl.score(run.model, run.test).withColumnRenamed("predicted_revenue", "a")
    both = mdl.score(reloaded, a).select("a", "predicted_revenue").collect()
    assert all(r.a == r.predicted_revenue for r in both)


def test_missing_model_says_train_first(scratch_dir):
    with pytest.raises(FileNotFoundError, match="[Tt]rain"):
        mdl.load_model(f"{scratch_dir}/nothing-here")


def test_leak_free_inputs_exclude_own_revenue(spark, data_root):
    rows = mdl.modelling_rows(load_panel(spark, f"{data_root}/sf0.001"), mdl.LEAK_FREE_FEATURE_COLUMNS)
    assert "staff_hours" not in mdl.LEAK_FREE_FEATURE_COLUMNS
    assert "revenue_ma_4" not in mdl.LEAK_FREE_FEATURE_COLUMNS
    assert rows.where(F.col("revenue_ma_4_prior").isNull()).count() == 0
