"""The revenue model: one regression forest for all venues.

``venue_id`` is not an input. Training rows are the earliest 80% of complete
feature rows; the forest is fitted once and never refitted for forecasting. Trees
grow level by level from sums that tasks make of their own rows, so the training
set is never gathered in one place; only the fitted trees live on the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.staffing import staffing_band_columns
from panelcast.operators.evaluation import error_metrics
from panelcast.operators.features import drop_incomplete, panel_features
from panelcast.operators.forest import Forest, fit_forest
from panelcast.operators.split import split_rows
from panelcast.session import prepare_session
from panelcast.sources.schemas import FEATURE_COLUMNS, LEAK_FREE_FEATURE_COLUMNS
from panelcast.sources.tables import write_table

NUM_TREES = 300
MAX_DEPTH = 10
SEED = 42
# More bins give more candidate splits, and a slower fit.
MAX_BINS = 32
# Training rows in a partition, and the fewest partitions.
ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8
LABEL = "revenue"
PREDICTION = "predicted_revenue"
STORED_TREES = (
    "tree int, feature array<int>, cut array<int>, gain array<double>, leaf array<double>, "
    "features array<string>, cuts array<array<double>>, num_trees int, max_depth int, seed long, max_bins int"
)


@dataclass
class ForestSettings:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED
    max_bins: int = MAX_BINS


@dataclass
class RevenueModel:
    """A fitted forest with its inputs, in order, and its settings."""

    features: list[str]
    settings: ForestSettings
    forest: Forest


@dataclass
class TrainingRun:
    """What one training run produces."""

    model: RevenueModel
    features: list[str]
    split: DataFrame  # complete rows with ``is_test``
    train: DataFrame
    test: DataFrame
    predictions: DataFrame  # test rows with the unrounded prediction


def fit_model(
    train_rows: DataFrame, features: list[str], settings: ForestSettings | None = None
) -> RevenueModel:
    """Fit the forest; every input is considered at every split."""
    s = settings or ForestSettings()
    forest = fit_forest(train_rows, features, LABEL, s.num_trees, s.max_depth, s.seed, s.max_bins)
    return RevenueModel(list(features), s, forest)


def modelling_rows(panel: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Complete feature rows: label and every input present."""
    prior = "revenue_ma_4_prior" in features
    feats = drop_incomplete(panel_features(panel, include_prior_average=prior))
    return feats.dropna(subset=[LABEL, *features])


def train(
    panel: DataFrame,
    features: list[str] = FEATURE_COLUMNS,
    settings: ForestSettings | None = None,
) -> TrainingRun:
    """Split complete rows by time, fit the forest on the earliest part."""
    rows = modelling_rows(panel, features)
    split = split_rows(rows)
    train_rows = training_layout(split.where(~F.col("is_test")))
    test_rows = split.where(F.col("is_test"))
    model = fit_model(train_rows, features, settings)
    predictions = score(model, test_rows)
    return TrainingRun(model, list(features), split, train_rows, test_rows, predictions)


def training_layout(rows: DataFrame) -> DataFrame:
    """Spread training rows over partitions in a fixed order.

    The rows alone decide how many partitions there are. Bootstrap samples follow
    the layout, so one input gives the same forest on any cluster.
    """
    n = max(MIN_PARTITIONS, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(n, "venue_id", "date").sortWithinPartitions("venue_id", "date")


def train_leak_free(panel: DataFrame, settings: ForestSettings | None = None) -> TrainingRun:
    """Train without inputs that contain the scored week's own revenue."""
    return train(panel, LEAK_FREE_FEATURE_COLUMNS, settings)


def score(model: RevenueModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's unrounded ``predicted_revenue``."""
    prepare_session(rows.sparkSession)
    forest = model.forest

    @F.pandas_udf("double")
    def predicted(*inputs: pd.Series) -> pd.Series:
        return pd.Series(forest.predict([i.to_numpy(float) for i in inputs]))

    inputs = [F.col(c).cast("double") for c in model.features]
    return rows.withColumn(PREDICTION, predicted(*inputs))


def forest_of(model: RevenueModel) -> Forest:
    return model.forest


def holdout_predictions(run: TrainingRun) -> DataFrame:
    return run.predictions.select(
        "date", "venue_id", "revenue", "staff_hours", PREDICTION
    ).withColumns(staffing_band_columns(PREDICTION))


def holdout_metrics(run: TrainingRun, predictions: DataFrame | None = None) -> DataFrame:
    """n_train, n_test and the error of the test predictions, stored ones if given."""
    counts = run.split.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
        F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
    )
    metrics = error_metrics(run.predictions if predictions is None else predictions).drop("n")
    return counts.crossJoin(metrics)


def feature_importance(run: TrainingRun) -> DataFrame:
    """Impurity importance per input, largest first, ties in input order.

    The importances are ten numbers held by the fitted model on the driver.
    """
    values = forest_of(run.model).featureImportances
    spark = run.split.sparkSession
    rows = [(name, float(v), i) for i, (name, v) in enumerate(zip(run.features, values))]
    df = spark.createDataFrame(rows, "feature string, importance double, position int")
    order = Window.orderBy(F.desc("importance"), F.asc("position"))
    return df.select(
        "feature", "importance", F.row_number().over(order).cast("int").alias("rank")
    ).orderBy("rank")


def save_model(model: RevenueModel, path: str) -> None:
    """Save the model as a table of trees, replacing one already stored at ``path``."""
    forest = model.forest
    shared = {"features": model.features, "cuts": [c.tolist() for c in forest.cuts], **asdict(model.settings)}
    trees = [
        {"tree": i, "feature": f.tolist(), "cut": c.tolist(), "gain": g.tolist(), "leaf": v.tolist(), **shared}
        for i, (f, c, g, v) in enumerate(zip(forest.feature, forest.cut, forest.gain, forest.leaf))
    ]
    write_table(SparkSession.active().createDataFrame(trees, STORED_TREES).coalesce(1), path)


def load_model(path: str) -> RevenueModel:
    """Load a saved model; a missing one says to train first."""
    try:
        trees = SparkSession.active().read.schema(STORED_TREES).parquet(path).orderBy("tree").collect()
    except Exception as err:
        if not any(sign in str(err) for sign in ("does not exist", "PATH_NOT_FOUND")):
            raise
        raise FileNotFoundError(
            f"No trained model at {path}. Train the model first (train_and_evaluate)."
        ) from err
    first = trees[0]
    forest = Forest(
        [np.array(c) for c in first.cuts],
        np.array([t.feature for t in trees], np.uint8),
        np.array([t["cut"] for t in trees], np.uint8),
        np.array([t.gain for t in trees]),
        np.array([t.leaf for t in trees]),
    )
    settings = ForestSettings(first.num_trees, first.max_depth, first.seed, first.max_bins)
    return RevenueModel(first.features, settings, forest)


def forest_scorer(model: RevenueModel):
    """A scorer for ``recursive_forecast`` backed by the fitted forest."""

    def scorer(inputs: DataFrame) -> DataFrame:
        return score(model, inputs)

    return scorer
