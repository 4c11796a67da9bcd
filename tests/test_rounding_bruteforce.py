"""Spark's rounding expressions against Python and NumPy on many values."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.functions.rounding import round_half_even, round_shortest
from panelcast.functions.staffing import staffing_band_columns


def _values():
    rng = np.random.default_rng(7)
    cents = rng.integers(-10_000_000, 10_000_000, 4000)
    ties = cents / 100 + 0.005  # values near decimal ties
    quarters = rng.integers(0, 4_000_000, 2000) / 8  # exact binary ties
    wide = rng.uniform(-1e6, 1e6, 2000)
    return [float(v) for v in np.concatenate([ties, quarters, wide])]


def test_round_shortest_equals_python_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_shortest("x", 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_round_half_even_equals_numpy_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(round_half_even("x", 1), round_half_even("x", 2)).collect()
    assert [r[0] for r in rows] == [float(np.round(v, 1)) for v in values]
    assert [r[1] for r in rows] == [float(np.round(v, 2)) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e8, allow_nan=False), min_size=1, max_size=40))
def test_band_is_ordered_and_matches_numpy(spark, predictions):
    df = spark.createDataFrame([(p,) for p in predictions], "predicted_revenue double")
    rows = df.select(*staffing_band_columns().values()).collect()
    for p, (centre, low, high) in zip(predictions, rows):
        h = max(p / 500, 20.0)
        assert (centre, low, high) == (
            float(np.round(h, 1)),
            float(np.round(h * 0.9, 1)),
            float(np.round(h * 1.1, 1)),
        )
        assert low <= centre <= high
