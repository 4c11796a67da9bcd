"""Reports do not depend on row order, partitioning or exact copies."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import evaluation as ev

SCHEMA = (
    "score_id long, date date, venue_id string, revenue double, staff_hours double, "
    "predicted_revenue double"
)

money = st.one_of(st.none(), st.floats(min_value=-1e5, max_value=1e6, allow_nan=False))
row = st.tuples(
    st.integers(min_value=0, max_value=20),
    st.sampled_from(["V1", "V2", "v2", " V3", "V10"]),
    money,
    st.one_of(st.none(), st.floats(min_value=0, max_value=400, allow_nan=False)),
    money,
)


def _scored(spark, rows):
    # Made-up scored weeks; score ids are unique per generated row.
    data = [
        (i, dt.date(2024, 3, 3) + dt.timedelta(weeks=w), v, y, h, p)
        for i, (w, v, y, h, p) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def _canon(df):
    """Rows sorted by their non-float fields (each report has such a key)."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(str(x) for x in r if not isinstance(x, float)))


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert u == v


REPORTS = [
    ev.venue_overview,
    ev.staff_gap_summary,
    ev.mape_by_venue,
    ev.error_metrics,
    ev.top_overstaffed,
    ev.top_understaffed,
    ev.example_venue,
]


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_ignore_order_partitioning_and_copies(spark, report, rows, parts):
    raw = _scored(spark, rows)
    messy = raw.unionByName(raw.sample(fraction=0.5, seed=parts)).repartition(parts).orderBy(
        F.rand(parts)
    )
    clean = ev.load_scored_weeks(raw)
    again = ev.load_scored_weeks(messy)
    _same(_canon(report(clean)), _canon(report(again)))
