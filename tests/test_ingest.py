"""Laws of ingestion and merging: order, repeats, precedence, idempotence."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import ingest
from panelcast.sources.schemas import HOLDOUT_SCORES, PANEL_COLUMNS
from panelcast.sources.tables import (
    SchemaMismatchError,
    read_panel_csv,
    read_table,
    read_venue_weeks,
    write_csv,
)
from tests.fixtures import feed_rows

# Made-up feed: a restated week, exact repeats, an id with padding and lower
# case, a Saturday, a malformed id and a missing revenue.
FEED = [
    (1, "2024-01-07", "V1", 100.0, "2024-01-08T01:00:00"),
    (1, "2024-01-07", "V1", 100.0, "2024-01-08T01:00:00"),
    (2, "2024-01-07", " v1\t", 150.0, "2024-01-20T01:00:00"),
    (3, "2024-01-14", "V1", 200.0, "2024-01-15T01:00:00"),
    (4, "2024-01-14", "V1", 210.0, "2024-01-15T01:00:00"),
    (5, "2024-01-13", "V2", 50.0, "2024-01-15T01:00:00"),
    (6, "2024-01-14", "X2", 50.0, "2024-01-15T01:00:00"),
    (7, "2024-01-14", "V3", None, "2024-01-15T01:00:00"),
    (8, "2024-01-14", "V3\n", 0.0, "2024-01-15T02:00:00"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PANEL_COLUMNS).collect())


def test_latest_record_wins_and_repeats_count_once(spark):
    panel = {(r.venue_id, r.date.isoformat()): r for r in ingest.curate_panel(feed_rows(spark, FEED)).collect()}
    assert set(panel) == {("V1", "2024-01-07"), ("V1", "2024-01-14"), ("V3", "2024-01-14")}
    assert panel[("V1", "2024-01-07")].revenue == 150.0
    assert panel[("V1", "2024-01-14")].revenue == 210.0  # equal load time: larger record id
    assert panel[("V3", "2024-01-14")].revenue == 0.0
    assert panel[("V1", "2024-01-07")].week_of_year == 1


def test_result_does_not_depend_on_order_or_repeats(spark):
    raw = feed_rows(spark, FEED)
    shuffled = raw.unionByName(raw).repartition(5, "record_id").orderBy(F.rand(7))
    assert _rows(ingest.curate_panel(raw)) == _rows(ingest.curate_panel(shuffled))


def test_quarantine_reasons_and_coverage(spark):
    raw = feed_rows(spark, FEED)
    q = {r.record_id: r for r in ingest.quarantine(raw).collect()}
    assert {k: v.reason for k, v in q.items()} == {
        5: "not_sunday",
        6: "bad_venue_id",
        7: "null_revenue",
    }
    accepted = ingest.with_reason(ingest.clean_records(raw)).where("reason IS NULL")
    ids = {r.record_id for r in accepted.select("record_id").distinct().collect()}
    assert ids | set(q) == {r[0] for r in FEED} and not ids & set(q)


def test_nan_revenue_is_rejected(spark):
    raw = feed_rows(spark, [(1, "2024-01-07", "V1", float("nan"), "2024-01-08T01:00:00")])
    assert ingest.curate_panel(raw).count() == 0
    assert ingest.quarantine(raw).first().reason == "null_revenue"


UPDATES = [
    # newer correction of V1 week 1
    (10, "2024-01-07", "v1", 175.0, "2024-02-01T00:00:00", False),
    # older than the kept record: no effect
    (11, "2024-01-14", "V1", 999.0, "2024-01-10T00:00:00", False),
    # a week missing from the panel
    (12, "2024-01-21", "V1", 300.0, "2024-01-22T00:00:00", False),
    # withdrawal of V3, then an older correction that must not revive it
    (13, "2024-01-14", "V3", None, "2024-03-01T00:00:00", True),
    (14, "2024-01-14", "V3", 5.0, "2024-02-01T00:00:00", False),
    # rejected: Saturday, and a non-withdrawal without revenue
    (15, "2024-01-20", "V1", 5.0, "2024-02-01T00:00:00", False),
    (16, "2024-01-28", "V1", None, "2024-02-01T00:00:00", False),
    # exact repeat
    (10, "2024-01-07", "v1", 175.0, "2024-02-01T00:00:00", False),
]


def test_schema_mismatch_fails(spark, data_root):
    with pytest.raises(SchemaMismatchError):
        read_table(spark, f"{data_root}/sf0.001/venue_weeks.parquet", HOLDOUT_SCORES)
    assert read_venue_weeks(spark, f"{data_root}/sf0.001").count() > 0


def test_csv_keeps_outer_spaces_and_line_breaks(spark, scratch_dir):
    ids = ["V1", " V1", "V1 ", "V\n1"]
    write_csv(spark.createDataFrame([(i,) for i in ids], "venue_id string"), f"{scratch_dir}/ids")
    back = read_panel_csv(spark, f"{scratch_dir}/ids", T.StructType([T.StructField("venue_id", T.StringType())]))
    assert sorted(r.venue_id for r in back.collect()) == sorted(ids)
