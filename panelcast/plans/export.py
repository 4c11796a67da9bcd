"""Dashboard files, the notebook reports, and the full refresh.

The dashboard reads three CSV files with a header and ISO dates: the panel,
the scored weeks with staffing bands, and the forecasts with staffing bands.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluation as ev
from panelcast.operators import forecast as fc
from panelcast.operators import model as mdl
from panelcast.operators import profiling, reports
from panelcast.plans.ingest import apply_updates, ingest_feed, read_panel
from panelcast.plans.modelling import (
    forecast_from_saved_model,
    model_path,
    train_and_evaluate_job,
    training_run,
)
from panelcast.plans.panel_sql import CURATED_PANEL_CTE
from panelcast.plans.score_reports import FORECASTS_CTE, SCORED_WEEKS_CTE
from panelcast.session import store_for
from panelcast.sources.schemas import (
    BAND_COLUMNS,
    FORECAST_WITH_BAND,
    PANEL,
    PANEL_COLUMNS,
    SCORED_WITH_BAND,
)
from panelcast.sources.tables import (
    read_forecast_scores,
    read_holdout_scores,
    read_panel_csv,
    read_venue_week_updates,
    read_venue_weeks,
    write_counted,
    write_csv,
)

PANEL_FILE = "venue_weekly_data"
SCORED_FILE = "test_predictions_with_staffing"
FORECAST_FILE = "future_forecasts_with_staffing"
IMPORTANCE_FILE = "feature_importance"


def export_dashboard(
    spark: SparkSession,
    panel: DataFrame,
    scored: DataFrame,
    forecasts: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write the three dashboard files; one row per file with its row count.

    ``scored`` has date, venue, actual revenue and hours and the prediction;
    ``forecasts`` has the forecast columns. Bands are added here from each
    prediction, in the order centre, min, max. Each file is read back under
    its declared schema, failing on any malformed row, and the rows read are
    the counts returned.
    """
    scored_cols = ["date", "venue_id", "revenue", "staff_hours", "predicted_revenue"]
    forecast_cols = [
        "date",
        "venue_id",
        "predicted_revenue",
        "weather_score",
        "local_event",
        "promotion",
        "opening_hours",
        "staff_hours",
    ]
    files = [
        (PANEL_FILE, panel.select(*PANEL_COLUMNS), PANEL),
        (
            SCORED_FILE,
            ev.with_band(scored.select(*scored_cols)).select(*scored_cols, *BAND_COLUMNS),
            SCORED_WITH_BAND,
        ),
        (
            FORECAST_FILE,
            ev.with_band(forecasts.select(*forecast_cols)).select(*forecast_cols, *BAND_COLUMNS),
            FORECAST_WITH_BAND,
        ),
    ]
    counts = []
    for name, rows, schema in files:
        path = f"{out_dir}/{name}"
        written = write_csv(rows, path)
        read_back = read_panel_csv(spark, path, schema).count()
        if read_back != written:
            raise RuntimeError(f"{path}: wrote {written} rows but read back {read_back}")
        counts.append((name, read_back))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_for(spark, tables_dir, "dashboard_export")
    ingest_feed(spark, read_venue_weeks(spark, tables_dir), store)
    return export_dashboard(
        spark,
        read_panel(spark, store),
        ev.load_scored_weeks(read_holdout_scores(spark, tables_dir)),
        ev.load_forecasts(read_forecast_scores(spark, tables_dir)),
        f"{store}/dashboard",
    )


DASHBOARD_EXPORT_SQL = f"""WITH {CURATED_PANEL_CTE}, {SCORED_WEEKS_CTE}, {FORECASTS_CTE}
SELECT 'venue_weekly_data' AS dataset, (SELECT count(*) FROM panel) AS row_count
UNION ALL SELECT 'test_predictions_with_staffing', (SELECT count(*) FROM scored)
UNION ALL SELECT 'future_forecasts_with_staffing', (SELECT count(*) FROM forecasts)"""


def export_importances(importances: DataFrame, out_dir: str) -> DataFrame:
    """Write the inputs' importances as one CSV file, largest first, and return its rows."""
    path = f"{out_dir}/{IMPORTANCE_FILE}"
    ordered = importances.repartition(1).sortWithinPartitions("rank")  # a row for each input
    write_csv(ordered.select("feature", "importance"), path)
    return read_panel_csv(importances.sparkSession, path, "feature string, importance double")


def feature_importance_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_for(spark, tables_dir, "feature_importance_export")
    return export_importances(mdl.feature_importance(training_run(spark, tables_dir)), store)


def notebook_reports(
    panel: DataFrame, raw: DataFrame, scored: DataFrame, forecasts: DataFrame
) -> dict[str, DataFrame]:
    """Every report of the exploration and insights notebooks, by name."""
    return {
        "preview": reports.preview(panel),
        "column_profile": profiling.column_profile(raw),
        "numeric_summary": profiling.numeric_summary(panel),
        "revenue_timeline": reports.revenue_timeline(panel),
        "revenue_by_venue": reports.revenue_by_venue(panel),
        "promotion_effect": reports.promotion_effect(panel),
        "event_effect": reports.event_effect(panel),
        "weather_effect": reports.weather_effect(panel),
        "venue_variation": reports.venue_variation(panel),
        "series_gap_report": reports.series_gap_report(panel),
        "venue_overview": ev.venue_overview(scored),
        "error_metrics": ev.error_metrics(scored),
        "mape_by_venue": ev.mape_by_venue(scored),
        "parity_points": ev.parity_points(scored),
        "venue_actual_vs_predicted": ev.venue_actual_vs_predicted(scored),
        "venue_drilldown": ev.venue_drilldown(scored),
        "latest_staffing": ev.latest_staffing(scored),
        "recent_staffing_band": ev.recent_staffing_band(scored),
        "staff_gap_summary": ev.staff_gap_summary(scored),
        "top_overstaffed": ev.top_overstaffed(scored),
        "top_understaffed": ev.top_understaffed(scored),
        "forecast_summary": ev.forecast_summary(forecasts),
        "venue_forecast_series": ev.venue_forecast_series(forecasts),
    }


def write_reports(spark: SparkSession, named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store each report as Parquet; one row per report with rows and seconds."""
    rows = []
    for name, df in named.items():
        start = time.perf_counter()
        n = write_counted(df, f"{out_dir}/{name}")
        rows.append((name, n, round(time.perf_counter() - start, 3)))
    return spark.createDataFrame(rows, "report string, row_count bigint, seconds double")


def insights_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_for(spark, tables_dir, "insights_reports")
    raw = read_venue_weeks(spark, tables_dir)
    ingest_feed(spark, raw, store)
    # Scored weeks and forecasts feed many reports: deduplicate them once.
    named = notebook_reports(
        read_panel(spark, store),
        raw,
        ev.load_scored_weeks(read_holdout_scores(spark, tables_dir)).checkpoint(),
        ev.load_forecasts(read_forecast_scores(spark, tables_dir)).checkpoint(),
    )
    return write_reports(spark, named, f"{store}/reports")


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    updates: DataFrame,
    store: str,
    settings: mdl.ForestSettings | None = None,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """Ingest, merge updates, train and evaluate, forecast, report, export.

    Returns one row per step with the rows it produced and its seconds.
    """
    steps = []

    def timed(name, fn):
        start = time.perf_counter()
        n = fn()
        steps.append((name, int(n), round(time.perf_counter() - start, 3)))

    def ingest_step():
        ingest_feed(spark, raw, store)
        return read_panel(spark, store).count()

    def merge_step():
        apply_updates(spark, updates, store)
        return read_panel(spark, store).count()

    timed("ingest_feed", ingest_step)
    timed("merge_updates", merge_step)
    panel = read_panel(spark, store)
    run_box = {}

    def fit():
        run = mdl.train(panel, settings=settings)
        run_box["run"] = run
        train_and_evaluate_job(run, store)
        return spark.read.parquet(f"{store}/holdout_predictions").count()

    timed("train_and_evaluate", fit)

    def forecast():
        return write_counted(
            forecast_from_saved_model(spark, panel, model_path(store), horizon),
            f"{store}/forecasts",
        )

    timed("forecast_and_staff", forecast)
    scored = spark.read.parquet(f"{store}/holdout_predictions")
    forecasts = spark.read.parquet(f"{store}/forecasts")
    # Fresh holdout and forecast rows are keyed by (venue_id, date); the
    # reports only need a stable per-row id to order ties.
    scored_for_reports = scored.withColumn("score_id", F.xxhash64("venue_id", "date"))
    forecasts_for_reports = forecasts.withColumn("forecast_id", F.xxhash64("venue_id", "date"))
    timed(
        "reports",
        lambda: write_reports(
            spark,
            notebook_reports(panel, raw, scored_for_reports, forecasts_for_reports),
            f"{store}/reports",
        ).count(),
    )
    timed(
        "dashboard_export",
        lambda: export_dashboard(spark, panel, scored, forecasts, f"{store}/dashboard").count(),
    )
    return spark.createDataFrame(steps, "step string, row_count bigint, seconds double")


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_for(spark, tables_dir, "end_to_end_refresh")
    return refresh(
        spark,
        read_venue_weeks(spark, tables_dir),
        read_venue_week_updates(spark, tables_dir),
        store,
    )
