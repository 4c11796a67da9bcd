"""Apply panel updates continuously as update files arrive.

Update files are read as a file stream. Each micro-batch is merged into the
stored panel with the same precedence rule as the batch merge (load time,
then updates over feed records, then the larger id) and never by arrival
order, so late files neither get dropped by a time window nor overwrite newer
rows. Withdrawn weeks stay in the stored state as tombstones, which keeps
that true across batches.

Each batch writes the merged panel anew in one plain write, so let a batch gather many updates:
its cost is that of the panel, not of the batch.

Restarts are safe: the stream's checkpoint records which files each batch
read and whether it committed, and a batch that is run again after a failure
is harmless because the merge is idempotent. Rejected updates of a batch are
written to a folder named after the batch id, so a rerun replaces them rather
than adding a second copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import upsert
from panelcast.operators.state import latest_state
from panelcast.plans.ingest import (
    MERGED_PANEL_CTE,
    UPSERT_PANEL_UPDATES_SQL,
    ingest_feed,
    merge_into_store,
    read_panel,
)
from panelcast.plans.panel_reports import LATEST_STATE_BODY
from panelcast.session import store_for
from panelcast.sources import snapshots
from panelcast.sources.schemas import VENUE_WEEK_UPDATES
from panelcast.sources.tables import read_venue_weeks, table_path, write_table


def state_path(store: str) -> str:
    return f"{store}/latest_state"


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """The stored forecast starting state, one row per venue."""
    return snapshots.read(spark, state_path(store))


def stream_quarantine_path(store: str) -> str:
    return f"{store}/update_quarantine_stream"


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Merge one micro-batch into the stored panel."""
    batch = batch.persist()
    try:
        merge_into_store(spark, batch, store)
        write_table(
            upsert.update_quarantine(batch),
            f"{stream_quarantine_path(store)}/batch_id={batch_id}",
        )
    finally:
        batch.unpersist()


def refresh_state(spark: SparkSession, store: str) -> None:
    """Replace the forecast starting state by that of the stored panel."""
    snapshots.publish(latest_state(read_panel(spark, store)), state_path(store))


def start_update_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint_location: str,
    keep_state: bool = False,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging update files under ``source`` into the panel at ``store``.

    ``source`` is a folder or glob of Parquet update files. With
    ``keep_state`` each batch also refreshes the stored latest state.
    ``available_now`` processes what is there and stops; otherwise the stream
    keeps polling for new files.
    """
    reader = spark.readStream.schema(VENUE_WEEK_UPDATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, store)
        if keep_state:
            refresh_state(spark, store)

    writer = (
        updates.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"panel-updates-{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def initialise_store(spark: SparkSession, raw: DataFrame, store: str, keep_state: bool) -> None:
    """Curate the feed into the store, plus the starting state when asked."""
    ingest_feed(spark, raw, store)
    if keep_state:
        refresh_state(spark, store)


def _run(spark: SparkSession, tables_dir: str, keep_state: bool) -> str:
    job = "stream_latest_state" if keep_state else "stream_panel_updates"
    run_store = f"{store_for(spark, tables_dir, job)}/run-{uuid.uuid4().hex}"
    initialise_store(spark, read_venue_weeks(spark, tables_dir), run_store, keep_state)
    # A file stream reads folders or globs; the glob names the delivered file(s).
    source = table_path(tables_dir, "venue_week_updates").replace(".parquet", "*.parquet")
    query = start_update_stream(
        spark, source, run_store, f"{run_store}/_stream_checkpoint", keep_state=keep_state
    )
    query.awaitTermination()
    return run_store


def stream_panel_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered updates onto a freshly curated panel; return it."""
    return read_panel(spark, _run(spark, tables_dir, keep_state=False))


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the updates and keep each venue's starting state; return the state."""
    store = _run(spark, tables_dir, keep_state=True)
    return read_state(spark, store).select(
        "venue_id",
        "last_date",
        "last_revenue",
        "last_opening_hours",
        "last_staff_hours",
        "last_four_revenues",
        F.col("n_rows").cast("long"),
    )


STREAM_PANEL_UPDATES_SQL = UPSERT_PANEL_UPDATES_SQL

STREAM_LATEST_STATE_SQL = f"""WITH {MERGED_PANEL_CTE}, {LATEST_STATE_BODY}
SELECT * FROM latest"""
