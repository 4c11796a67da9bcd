"""Validate and curate the raw weekly feed.

Delivered records are cleaned (venue ids trimmed and upper-cased, the ISO week
recomputed, NaN read as null), rejected when they cannot belong to the panel,
and reduced to one record per venue-week: the latest delivery wins.

The reduction is a grouped ``max_by``, so copies of a record and restated
records are combined on the map side before the shuffle. A venue-week that
was delivered thousands of times costs no more shuffle than one delivered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import iso_week, is_sunday
from panelcast.functions.cleaning import clean_venue_id, is_valid_venue_id, nan_to_null
from panelcast.sources.schemas import PANEL_COLUMNS

MEASURE_COLUMNS = ["revenue", "staff_hours", "weather_score"]

# Provenance kept beside each panel row so that later deliveries can be
# ranked against it: the load time, whether it came from an update, the id of
# the record (or update), and whether it withdraws the venue-week.
PROVENANCE_COLUMNS = ["loaded_at", "from_update", "source_id", "is_deleted"]
STATE_COLUMNS = [*PANEL_COLUMNS, *PROVENANCE_COLUMNS]
KEY_COLUMNS = ["date", "venue_id"]


def panel_subset(columns: list[str] | None) -> list[str]:
    """Panel columns to carry, in panel order; keys are always kept."""
    if columns is None:
        return list(PANEL_COLUMNS)
    wanted = set(columns) | set(KEY_COLUMNS)
    return [c for c in PANEL_COLUMNS if c in wanted]


def clean_records(df: DataFrame) -> DataFrame:
    """Apply the cleaning rules; the delivered id is kept as ``raw_venue_id``."""
    return df.withColumns(
        {
            "raw_venue_id": F.col("venue_id"),
            "venue_id": clean_venue_id("venue_id"),
            **{c: nan_to_null(c) for c in MEASURE_COLUMNS},
            "week_of_year": iso_week("date"),
        }
    )


def rejection_reason(revenue_required: Column | None = None) -> Column:
    """First failing rule of a cleaned record, or null when it is accepted.

    ``revenue_required`` says when a null revenue rejects the record; by
    default it always does.
    """
    needs_revenue = F.lit(True) if revenue_required is None else revenue_required
    return (
        F.when(~F.coalesce(is_sunday("date"), F.lit(False)), F.lit("not_sunday"))
        .when(~is_valid_venue_id("venue_id"), F.lit("bad_venue_id"))
        .when(needs_revenue & F.col("revenue").isNull(), F.lit("null_revenue"))
    )


def with_reason(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("reason", rejection_reason())


def latest_per_venue_week(candidates: DataFrame) -> DataFrame:
    """Keep one row per (venue_id, date): the greatest precedence key wins.

    ``candidates`` has panel columns (keys at least) and the provenance
    columns; precedence is ``(loaded_at, from_update, source_id)``. The
    grouped ``max_by`` combines rows on the map side, so repeated deliveries
    shrink before they are shuffled.
    """
    columns = candidates.columns
    payload = [c for c in columns if c not in KEY_COLUMNS]
    order = F.struct("loaded_at", "from_update", "source_id")
    return (
        candidates.groupBy("venue_id", "date")
        .agg(F.max_by(F.struct(*payload), order).alias("w"))
        .select("venue_id", "date", *[F.col(f"w.{c}").alias(c) for c in payload])
        .select(*columns)
    )


def feed_to_candidates(
    accepted: DataFrame, columns: list[str] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Shape accepted feed records as panel candidates; ``extra`` names more feed columns."""
    return accepted.select(
        *panel_subset(columns),
        *extra,
        "loaded_at",
        F.lit(0).alias("from_update"),
        F.col("record_id").alias("source_id"),
        F.lit(False).alias("is_deleted"),
    )


def curate_panel_state(
    raw: DataFrame, columns: list[str] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The panel with provenance: one accepted record per venue-week.

    ``columns`` limits the panel columns carried (keys always are), so that a
    report needing two measures reads two measures from the feed. ``extra`` names feed columns
    to keep beside them, as the kept record delivered them.
    """
    checked = with_reason(clean_records(raw))
    accepted = checked.where(F.col("reason").isNull())
    return latest_per_venue_week(feed_to_candidates(accepted, columns, extra))


def panel_from_state(state: DataFrame) -> DataFrame:
    """The panel columns of the rows that are not withdrawn."""
    kept = [c for c in state.columns if c not in PROVENANCE_COLUMNS]
    return state.where(~F.col("is_deleted")).select(*kept)


def curate_panel(
    raw: DataFrame, columns: list[str] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Raw feed to the panel, one row per venue-week (all nine columns by default)."""
    return panel_from_state(curate_panel_state(raw, columns, extra))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected feed records, one row per record id, with the first reason."""
    checked = with_reason(clean_records(raw))
    return (
        checked.where(F.col("reason").isNotNull())
        .select(
            "record_id",
            "date",
            F.col("raw_venue_id").alias("venue_id"),
            "loaded_at",
            "reason",
        )
        .dropDuplicates(["record_id"])
    )
