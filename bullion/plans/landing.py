"""Landing runs: every listed source's current rows written as its snapshot table.

A run either lands what the raw feeds hold, or fetches from the services itself and lands
each reply as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day
from bullion.operators.joins import lookup_join
from bullion.plans.audit import append_to_log
from bullion.schemas import BAR_HISTORY, BAR_HISTORY_COLUMNS
from bullion.session import written_once
from bullion.sources.bars import latest_per_day, merge_bar_history
from bullion.sources.fetch import Fetcher, fetch_sources, fetch_status, fetched_feed
from bullion.sources.series import ingest_macro_series
from bullion.sources.snapshots import LandingStore


def bar_snapshots(bars: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current bars of every listed bar source, tagged with its target table.

    Windowed fetches are merged, so a short fetch never truncates history.
    """
    listed = manifest.where(F.col("kind") == F.lit("bars")).select("source_id", "target_table")
    merged = merge_bar_history(bars)
    return lookup_join(merged, listed, "source_id", "inner").select(*BAR_HISTORY_COLUMNS, "target_table")


def series_snapshots(series: DataFrame, manifest: DataFrame) -> DataFrame:
    """Latest fetch of every listed series, tagged with its target table."""
    listed = manifest.where(F.col("kind") == F.lit("series")).select("source_id")
    landed = ingest_macro_series(series, manifest)
    return lookup_join(landed, listed, "source_id", "left_semi")


def land_snapshots(bars: DataFrame, series: DataFrame, manifest: DataFrame, store: LandingStore) -> DataFrame:
    """Replace every listed source's snapshot; one summary row per written table.

    Sources without rows write nothing and keep any earlier snapshot;
    unlisted sources are ignored.
    """
    b = store.write(bar_snapshots(bars, manifest))
    s = store.write(series_snapshots(series, manifest))
    return b.unionByName(s)


def landed_tables(bars: DataFrame, series: DataFrame, manifest: DataFrame) -> DataFrame:
    """(target_table, source_id, kind) of every listed source that has rows in its own feed."""
    have = (
        bars.select("source_id").distinct().withColumn("kind", F.lit("bars"))
        .unionByName(series.select("source_id").distinct().withColumn("kind", F.lit("series")))
    )
    return manifest.select("target_table", "source_id", "kind").join(have, ["source_id", "kind"], "left_semi")


def land_one(bars: DataFrame, series: DataFrame, manifest: DataFrame, table: str,
             store: LandingStore) -> DataFrame:
    """Land just the snapshot of ``table`` (its source's rows are read with a pushed-down filter)."""
    chosen = manifest.where(F.col("target_table") == F.lit(table))
    # One manifest row per table name, so this brings back a source id or two.
    ids = [r["source_id"] for r in chosen.select("source_id").collect()]
    b = store.write(bar_snapshots(bars.where(F.col("source_id").isin(ids)), chosen))
    s = store.write(series_snapshots(series.where(F.col("source_id").isin(ids)), chosen))
    return b.unionByName(s)


def _newer(replies: DataFrame, store: LandingStore) -> DataFrame:
    """The replies (with ``target_table``) fetched after what their table already holds, which was fetched at ``held_at``."""
    held = store.current().select("target_table", F.col("fetched_at").alias("held_at"))
    return _after_held(lookup_join(replies, held, "target_table", "left"))


def _after_held(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("held_at").isNull() | (F.col("ingested_at") > F.col("held_at")))


def land_replies(bars: DataFrame, series: DataFrame, manifest: DataFrame, store: LandingStore) -> None:
    """Land fetched rows: bars are merged into their table's snapshot, a series replaces its own.

    Only tables with a reply newer than their snapshot are rewritten, so landing a
    reply again changes nothing. Which ones those are is settled first, from one row for each
    source. The bars are then shuffled once to merge them, with each other and with the snapshot.
    """
    newest = bars.groupBy("source_id").agg(F.max("ingested_at").alias("ingested_at")).where(F.col("ingested_at").isNotNull())
    listed = newest.join(manifest.select("source_id", "target_table"), "source_id")
    renewed = written_once(_newer(listed, store).drop("ingested_at"), "renewed")
    new = _after_held(lookup_join(bars.withColumn("day", bar_day("Date")), renewed, "source_id", "inner"))
    columns = [*BAR_HISTORY_COLUMNS, "target_table"]
    held = store.stacked(renewed.select("target_table").distinct(), BAR_HISTORY)
    store.write(latest_per_day(held.select(columns).unionByName(new.select(columns)), "target_table"))
    store.write(_newer(series_snapshots(series, manifest), store).drop("held_at"))


def fetch_and_land(manifest: DataFrame, fetcher: Fetcher, store: LandingStore, log_path: str, out_path: str,
                   **retries) -> DataFrame:
    """Fetch every listed source, land what came back and log each outcome; returns the rows logged.

    A source that fails, or whose reply is empty or can't be read, is logged with its own
    error text; it keeps its earlier snapshot and stops no other source. Replies are kept
    under ``out_path`` and landed before they are logged. So a run that stops in between can be
    repeated: what it had landed stays as it is. ``retries`` go to ``fetch_sources``.
    """
    fetched = fetch_sources(manifest, fetcher, out_path, **retries)
    land_replies(fetched_feed(fetched, "bars"), fetched_feed(fetched, "series"), manifest, store)
    outcomes = fetch_status(fetched).select("source_id", "target_table", "row_count", "status", "error_message")
    append_to_log(outcomes, log_path)
    return outcomes
